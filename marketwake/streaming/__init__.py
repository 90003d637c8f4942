"""Structured Streaming jobs. Each processes all available input, updates its tables and stops.

Rerun a job with the same `output_dir` to resume from its checkpoint. Events can arrive weeks late and must not be
dropped, so no watermarks are used. Instead, every result is an order-independent aggregate or merge, and every write
is an idempotent upsert of absolute values, so replaying a batch cannot double count.
"""
