"""Batch jobs for the data lake and the warehouse.

Each entry point takes a SparkSession and the landing directory of the input feeds. Jobs that write tables also take
`output_dir`, the lake to write to, and return their table as read back from storage. If `output_dir` is omitted, the
job creates a new lake in the shared directory.
"""
