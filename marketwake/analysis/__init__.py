"""Analysis jobs built on the star schema.

For price-based jobs, `input_dir` can be an existing data lake or a directory of raw feeds, from which the same rows are
derived. Jobs that analyze individual events or actors read the raw feeds.
"""
