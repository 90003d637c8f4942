"""Partition sizing and broadcast decisions based on row counts.

Spark's own estimates use compressed bytes, which are a poor predictor of task memory.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

ROWS_PER_TASK = 400_000
MIN_ROWS_PER_TASK = 10_000
MAX_BROADCAST_KEYS = 1_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that keeps rows per task bounded and uses every core when there are enough rows."""
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / ROWS_PER_TASK), usable_cores, 1)


def group_parts_into_scans(
    spark: SparkSession, rows_by_part: Mapping[str, int]
) -> list[list[str]]:
    """Batch consecutive parts into scans of at most `ROWS_PER_TASK` rows per core. A larger part gets its own scan."""
    max_scan_rows = ROWS_PER_TASK * spark.sparkContext.defaultParallelism
    scans, scan_rows = [[]], 0
    for part, rows in rows_by_part.items():
        if scan_rows and scan_rows + rows > max_scan_rows:
            scans.append([])
            scan_rows = 0
        scans[-1].append(part)
        scan_rows += rows
    return scans


def is_broadcastable(keys: DataFrame) -> bool:
    return keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast the narrow `keys` DataFrame if it has few enough rows, to avoid shuffling the other side of a join."""
    return broadcast(keys) if is_broadcastable(keys) else keys
