"""Per-ticker return vectors aligned to the benchmark's trading dates."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, struct, unix_date

from marketwake import config
from marketwake.periods import DateList

MIN_RETURNS = 60


def get_benchmark_dates(panel: DataFrame) -> np.ndarray:
    """Collect the date grid: the sorted dates on which the benchmark has a return. The calendar bounds its size."""
    benchmark = panel.where(col("ticker") == config.MARKET_BENCHMARK).dropna(
        subset="log_return"
    )
    return np.array(
        sorted(row.trade_date for row in benchmark.select("trade_date").collect()),
        "datetime64[D]",
    )


def align_series_to_grid(panel: DataFrame, grid: np.ndarray) -> DataFrame:
    """Return one row per ticker with enough returns on the grid, with parallel `days` (epoch days) and `returns`."""
    bar = struct(
        unix_date("trade_date").alias("day"),
        col("log_return").cast("double").alias("value"),
    )
    return (
        panel.where(DateList(grid.tolist()).covers("trade_date"))
        .dropna(subset="log_return")
        .groupBy("ticker")
        .agg(collect_list(bar).alias("bars"))
        .where(size("bars") >= MIN_RETURNS)
        .selectExpr("ticker", "bars.day AS days", "bars.value AS returns")
    )


def to_dense_matrix(batch: pd.DataFrame, grid: np.ndarray) -> np.ndarray:
    """Convert a batch of `align_series_to_grid` rows to a ticker-by-date matrix, filling missing returns with 0."""
    grid_days = grid.astype(np.int64)
    matrix = np.zeros((len(batch), len(grid)))
    for row, (days, returns) in enumerate(zip(batch["days"], batch["returns"])):
        matrix[row, np.searchsorted(grid_days, days)] = returns
    return matrix
