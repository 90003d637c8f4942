"""Bootstrap confidence intervals for the mean returns in the category impact mart."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    xxhash64,
)

from marketwake import config
from marketwake.operators.marts import build_category_returns
from marketwake.warehouse import open_warehouse

MIN_RETURNS = 20
INTERVAL_QUANTILES = (0.025, 0.975)


def bootstrap_category_impact(
    spark: SparkSession,
    input_dir: str,
    *,
    resamples: int = 1_000,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for the mean return per ticker and top event category.

    Each group's returns are sorted and its RNG is seeded from the group key, so reruns and retries are deterministic.
    """

    @pandas_udf("lower_pct double, upper_pct double")
    def interval_udf(seeds: pd.Series, samples: pd.Series) -> pd.DataFrame:
        bounds = [
            _bootstrap_interval(sample, seed, resamples)
            for seed, sample in zip(seeds, samples)
        ]
        return pd.DataFrame(bounds, columns=["lower_pct", "upper_pct"])

    warehouse = open_warehouse(spark, input_dir, today)
    group_keys = ["top_event_category", "ticker"]
    return (
        build_category_returns(
            warehouse.panel().dropna(subset="log_return"), warehouse.conflict_days()
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("observations"),
            (F.sum("log_return").cast("double") * 100 / count("*")).alias(
                "mean_return_pct"
            ),
            sort_array(collect_list(col("log_return").cast("double") * 100)).alias(
                "sample"
            ),
        )
        .where(col("observations") >= MIN_RETURNS)
        .withColumn("interval", interval_udf(xxhash64(*group_keys), "sample"))
        .select(*group_keys, "observations", "mean_return_pct", "interval.*")
    )


def _bootstrap_interval(sample: np.ndarray, seed: int, resamples: int) -> np.ndarray:
    indices = np.random.default_rng(int(seed) % 2**64).integers(
        len(sample), size=(resamples, len(sample))
    )
    return np.quantile(sample[indices].mean(axis=1), INTERVAL_QUANTILES)
