"""Common daily return factors, extracted by SVD of the return matrix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketwake.models.return_matrix import (
    get_benchmark_dates,
    to_dense_matrix,
    align_series_to_grid,
)
from marketwake.warehouse import open_warehouse

FACTOR_SCHEMA = "factor int, trade_date date, score double, singular_value double, explained_share double"


def return_factors(spark: SparkSession, input_dir: str, *, count: int = 3) -> DataFrame:
    """Compute the leading right singular vectors of the ticker-by-date return matrix A.

    Spark aggregates the Gram matrix A'A across tickers. Its shape is dates by dates regardless of the number of
    tickers, so it is the only matrix collected and decomposed on the driver.
    """
    panel = open_warehouse(spark, input_dir).panel()
    grid = get_benchmark_dates(panel)
    gram = _compute_gram_matrix(grid, align_series_to_grid(panel, grid))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    trace = np.trace(gram)
    rows = []
    for factor, (eigenvalue, scores) in enumerate(
        zip(eigenvalues[::-1][:count], eigenvectors.T[::-1]), start=1
    ):
        if eigenvalue <= trace * len(gram) * np.finfo(float).eps:
            break
        signed_scores = scores * np.sign(scores[np.abs(scores).argmax()])
        factor_stats = float(np.sqrt(eigenvalue)), float(eigenvalue / trace)
        rows += [
            (factor, day, score, *factor_stats)
            for day, score in zip(grid.tolist(), signed_scores.tolist())
        ]
    return spark.createDataFrame(rows, FACTOR_SCHEMA)


def _compute_gram_matrix(grid: np.ndarray, series: DataFrame) -> np.ndarray:
    num_dates = len(grid)

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (to_dense_matrix(batch, grid) for batch in batches)
        partial_gram = sum(
            (block.T @ block for block in blocks), np.zeros((num_dates, num_dates))
        )
        if partial_gram.any():
            yield pd.DataFrame(
                {"position": range(num_dates), "products": list(partial_gram)}
            )

    gram_rows = (
        series.mapInPandas(compute_partial_gram, "position int, products array<double>")
        .groupBy("position")
        .agg(Summarizer.sum(array_to_vector(col("products"))))
    )
    gram = np.zeros((num_dates, num_dates))
    for position, products in gram_rows.collect():
        gram[position] = products.toArray()
    return gram
