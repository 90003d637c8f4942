"""Highly correlated ticker pairs, found by random-hyperplane locality-sensitive hashing (Charikar, 2002)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, expr, posexplode

from marketwake.models.return_matrix import (
    get_benchmark_dates,
    to_dense_matrix,
    align_series_to_grid,
)
from marketwake.warehouse import open_warehouse
from marketwake.workspace import materialize

TILE_SIZE = 2_048
BAND_BITS = 20
SKETCH_WORDS = 4


def approx_correlated_tickers(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.9,
    miss_rate: float = 0.01,
    band_bits: int = BAND_BITS,
) -> DataFrame:
    """Find ticker pairs whose daily return correlation is at least `threshold`, with the exact correlation of each.

    `miss_rate` is the false negative rate at the threshold; more correlated pairs are missed less often. Increasing
    `band_bits` requires more bands but yields fewer false candidates. Finding a pair never depends on other tickers.
    """
    panel = open_warehouse(spark, input_dir).panel()
    grid = get_benchmark_dates(panel)
    return find_correlated_pairs(
        grid, align_series_to_grid(panel, grid), threshold, miss_rate, band_bits
    )


def find_correlated_pairs(
    grid: np.ndarray,
    series: DataFrame,
    threshold: float,
    miss_rate: float,
    band_bits: int = BAND_BITS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find correlated pairs among series that share an LSH bucket and whose sketches are close in Hamming distance.

    The bucket join shuffles only tickers and sketches. Full vectors are joined once, onto the remaining candidates.
    """
    mismatch_prob = math.acos(threshold) / math.pi
    bands = math.ceil(
        math.log(miss_rate)
        / math.log1p(-min((1 - mismatch_prob) ** band_bits, 1 - miss_rate))
    )
    hash_batches = partial(_normalize_and_hash, grid=grid, bands=bands, bits=band_bits)
    schema = "ticker string, direction array<double>, buckets array<bigint>, sketch array<bigint>"
    hashed = materialize(series.mapInPandas(hash_batches, schema))

    # Allow five standard deviations above the expected Hamming distance of a pair at the threshold.
    mean_hamming = 64 * SKETCH_WORDS * mismatch_prob
    candidates = _find_candidate_pairs(
        hashed,
        mean_hamming + 5 * math.sqrt(mean_hamming * (1 - mismatch_prob)),
        tile_size,
    )
    for side in "ab":
        unit_vectors = hashed.selectExpr(
            f"ticker AS ticker_{side}", f"direction AS {side}"
        )
        candidates = candidates.join(unit_vectors, f"ticker_{side}")
    dot_product = (
        "aggregate(zip_with(a, b, (x, y) -> x * y), 0d, (total, term) -> total + term)"
    )
    pairs = candidates.selectExpr(
        "ticker_a", "ticker_b", f"least({dot_product}, 1d) AS correlation"
    )
    return pairs.where(col("correlation") >= threshold)


def _find_candidate_pairs(
    hashed: DataFrame, max_hamming_distance: float, tile_size: int
) -> DataFrame:
    """Self-join on LSH buckets, salting large buckets into tiles to reduce skew without dropping candidates."""
    bucket_keys = ["band", "bucket"]
    members = hashed.select(
        "ticker", "sketch", posexplode("buckets").alias(*bucket_keys)
    )
    bucket_sizes = members.groupBy(*bucket_keys).count().where("count > 1")
    collisions = members.join(
        bucket_sizes.withColumn("tiles", ceil(col("count") / tile_size)), bucket_keys
    )
    left = collisions.selectExpr(
        *bucket_keys,
        "pmod(xxhash64(ticker), tiles) AS tile",
        "ticker AS ticker_a",
        "sketch AS a",
    )
    right = collisions.selectExpr(
        *bucket_keys,
        "explode(sequence(0, tiles - 1)) AS tile",
        "ticker AS ticker_b",
        "sketch AS b",
    )
    hamming_distance = sum(
        expr(f"bit_count(a[{word}] ^ b[{word}])") for word in range(SKETCH_WORDS)
    )
    return (
        left.join(right, [*bucket_keys, "tile"])
        .where(
            (col("ticker_a") < col("ticker_b"))
            & (hamming_distance <= max_hamming_distance)
        )
        .select("ticker_a", "ticker_b")
        .distinct()
    )


def _normalize_and_hash(
    batches: Iterator[pd.DataFrame], grid: np.ndarray, bands: int, bits: int
) -> Iterator[pd.DataFrame]:
    """Centre and L2-normalize each non-constant series, so dot products are correlations, and hash it once per band."""
    hyperplanes = np.random.default_rng(0).standard_normal(
        (len(grid), bands * bits + 64 * SKETCH_WORDS)
    )
    for batch in batches:
        matrix = to_dense_matrix(batch, grid)
        has_variance = matrix.min(axis=1) < matrix.max(axis=1)
        if not has_variance.any():
            continue
        centred = matrix[has_variance] - matrix[has_variance].mean(
            axis=1, keepdims=True
        )
        unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
        bucket_bits, sketch_bits = np.split(
            unit_vectors @ hyperplanes > 0, [bands * bits], axis=1
        )
        columns = {
            "direction": unit_vectors,
            "buckets": bucket_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits)),
            "sketch": np.packbits(sketch_bits, axis=1).view(np.int64),
        }
        yield pd.DataFrame(
            {
                "ticker": batch["ticker"][has_variance],
                **{name: list(rows) for name, rows in columns.items()},
            }
        )
