"""Embedding preprocessing shared by the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, when

from marketwake.operators.ranking import first_per_key


def deduplicate_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null `vec_id`, with `embedding` set to null if the vector is invalid.

    A valid vector has only finite components, at least one of them nonzero. Among rows with the same id, the one with
    the lexicographically smallest valid vector is kept.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_embedding = when(
        is_finite & exists("embedding", lambda x: x != 0), col("embedding")
    )
    cleaned = embeddings.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long").alias("vec_id"),
        valid_embedding.alias("embedding"),
        *extra_cols
    )
    return first_per_key(
        cleaned, ["vec_id"], [col("embedding").isNull(), "embedding", *extra_cols]
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to a float64 matrix with one vector per row, zero-padding each to `width` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its largest absolute component first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
