"""Verify candidate pairs that share a bucket and group the verified edges into connected components.

Pairs are never materialised as rows. Each bucket is split into tiles of bounded size, and a task compares the members
of a tile in memory and emits only a spanning forest of the edges it finds.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketwake.llm.frames import join_lookup
from marketwake.operators.graph import connected_components
from marketwake.workspace import materialize

TILE_KEY = ["bucket", "tile"]


def find_candidate_buckets(entries_df: DataFrame) -> DataFrame:
    """Return the buckets in `entries_df` (bucket, node) that contain at least one candidate pair.

    An optional `clique` column groups nodes that are already known to be linked. Each bucket is returned with its
    `largest` clique and the number of its nodes inside (`settled`) and outside (`open`) that clique.
    """
    if "clique" not in entries_df.columns:
        bucket_sizes_df = entries_df.groupBy("bucket").count().filter("count > 1")
        return bucket_sizes_df.selectExpr(
            "bucket", "0L AS largest", "0L AS settled", "count AS open"
        )
    return (
        entries_df.groupBy("bucket", "clique")
        .count()
        .withColumn("settled", expr("if(clique IS NULL, 0, count)"))
        .groupBy("bucket")
        .agg(
            F.max(struct("settled", "clique")).alias("top"),
            F.sum("count").alias("nodes"),
        )
        .selectExpr(
            "bucket",
            "top.clique AS largest",
            "top.settled",
            "nodes - top.settled AS open",
        )
        .filter("open > 0 AND open + settled > 1")
    )


def tiles(entries_df: DataFrame, buckets_df: DataFrame, slice_size: int) -> DataFrame:
    """Assign entries to tiles so that each candidate pair in a bucket is compared exactly once.

    Each bucket in `buckets_df`, as returned by `find_candidate_buckets`, is hash-partitioned into slices of about
    `slice_size` nodes, with one `tile` per slice and one per pair of slices. Two nodes in a tile are compared if their
    `side` values sum to zero. A bucket's largest clique gets its own slices, which are paired only with the slices
    outside the clique.
    """
    slice_counts_df = buckets_df.selectExpr(
        "bucket",
        "largest",
        *(
            f"ceil({kind} / {slice_size}) AS {kind}_slices"
            for kind in ("open", "settled")
        ),
    )
    in_largest_clique = (
        col("clique") == col("largest")
        if "clique" in entries_df.columns
        else lit(False)
    )
    node_hash = xxhash64("node")
    open_slices = col("open_slices")
    slice_id = when(
        in_largest_clique, open_slices + pmod(node_hash, "settled_slices")
    ).otherwise(pmod(node_hash, open_slices))
    num_paired_slices = when(in_largest_clique, open_slices).otherwise(col("slices"))
    return (
        join_lookup(entries_df, slice_counts_df, "bucket", "inner")
        .withColumns({"own": slice_id, "slices": open_slices + col("settled_slices")})
        .withColumn("other", explode(sequence(lit(0), num_paired_slices - 1)))
        .selectExpr(
            *entries_df.columns,
            "least(own, other) * slices + greatest(own, other) AS tile",
            "CAST(sign(own - other) AS tinyint) AS side",
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    verify_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `verify_fn` to batches of complete tiles, passing each batch and the offsets of its tile boundaries."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            bucket, tile = (rows[name].to_numpy() for name in TILE_KEY)
            tile_starts = np.flatnonzero(
                np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
            )
            if tile_starts[-1]:
                yield verify_fn(rows[: tile_starts[-1]], tile_starts)
            pending = [rows[tile_starts[-1] :]]
        for rows in pending:
            yield verify_fn(rows, np.array([0, len(rows)]))

    return (
        tiled_df.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "node")
        .mapInArrow(verify_partition, schema)
    )


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots` maps each row directly to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def min_reachable_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """For each `node` in `edges_df` (source, target), return the minimum `first_id` in its connected component."""
    members_df = materialize(
        connected_components(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(members_df, min_ids_df, "component", "inner").select(
        "node", "component_id"
    )
