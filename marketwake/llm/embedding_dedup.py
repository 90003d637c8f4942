"""Cluster near-duplicate embeddings using spherical-cap locality-sensitive filters.

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. The directions of a random
product code are all sums of one random vector from each of a few blocks. There are billions, but those that a vector
passes can be list-decoded block by block (Becker, Ducas, Gama and Laarhoven, 2016). Similar vectors share a filter,
while unrelated ones almost never do.

Each vector's threshold is a fixed slack below its best score, so every vector passes at least one filter. With the
defaults a vector passes about 40, and a pair with a cosine similarity of exactly 0.98 is missed with probability below
one in a million.

A dense group of near-duplicates would collide in every one of its filters. However, vectors within half the threshold
angle of a common centroid form a clique, so their links are counted directly and they are compared only with vectors
outside the clique.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketwake.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from marketwake.llm.buckets import (
    map_tiles,
    find_candidate_buckets,
    min_reachable_ids,
    tiles,
    union_links,
)
from marketwake.llm.frames import join_lookup
from marketwake.llm.vectors import as_matrix, deduplicate_vectors, normalize_rows
from marketwake.workspace import materialize

# Filter slack, as a multiple of the Euclidean distance between two unit vectors at the similarity threshold.
SLACK_PER_DISTANCE = 1.5

DECODE_BATCH_SIZE = 512
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProductCodes:
    """Independent random product codes; `words` is indexed by code, block, word and component."""

    words: np.ndarray
    slack: float

    @classmethod
    def draw(
        cls,
        width: int,
        threshold: float,
        codes: int = 4,
        blocks: int = 4,
        words: int = 256,
    ) -> "ProductCodes":
        slack = SLACK_PER_DISTANCE * math.sqrt(2 * (1 - threshold))
        return cls(
            np.random.default_rng(0).standard_normal(
                (codes, blocks, words, width), np.float32
            ),
            slack,
        )

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, filter ids) for the filters that each unit vector passes, sorted by row and filter.

        A partial codeword is extended only while its score is within the slack of the best score, so every explored
        branch yields a filter.
        """
        num_codes, num_blocks, num_words, width = self.words.shape
        scores = (units.astype(np.float32) @ self.words.reshape(-1, width).T).reshape(
            -1, num_blocks, num_words
        )
        score_gaps = scores.max(axis=2, keepdims=True) - scores
        score_rows = np.arange(len(scores))
        filter_ids = score_rows % num_codes
        slack = np.full(len(scores), self.slack, np.float32)
        for block in range(num_blocks):
            branches, word_ids = np.nonzero(
                score_gaps[score_rows, block] <= slack[:, None]
            )
            score_rows = score_rows[branches]
            filter_ids = filter_ids[branches] * num_words + word_ids
            slack = slack[branches] - score_gaps[score_rows, block, word_ids]
        return score_rows // num_codes, filter_ids


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    codes: int = 4,
    crowd_size: int = 64,
    slice_size: int = 512,
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows by linking those with equal labels and cosine similarity >= `threshold`.

    Returns one row per id: `n_links` is the number of other vectors linked directly, `component_id` is the smallest id
    in the connected component and `kept` marks the row with that id. Every link is verified in double precision.
    Increasing `codes` improves recall. `crowd_size` and `slice_size` affect only performance, never the result.

    A row has no links if its label is null or its vector is null, zero or has a null or non-finite component.
    Short vectors are zero-padded. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    is_comparable = col("embedding").isNotNull() & col("label").isNotNull()
    digest = struct(
        *(
            xxhash64(lit(salt), "label", "embedding").alias(salt)
            for salt in ("high", "low")
        )
    )
    hashed_df = materialize(
        deduplicate_vectors(embeddings_df, "label").withColumn(
            "digest", when(is_comparable, digest)
        )
    )
    comparable_df = hashed_df.filter("digest IS NOT NULL")
    width = comparable_df.agg(F.max(size("embedding"))).first()[0] or 1

    distinct_df = comparable_df.groupBy("digest", "label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    nodes_df = materialize(
        _with_filters(distinct_df, ProductCodes.draw(width, threshold, codes))
    )
    cliques_df = materialize(_find_cliques(nodes_df, threshold, crowd_size, width))
    entries_df = _build_bucket_entries(
        nodes_df.join(cliques_df.select("node", "clique"), "node", "left"), "clique"
    )
    tiled_df = tiles(entries_df, find_candidate_buckets(entries_df), slice_size)
    verified_links_df = map_tiles(
        tiled_df.join(
            nodes_df.select("node", "copies", "embedding", "filters"), "node"
        ),
        partial(_verify_tiles, width=width, threshold=threshold),
        "node long, leader long, partners long",
    )
    clique_stats_df = cliques_df.groupBy("clique").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("vectors")
    )
    clique_links_df = join_lookup(cliques_df, clique_stats_df, "clique").selectExpr(
        "node", "leader", "vectors - copies AS partners"
    )
    links_df = materialize(verified_links_df.unionByName(clique_links_df))

    edges_df = links_df.selectExpr("node AS source", "leader AS target")
    clusters_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(
            min_reachable_ids(nodes_df.withColumn("first_id", col("node")), edges_df),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "coalesce(partners, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
    )
    clustered_df = join_lookup(
        comparable_df.select("vec_id", "digest"), clusters_df, "digest"
    ).drop("digest")
    singletons_df = hashed_df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered_df.unionByName(singletons_df).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _with_filters(vectors_df: DataFrame, codes: ProductCodes) -> DataFrame:
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                units = normalize_rows(
                    as_matrix(
                        batch[start : start + DECODE_BATCH_SIZE], codes.words.shape[-1]
                    )
                )
                row_indices, filter_ids = codes.decode(units)
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_indices)), filter_ids
                )

    return vectors_df.withColumn(
        "filters", arrow_udf(decode_batches, "array<long>")("embedding")
    )


def _build_bucket_entries(nodes_df: DataFrame, *extra_cols: str) -> DataFrame:
    exploded_df = nodes_df.select(
        "node", "label", *extra_cols, explode("filters").alias("filter")
    )
    return exploded_df.select(
        xxhash64("label", "filter").alias("bucket"), "node", "filter", *extra_cols
    )


def _find_cliques(
    nodes_df: DataFrame, threshold: float, crowd_size: int, width: int
) -> DataFrame:
    """Group nodes by their largest bucket of at least `crowd_size` nodes and return those near their group centroid."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clique_ids, group_indices = np.unique(
                batch["clique"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(clique_ids), width))
            np.add.at(
                sums,
                group_indices,
                normalize_rows(as_matrix(batch["embedding"], width)),
            )
            yield pa.record_batch({"clique": clique_ids, "sum": pa.array(list(sums))})

    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        units = normalize_rows(as_matrix(vectors, width))
        centroids = as_matrix(centroids, width)
        min_dot = (
            math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
        ) * np.linalg.norm(centroids, axis=1)
        return pa.array(np.sum(units * centroids, axis=1) > min_dot)

    entries_df = _build_bucket_entries(nodes_df)
    hot_entries_df = join_lookup(
        entries_df,
        entries_df.groupBy("bucket").count().filter(col("count") >= crowd_size),
        "bucket",
        "inner",
    )
    assignments_df = hot_entries_df.groupBy("node").agg(
        F.max(struct("count", "bucket"))["bucket"].alias("clique")
    )
    members_df = materialize(
        assignments_df.join(nodes_df.select("node", "copies", "embedding"), "node")
    )
    centroids_df = (
        members_df.mapInArrow(compute_partial_sums, "clique long, sum array<double>")
        .select("clique", posexplode("sum"))
        .groupBy("clique", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("clique")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    in_clique = arrow_udf(is_near_centroid, "boolean")("embedding", "centre")
    return (
        join_lookup(members_df, centroids_df, "clique")
        .filter(in_clique)
        .select("node", "copies", "clique")
    )


def _verify_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, width: int, threshold: float
) -> pa.RecordBatch:
    """Return each linked node's union-find root (`leader`) and number of linked vectors (`partners`) per tile."""
    nodes, sides, copies, bucket_filters = (
        rows[name].to_numpy() for name in ("node", "side", "copies", "filter")
    )
    cliques = rows["clique"].fill_null(0).to_numpy()
    no_clique = rows["clique"].is_null().to_numpy(zero_copy_only=False)
    units = normalize_rows(as_matrix(rows["embedding"], width))
    root_nodes = nodes.copy()
    link_counts = np.zeros(len(rows), np.int64)
    for start, end in pairwise(offsets):
        left, right = (
            start + np.flatnonzero(sides[start:end] != side) for side in (1, -1)
        )
        is_match = units[left] @ units[right].T >= threshold
        is_match &= (sides[left, None] != 0) | (left[:, None] < right)
        is_match &= (
            no_clique[left, None]
            | no_clique[right]
            | (cliques[left, None] != cliques[right])
        )
        if is_match.any():
            earlier_mask = _earlier_filter_mask(
                rows["filters"][start:end], bucket_filters[start]
            )
            left_idx, right_idx = np.nonzero(
                is_match
                & (earlier_mask[left - start] @ earlier_mask[right - start].T == 0)
            )
            left = left[left_idx]
            right = right[right_idx]
            roots = np.arange(end - start)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_links(roots, left - start, right - start)
            root_nodes[start:end] = nodes[start + roots]
    return pa.record_batch(
        {"node": nodes, "leader": root_nodes, "partners": link_counts}
    ).filter(link_counts > 0)


def _earlier_filter_mask(filters: pa.ListArray, current_filter: int) -> np.ndarray:
    """Return a vector-by-filter incidence matrix for the shared filters with ids below `current_filter`.

    Similar vectors collide in many filters. Counting a pair only in its first shared filter avoids double counting.
    """
    row_indices = lengths_to_parent_indices(filters.value_lengths().to_numpy())
    filter_ids = filters.flatten().to_numpy()
    earlier_filters, col_indices = np.unique(
        filter_ids[filter_ids < current_filter], return_inverse=True
    )
    incidence = np.zeros((len(filters), len(earlier_filters)), np.float32)
    incidence[row_indices[filter_ids < current_filter], col_indices] = 1
    return incidence[:, incidence.sum(axis=0) > 1]
