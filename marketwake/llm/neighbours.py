"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are built on a bounded sample and serialised with the tasks. Each candidate is assigned to one leaf per tree,
and each query selects leaves to probe using one priority queue over all trees. Candidates and queries are then
cogrouped by cell (a subtree small enough to fit in a task), and the candidates in the probed leaves are scored exactly.

The number of leaves to probe depends on the data, so it is calibrated: a sample of queries is answered by brute force,
and the search probes as many leaves as those queries needed to reach the target recall.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
)

from marketwake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_positions,
)
from marketwake.llm.forest import Forest
from marketwake.llm.vectors import as_matrix, deduplicate_vectors, normalize_rows
from marketwake.operators.ranking import top_n_per_group
from marketwake.workspace import materialize

log = logging.getLogger(__name__)

ArrowRows = pa.Table | pa.RecordBatch

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
SHORTLIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
SCORING_BATCH_SIZE = 256
SAMPLE_ROWS_PER_LEAF = 4


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.95,
    trees: int = 8,
    leaf_size: int = 128,
    sample_size: int = 32_768,
    calibration_queries: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Return the approximate top `k` candidates by inner product for each query, excluding the query's own id.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`.
    Ties are broken by the smaller id, and a query gets all candidates if there are fewer than `k`.

    The trees are built on at most `sample_size` candidates, and `recall` is measured on at most `calibration_queries`
    queries. A task holds up to roughly `block_size` candidates and `block_size` queries.

    A vector is ignored if it is null or zero, has a null or non-finite component, or has a null id. Rows are
    deduplicated by id, and shorter vectors are zero-padded.
    """
    queries = materialize(deduplicate_vectors(queries).dropna())
    # Identical vectors tie for every query, so only the k + 1 with the smallest ids can appear in a result.
    pruned_candidates = top_n_per_group(
        deduplicate_vectors(candidates).dropna(),
        ["embedding"],
        ["vec_id"],
        k + 1,
        "copy",
    )
    corpus = materialize(pruned_candidates.drop("copy"))

    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    corpus_size, corpus_dim, max_norm = corpus.agg(
        count("*"), F.max(F.size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    query_dim = queries.agg(F.max(F.size("embedding"))).first()[0]
    if not corpus_size or not query_dim:
        return corpus.sparkSession.createDataFrame([], RESULT_SCHEMA)

    space = _AugmentedSpace(max(corpus_dim, query_dim), max_norm)
    sample = space.lift_rows(_sample_vectors(corpus, sample_size))
    num_leaves = min(corpus_size / leaf_size, len(sample) / SAMPLE_ROWS_PER_LEAF)
    depth = math.ceil(math.log2(max(num_leaves, 1)))
    forest = Forest.grow(sample, trees, depth)
    num_probes = _calibrate_probe_count(
        forest, space, _sample_vectors(queries, calibration_queries), corpus, k, recall
    )

    leaves_per_cell = 1 << max(
        depth - math.ceil(math.log2(max(2 * corpus_size / block_size, 1))), 0
    )
    corpus_by_cell = _explode_by_cell(
        corpus, lambda batch: forest.leaves(space.lift_rows(batch)), leaves_per_cell
    )
    # Searching is expensive relative to the queries' size, so repartition to keep a low file count from limiting parallelism.
    queries = queries.repartition(
        max(
            len(queries.inputFiles()),
            corpus.sparkSession.sparkContext.defaultParallelism,
        )
    )
    queries_by_cell = _explode_by_cell(
        queries,
        lambda batch: [
            forest.probe(query, num_probes, k + 1)
            for query in space.lift_queries(batch)
        ],
        leaves_per_cell,
    )
    return _merge_shortlists(
        _build_block_shortlists(
            materialize(queries_by_cell), corpus_by_cell, space, k, block_size
        ),
        k,
    )


@dataclass(frozen=True)
class _AugmentedSpace:
    """Reduces maximum inner product search to Euclidean search by adding a dimension that gives candidates unit norm."""

    width: int
    longest: float

    def matrix(self, rows: ArrowRows) -> np.ndarray:
        return as_matrix(rows["embedding"], self.width)

    def lift_rows(self, rows: ArrowRows) -> np.ndarray:
        scaled = self.matrix(rows) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.sum(scaled**2, axis=1), 0))]
        )

    def lift_queries(self, queries: ArrowRows) -> np.ndarray:
        return np.column_stack(
            [normalize_rows(self.matrix(queries)), np.zeros(len(queries))]
        )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(size).toArrow()


def _calibrate_probe_count(
    forest: Forest,
    space: _AugmentedSpace,
    queries: pa.Table,
    corpus: DataFrame,
    k: int,
    recall: float,
) -> int:
    """Return the number of leaves to probe for the sampled `queries` to reach the target `recall`."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _exact_top_k(
                queries, batch, space.matrix(queries) @ space.matrix(batch).T, space, k
            )

    ground_truth = _merge_shortlists(
        corpus.mapInArrow(brute_force_search, SHORTLIST_SCHEMA), k
    ).select("query_id", "vec_id")
    neighbours = corpus.join(broadcast(ground_truth), "vec_id").toArrow()
    if not len(neighbours):
        return 1
    targets = space.lift_rows(neighbours)
    target_query_ids = neighbours["query_id"].to_numpy()
    query_pairs = zip(queries["vec_id"].to_numpy(), space.lift_queries(queries))
    required_probes = np.concatenate(
        [
            forest.probes_needed(query, targets[target_query_ids == query_id])
            for query_id, query in query_pairs
        ]
    )
    num_probes = int(np.quantile(required_probes, recall, method="higher"))
    log.info(
        "visiting %d leaves gives a recall of %.3f against brute force",
        num_probes,
        np.mean(required_probes <= num_probes),
    )
    return num_probes


def _explode_by_cell(
    vectors: DataFrame,
    get_leaves: Callable[[ArrowRows], Sequence],
    leaves_per_cell: int,
) -> DataFrame:
    """Return one row per vector and `cell`, listing the vector's `leaves` in that cell."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            sub_batch
            for input_batch in batches
            for sub_batch in _iter_batches(input_batch)
        ):
            leaves_per_row = get_leaves(batch)
            row_indices = lengths_to_parent_indices([len(x) for x in leaves_per_row])
            leaves = np.concatenate(leaves_per_row).astype(np.int32)
            leaves = leaves[np.lexsort([leaves, row_indices])]
            cells = leaves // leaves_per_cell
            group_starts = np.flatnonzero(
                np.diff(row_indices, prepend=-1) | np.diff(cells, prepend=-1)
            )
            leaf_lists = pa.ListArray.from_arrays(
                np.append(group_starts, len(leaves)), leaves
            )
            exploded = batch.take(row_indices[group_starts]).append_column(
                "cell", pa.array(cells[group_starts])
            )
            yield exploded.append_column("leaves", leaf_lists)

    return vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cell int, leaves array<int>"
    )


def _build_block_shortlists(
    queries_by_cell: DataFrame,
    corpus_by_cell: DataFrame,
    space: _AugmentedSpace,
    k: int,
    block_size: int,
) -> DataFrame:
    """Return each query's top `k` candidates per block.

    To handle skew, an oversized cell is salted into a grid of candidate slices by query slices.
    """

    def count_slices(df: DataFrame, slice_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_size).alias(f"{slice_col}s")
        )

    # Safe to broadcast: there is at most one cell per leaf, and the sample size bounds the number of leaves.
    grid = broadcast(
        materialize(
            count_slices(queries_by_cell, "query_slice").join(
                count_slices(corpus_by_cell, "row_slice"), "cell"
            )
        )
    )

    def group_by_block(df: DataFrame, salt_col: str, replicate_col: str) -> GroupedData:
        return (
            df.join(grid, "cell")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), f"{salt_col}s"))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(f"{replicate_col}s") - 1))
            )
            .drop("query_slices", "row_slices")
            .groupBy("cell", "query_slice", "row_slice")
        )

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _rerank(queries, candidates, space, k)

    cogrouped = group_by_block(queries_by_cell, "query_slice", "row_slice").cogroup(
        group_by_block(corpus_by_cell, "row_slice", "query_slice")
    )
    return cogrouped.applyInArrow(rerank, SHORTLIST_SCHEMA)


def _rerank(
    queries: pa.Table, candidates: pa.Table, space: _AugmentedSpace, k: int
) -> pa.Table:
    """Score each query against the candidates in the leaves it probes within this block, keeping the top `k`."""
    shortlists = [
        _build_shortlists(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), k)
    ]
    candidates_by_leaf = _group_by_leaf(candidates)
    candidate_matrix = space.matrix(candidates)
    for query_batch in _iter_batches(queries) if len(candidates) else ():
        scores = np.full((len(query_batch), len(candidates)), -np.inf)
        query_matrix = space.matrix(query_batch)
        for leaf, query_indices in _group_by_leaf(query_batch).items():
            if leaf in candidates_by_leaf:
                scores[np.ix_(query_indices, candidates_by_leaf[leaf])] = (
                    query_matrix[query_indices]
                    @ candidate_matrix[candidates_by_leaf[leaf]].T
                )
        shortlists.append(_exact_top_k(query_batch, candidates, scores, space, k))
    return pa.Table.from_batches(shortlists)


def _group_by_leaf(vectors: pa.Table) -> dict[int, np.ndarray]:
    leaf_lists = vectors["leaves"].combine_chunks()
    row_indices = lengths_to_parent_indices(leaf_lists.value_lengths().to_numpy())
    leaves = leaf_lists.flatten().to_numpy()
    order = np.argsort(leaves, kind="stable")
    unique_leaves, group_starts = np.unique(leaves[order], return_index=True)
    return dict(
        zip(unique_leaves.tolist(), np.split(row_indices[order], group_starts[1:]))
    )


def _exact_top_k(
    queries: ArrowRows,
    candidates: ArrowRows,
    scores: np.ndarray,
    space: _AugmentedSpace,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` candidates by `scores`, where a score of `-inf` excludes a candidate.

    Rounding error in a matrix product varies with position in the matrix. The top candidates are therefore rescored
    component by component, so that a pair gets the same score in every block and identical vectors tie.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix = space.matrix(queries)
    candidate_matrix = space.matrix(candidates)
    scores[query_ids[:, None] == candidate_ids] = -np.inf
    kth_index = max(len(candidates) - k, 0)
    tolerance = 1e-12 * space.longest * np.linalg.norm(query_matrix, axis=1)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance
    query_indices, candidate_indices = np.nonzero(
        scores >= np.maximum(threshold, -np.finfo(float).max)[:, None]
    )
    exact_scores = np.zeros(len(query_indices))
    for query_component, candidate_component in zip(query_matrix.T, candidate_matrix.T):
        exact_scores += (
            query_component[query_indices] * candidate_component[candidate_indices]
        )
    return _build_shortlists(
        query_ids[query_indices], candidate_ids[candidate_indices], exact_scores, k
    )


def _build_shortlists(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query, sorted by query id, with its top `k` distinct candidates."""
    order = np.lexsort([vec_ids, -scores, query_ids])
    is_first_occurrence = np.ones(len(order), bool)
    is_first_occurrence[1:] = (np.diff(query_ids[order]) != 0) | (
        np.diff(vec_ids[order]) != 0
    )
    unique_query_ids, counts = np.unique(
        query_ids[order[is_first_occurrence]], return_counts=True
    )
    top_indices = order[is_first_occurrence][lengths_to_positions(counts) < k]
    to_list_array = partial(
        pa.ListArray.from_arrays, lengths_to_offsets(np.minimum(counts, k))
    )
    return pa.record_batch(
        {
            "query_id": unique_query_ids,
            "vec_ids": to_list_array(vec_ids[top_indices]),
            "scores": to_list_array(scores[top_indices]),
        }
    )


def _merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge each query's shortlists in a streaming pass, so memory use does not grow with the number of shortlists."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            columns = zip(*map(_flatten_shortlists, [*carryover, batch]))
            merged = _build_shortlists(*map(np.concatenate, columns), k)
            yield merged[:-1]
            carryover = [merged[-1:]]
        yield from carryover

    return (
        shortlists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, SHORTLIST_SCHEMA)
        .select("query_id", "scores", posexplode("vec_ids").alias("place", "vec_id"))
        .selectExpr("query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score")
    )


def _flatten_shortlists(
    shortlists: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_ids = np.repeat(
        shortlists["query_id"].to_numpy(),
        shortlists["vec_ids"].value_lengths().to_numpy(),
    )
    return (
        query_ids,
        shortlists["vec_ids"].flatten().to_numpy(),
        shortlists["scores"].flatten().to_numpy(),
    )


def _iter_batches(rows: ArrowRows) -> Iterator[ArrowRows]:
    return (
        rows[start : start + SCORING_BATCH_SIZE]
        for start in range(0, len(rows), SCORING_BATCH_SIZE)
    )
