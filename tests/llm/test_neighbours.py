import numpy as np
import pytest

from marketwake.llm import jobs
from marketwake.llm.forest import Forest
from marketwake.llm.neighbours import nearest_neighbours
from tests.llm.corpora import embeddings, read_sample_table


def validate_and_compute_recall(result_pdf, vectors, query_ids, k=20):
    """Validate the shape, ordering and scores of a result, and return its recall@k."""
    assert sorted(set(result_pdf.query_id)) == list(query_ids)
    hits = 0
    for query_id, group in result_pdf.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        assert (
            group["rank"].tolist() == list(range(1, k + 1))
            and len(set(group.vec_id) - {query_id}) == k
        )
        assert group.score.tolist() == pytest.approx(
            scores[group.vec_id].tolist(), abs=1e-12
        )
        assert list(zip(-group.score, group.vec_id)) == sorted(
            zip(-group.score, group.vec_id)
        )
        hits += len(set(true_neighbours) & set(group.vec_id))
    return hits / k / len(query_ids)


def test_search_starts_at_query_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(0).standard_normal((400, 8))
    forest = Forest.grow(points, trees=3, depth=4)
    visit_order = list(forest.search(points[0]))
    assert sorted(visit_order) == list(range(48))
    assert visit_order[:3] == forest.leaves(points[:1])[0].tolist()
    assert (
        np.bincount(forest.leaves(points).ravel()).tolist()
        == forest.sample_counts.tolist()
    )


def test_clustered_neighbours_need_few_probes():
    rng = np.random.default_rng(1)
    points = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    forest = Forest.grow(points, trees=8, depth=6)
    assert max(forest.probes_needed(points[0], points[1:20])) <= 16


def test_recall_on_sample(spark, sample):
    vectors = np.stack(
        read_sample_table(sample, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    result_pdf = jobs.embedding_neighbours(spark, sample.dir).toPandas()
    assert (
        validate_and_compute_recall(result_pdf, vectors, range(0, len(vectors), 20))
        >= 0.9
    )


def test_recall_with_varying_norms_duplicates_and_small_blocks(small_batches):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = 3 * rng.standard_normal(16)
    df = embeddings(
        small_batches, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    result = nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, leaf_size=16, sample_size=500, block_size=100
    )
    result = result.toPandas()
    assert validate_and_compute_recall(result, vectors, range(0, 3000, 10)) >= 0.9
    assert result[result.query_id == 0].sort_values("rank").vec_id.tolist() == list(
        range(3, 63, 3)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (2, [3.0]),
        (1, [1.0, 1.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(
        spark, [(*row, None) for row in [*valid_rows, *enumerate(invalid_vectors, 10)]]
    )
    df = df.selectExpr("*", "1 AS score", "2 AS cell")
    actual = nearest_neighbours(df.where("vec_id NOT IN (1, 2, 3)"), df).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )
