import numpy as np
import pytest

from marketwake.llm import embedding_dedup, jobs
from marketwake.llm.buckets import tiles
from marketwake.llm.embedding_dedup import ProductCodes, cluster_embeddings
from marketwake.llm.vectors import normalize_rows
from tests.llm.corpora import (
    embeddings,
    read_sample_table,
    reference_connected_components,
)


def brute_force_dedup(vectors, labels):
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(labels)), lambda a, b: adjacency[a, b]
    )
    return sorted(
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in component_ids.items()
    )


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    codes = ProductCodes.draw(width=12, threshold=0.9, codes=1, blocks=3, words=16)
    a, b, c = codes.words[0]
    directions = (a[:, None, None] + b[None, :, None] + c[None, None, :]).reshape(
        -1, 12
    )
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((50, 12)))
    scores = unit_vectors @ directions.T
    assert np.array_equal(
        codes.decode(unit_vectors),
        np.nonzero(scores >= scores.max(axis=1, keepdims=True) - codes.slack),
    )


def test_pairs_at_threshold_share_a_filter_and_unrelated_vectors_rarely_collide():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    noise = rng.standard_normal((3000, 64))
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    codes = ProductCodes.draw(64, 0.98)
    base_hits, perturbed_hits = (
        set(zip(*codes.decode(x)))
        for x in (unit_vectors, 0.98 * unit_vectors + np.sqrt(1 - 0.98**2) * orthogonal)
    )
    assert len({row for row, _ in base_hits & perturbed_hits}) == 3000
    assert len({filter_id for _, filter_id in base_hits}) > 0.999 * len(base_hits)


@pytest.mark.parametrize("crowd_size", [8, 1000])
def test_dense_cluster_duplicates_and_chain_match_brute_force(
    small_batches, crowd_size
):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(24) + rng.choice([0.04, 0.14], (150, 1)) * rng.normal(
        size=(150, 24)
    )
    angles = 0.15 * np.arange(15)
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((15, 22))])
    vectors = np.vstack(
        [
            cluster,
            np.tile(cluster[0], (100, 1)),
            1e-200 * cluster[:5],
            chain,
            rng.normal(size=(50, 24)),
        ]
    )
    labels = np.where(np.arange(320) < 250, rng.integers(2, size=320), 0)
    order = rng.permutation(320)
    vectors, labels = vectors[order], labels[order]
    df = embeddings(small_batches, zip(range(320), vectors, labels.tolist()))
    result_df = cluster_embeddings(df, crowd_size=crowd_size, slice_size=16)
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(vectors, labels)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "tiles",
        lambda *args: tile_dfs.append(tiles(*args)) or tile_dfs[0],
    )
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(32) + 0.02 * rng.standard_normal((2000, 32))
    result_df = cluster_embeddings(
        embeddings(
            spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(cluster)]
        )
    )
    assert {(row.n_links, row.component_id) for row in result_df.collect()} == {
        (1999, 0)
    }
    assert tile_dfs[0].isEmpty()


def test_invalid_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (12, [1.0], None),
        (13, [1.0], None),
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (20, None, 1),
        (21, [2.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    actual = cluster_embeddings(
        embeddings(spark, rows).selectExpr("*", "1 AS node", "2 AS digest")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        *((n, 0, n, True) for n in range(14)),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    embeddings_pdf = read_sample_table(sample, "embeddings").sort_values("vec_id")
    expected = brute_force_dedup(
        np.stack(embeddings_pdf.embedding).astype(float),
        embeddings_pdf.label.to_numpy(),
    )
    assert (
        sorted(map(tuple, jobs.embedding_duplicates(spark, sample.dir).collect()))
        == expected
    )
