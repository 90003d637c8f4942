import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marketwake.llm import golay, jobs, simhash
from marketwake.llm.buckets import find_candidate_buckets, tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    reference_connected_components,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def reference_simhash_clusters(fingerprints):
    return reference_connected_components(
        fingerprints,
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3,
    )


def test_words_within_hamming_distance_two_share_a_codeword():
    error_masks = np.array(
        [0, *(1 << a | 1 << b for a in range(23) for b in range(a + 1))]
    )
    for word in np.random.default_rng(0).integers(1 << 23, size=200):
        positions, codeword_ids = golay.find_nearby_codewords(word ^ error_masks)
        assert set(np.bincount(positions)) <= {1, 6}
        assert len(
            set(positions[np.isin(codeword_ids, codeword_ids[positions == 0])])
        ) == len(error_masks)


@pytest.mark.parametrize("keys_of", [simhash.fuzzy_keys, simhash.fine_keys])
def test_fingerprints_within_hamming_distance_three_share_a_key(keys_of):
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    for fingerprint in np.random.default_rng(1).integers(
        2**64, size=12, dtype=np.uint64
    ):
        positions, keys = map(
            np.concatenate,
            zip(*keys_of((np.array(error_masks, "u8") ^ fingerprint).view("i8"))),
        )
        assert len(np.unique(positions[np.isin(keys, keys[positions == 0])])) == len(
            error_masks
        )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "One\tTWO", "a b c d", "É é x"]
    actual = documents(spark, texts).select(simhash.fingerprint("text")).collect()
    assert [row[0] % 2**64 for row in actual] == list(map(plain_fingerprint, texts))


def test_tiles_cover_each_pair_in_skewed_bucket_exactly_once(spark):
    entries_df = spark.range(61).selectExpr("id div 60 AS bucket", "id AS node")
    rows_by_tile = defaultdict(list)
    for row in tiles(
        entries_df, find_candidate_buckets(entries_df), slice_size=8
    ).collect():
        rows_by_tile[row.bucket, row.tile].append(row)
    pairs = (pair for rows in rows_by_tile.values() for pair in combinations(rows, 2))
    compared_pairs = [
        tuple(sorted([a.node, b.node])) for a, b in pairs if a.side + b.side == 0
    ]
    assert sorted(compared_pairs) == list(combinations(range(60), 2))
    assert max(map(len, rows_by_tile.values())) < 30


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    # These fingerprints all share two segments.
    skewed_df = (
        spark.range(2000).selectExpr("shiftleft(xxhash64(id), 42) AS node").distinct()
    )
    tiles_df = simhash.build_candidate_tiles(skewed_df, slice_size=2000, crowd_size=100)
    assert tiles_df.groupBy("bucket").count().selectExpr("max(count)").first()[0] <= 100


@pytest.mark.parametrize("crowd_size", [25, 1000])
def test_dense_cluster_and_long_chain_match_brute_force(small_batches, crowd_size):
    rng = random.Random(3)
    cluster = [
        -12345 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(0, 5)))
        for _ in range(400)
    ]
    chain = [0x5555_3333_0F0F_00FF ^ (1 << 3 * step) - 1 for step in range(20)]
    fingerprints = dict(enumerate(rng.sample(cluster + chain, 420)))
    df = small_batches.createDataFrame(
        list(fingerprints.items()), "id long, fingerprint long"
    )
    actual = simhash.cluster_fingerprints(
        df, slice_size=16, crowd_size=crowd_size
    ).collect()
    assert {row.id: row.component_id for row in actual} == reference_simhash_clusters(
        fingerprints
    )


def test_sample_matches_brute_force(spark, sample):
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text)
        for row in read_sample_table(sample, "documents").itertuples()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_simhash_clusters(fingerprints).items()
    ]
    assert sorted(
        map(tuple, jobs.simhash_classes(spark, sample.dir).collect())
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c = (prose(seed, 2000) for seed in range(3))
    rows = [
        (7, a),
        (3, a.upper() + " end"),
        (None, a),
        (5, b),
        (5, b),
        (None, c),
        (None, c),
        (9, None),
        (8, " "),
    ]
    df = spark.createDataFrame(
        [(*row, "k", 1) for row in rows],
        "doc_id long, text string, key string, copy int",
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected_shuffles = (
        2  # One for the documents and one for the cluster representatives.
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == expected_shuffles
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*rows[i], "k", 1) for i in (1, 3, 5, 8)
    )


def test_empty_input_has_no_clusters_and_unsupported_distance_is_rejected(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        simhash.cluster_near_duplicates(documents(spark, []), max_distance=4)
