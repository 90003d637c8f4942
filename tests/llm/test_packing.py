import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketwake.llm import jobs
from marketwake.llm.best_fit import plan_best_fit
from marketwake.llm.chunks import ID_TYPE
from marketwake.llm.packing import (
    ByteLevelTokenizer,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return ByteLevelTokenizer(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")


@pytest.fixture(scope="module")
def plain_pieces(tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")
    hf_tokenizer.encode_special_tokens = True

    def split_into_pieces(rows, capacity):
        for doc_id, text in rows:
            ids = np.array(
                [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
                ID_TYPE,
            )
            for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
                start = max(end - capacity, 0)
                yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()

    return split_into_pieces


def reference_bin_fills(lengths, capacity):
    """Return the sorted bin fill levels produced by sequential best-fit decreasing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def validate_and_get_bin_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=150)
        )
    )
)
def test_plan_matches_sequential_best_fit_decreasing(case):
    capacity, lengths = case
    items = [
        (step, i)
        for step in plan_best_fit(Counter(lengths), capacity)
        for i in range(step.count)
    ]
    placements = [
        (
            step.first_bin + i // step.per_bin,
            step.first_offset + i % step.per_bin * step.length,
            step.length,
        )
        for step, i in items
    ]
    assert validate_and_get_bin_fills(placements) == reference_bin_fills(
        lengths, capacity
    )
    expected_items = sorted(
        (length, i) for length, count in Counter(lengths).items() for i in range(count)
    )
    assert (
        sorted((step.length, step.first_item + i) for step, i in items)
        == expected_items
    )


def test_plan_stays_small_for_a_trillion_items_and_rejects_oversized_items():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), 1)
    )
    assert len(list(plan_best_fit(counts, 2048))) < 20_000
    with pytest.raises(ValueError):
        list(plan_best_fit({9: 1}, 8))


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, tokenizer, plain_pieces
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]),
        (1, ""),
        (None, "no id"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS ids", "2 AS piece"
    )
    packed_df = pack_pieces(
        tokenize_and_split(df, tokenizer, end_id=0, capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(plain_pieces(rows, 64))
    assert max(map(len, sequences.values())) == 4 * 64


def test_packs_skewed_lengths_across_many_partitions(spark):
    columns = ["if(id % 3 = 0, 7, id % 50 + 1) AS length", "0 AS offset", "id AS task"]
    pieces_df = spark.range(900, numPartitions=9).selectExpr(*columns)
    placements = (
        pack_pieces(pieces_df, capacity=50)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert validate_and_get_bin_fills(placements) == reference_bin_fills(
        [row.length for row in pieces_df.collect()], 50
    )


def test_empty_input_has_no_pieces_and_unsupported_tokenizer_is_rejected(
    spark, tokenizer_dir
):
    assert jobs.build_packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ByteLevelTokenizer(f"{tokenizer_dir}/word_bpe_49k.json")


def test_sample_matches_reference_tokenizer_and_best_fit(spark, sample, plain_pieces):
    actual = jobs.packed_sequences(spark, sample.dir).collect()
    docs_pdf = read_sample_table(sample, "documents")
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in plain_pieces(zip(docs_pdf.doc_id, docs_pdf.text), 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert validate_and_get_bin_fills(placements) == reference_bin_fills(
        [piece[3] for piece in expected], 2048
    )
