import base64
import hashlib
import sys
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from marketwake.llm import jobs
from marketwake.llm.bpe import SPLIT_PATTERN, BytePairCodec
from marketwake.llm.chunks import ID_TYPE, ChunkEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_sample_table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_file(f"{tokenizer_dir}/{jobs.MULTILINGUAL_RANKS}")


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = map(
        bytes.split,
        Path(tokenizer_dir, jobs.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    encoding = make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", min_size=1, max_size=40),
)
def test_backtracking_matches_tiktoken_for_any_rank_table(tokens, piece):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert BytePairCodec(ranks).encode_piece(piece.encode()) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(piece)


@settings(max_examples=500)
@given(
    st.lists(
        st.text("as'tZ1é. \n\t\u00a0\u2003\x1c\x7f", max_size=25),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_preserves_pretokenization_boundaries(texts):
    def bracket_pieces(text):
        return "".join(f"[{piece}]" for piece in SPLIT_PATTERN.findall(text)).encode()

    encoder = ChunkEncoder(
        lambda chunks: pa.array(
            map(bracket_pieces, chunks.to_pylist()), pa.large_binary()
        )
    )
    for batch in (texts[:1], texts):
        assert encoder(pa.array(batch)).to_pylist() == list(map(bracket_pieces, batch))


def test_all_unicode_letters_and_numbers_match_tiktoken(codec, expected_ids):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a contraction after a letter or number, but is grouped with any other preceding symbol.
    texts = [f"{character}'s" for character in characters]
    actual_ids = ChunkEncoder(codec._encode_chunks)(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual_ids) if ids != expected_ids(text)
    ] == []


def test_cache_eviction_does_not_change_token_ids(codec, expected_ids, monkeypatch):
    monkeypatch.setattr("marketwake.llm.chunks.MEMO_BYTES", 2000)
    monkeypatch.setattr("marketwake.llm.bpe.REMEMBERED_PAIRS", 10)
    encoder = ChunkEncoder(codec._encode_chunks)
    for text in (prose(seed, 40) for seed in range(12)):
        assert encoder(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec, expected_ids):
    encoded_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "ids", codec.encode("text")
    )
    for row in encoded_df.withColumn("decoded", codec.decode("ids")).collect():
        assert (row.ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )


def test_invalid_utf8_becomes_replacement_character(spark, codec):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        invalid_df.select(codec.round_trip("text")).first()[0].decoded
        == "a\ufffdb".encode()
    )


def test_encoding_time_is_linear_in_piece_length(codec):
    def time_encoding(repeats):
        start = time.thread_time()
        codec.encode_piece(b"abra" * repeats)
        return time.thread_time() - start

    time_encoding(10)
    assert time_encoding(100_000) < 60 * time_encoding(5_000)


def test_empty_input_and_null_ids_return_empty_results(spark, codec):
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )
    assert (
        spark.createDataFrame([(None,)], "ids binary")
        .select(codec.decode("ids"))
        .first()[0]
        == b""
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, codec):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.createDataFrame([(b"\xff" * 4,)], "ids binary").select(
            codec.decode("ids")
        ).collect()
    with pytest.raises(ValueError):
        BytePairCodec({b"a": 0})


def test_all_sample_documents_round_trip(spark, sample, expected_ids):
    actual = {
        row.doc_id: tuple(row)[1:]
        for row in jobs.token_round_trip(spark, sample.dir).collect()
    }
    for row in read_sample_table(sample, "documents").itertuples():
        ids = expected_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        )
        assert actual.pop(row.doc_id) == (len(ids) // 4, *digests)
    assert not actual
