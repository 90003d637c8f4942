from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from marketwake.llm.frames import sample_labelled_texts, sample_per_class
from marketwake.llm.text import Words, slices

TEXTS = st.lists(st.text("abcÉé1 .\n語", max_size=30), min_size=1, max_size=5)


def decode_words(words):
    return "".join(map(chr, words.spelling)).split()


@given(TEXTS)
def test_words_are_lowercased_alphanumeric_runs(texts):
    words = Words.of(pa.array(texts))
    expected = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    assert [decode_words(words)[code] for code in words.codes] == sum(expected, [])
    assert len(set(words.keys())) == len(words)


@given(TEXTS, st.integers(1, 6))
def test_ngrams_map_one_to_one_to_keys(texts, size):
    words = Words.of(pa.array(texts))
    padded = [f" {word} " if size > 1 else word for word in decode_words(words)]
    expected = [
        (n, word[i : i + size])
        for n, word in enumerate(padded)
        for i in range(len(word) - size + 1)
    ]
    word_indices, keys = words.ngrams(size)
    ngrams = [ngram for _, ngram in expected]
    assert word_indices.tolist() == [word_index for word_index, _ in expected]
    assert len(set(zip(ngrams, keys))) == len(set(ngrams)) == len(set(keys))


def test_slices_cover_each_row_once_without_splitting_texts():
    texts = pa.array(["a" * size for size in (0, 3, 50, 1, 0, 9, 9, 0)])[1:]
    assert np.concatenate(
        [np.arange(7)[row_slice] for row_slice in slices(texts, 10)]
    ).tolist() == list(range(7))
    assert not list(slices(texts[:0]))


def test_sampling_is_capped_per_class_and_independent_of_partitioning(spark):
    lang_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'common' END AS lang"
    df = spark.range(1000).selectExpr("id AS doc_id", lang_expr)
    samples = [
        sorted(sample_per_class(input_df, "lang", 50).collect())
        for input_df in (df, df.repartition(7))
    ]
    assert Counter(row.lang for row in samples[0]) == {"rare": 5, "common": 50}
    assert samples[0] == samples[1]


def test_sampling_handles_heavily_duplicated_class(spark):
    df = spark.range(30_000).selectExpr("id % 3 AS doc_id", "'copies' AS lang")
    assert sample_per_class(df, "lang", 2).distinct().count() == 2


def test_training_sample_excludes_duplicates_and_invalid_labels(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (None, "d")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 1), (3, None), (4, 7), (None, 0)], "doc_id long, label int"
    )
    assert [
        tuple(row) for row in sample_labelled_texts(docs_df, labels_df, 10).collect()
    ] == [(1, "a")]
