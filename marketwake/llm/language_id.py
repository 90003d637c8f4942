"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen (2016). The cost of an in-vocabulary word is its negative log frequency in
each language. The cost of an out-of-vocabulary word is the mean cost of its longest in-vocabulary n-grams.
The language with the lowest total cost is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log

from marketwake.llm.arrays import softmax
from marketwake.llm.frames import sample_per_class
from marketwake.llm.text import Words, map_slices, slices, sanitize_text
from marketwake.workspace import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
LETTERS_AND_MARKS = "LM"

# Smoothing: a word or n-gram unseen in a language is assumed to be this many times rarer than the rarest entry kept.
UNSEEN_FACTOR = 10


@dataclass(frozen=True)
class CostTable:
    """Negative log frequencies of whole words or of n-grams of one `size`: a row per key, a column per language."""

    size: int
    keys: pd.Index
    costs: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    backoff: list[CostTable]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        documents_per_language: int = 2000,
        longest_ngram: int = 5,
        max_entries: int = 200_000,
    ) -> "LanguageIdentifier":
        """Train on `documents` (doc_id, text, lang); rows without a `lang` are ignored.

        Features are counted in Spark over the full texts of at most `documents_per_language` ids per language. The
        model keeps the `max_entries` most frequent words and n-grams, which bounds the data collected to the driver
        and sent to the tasks.
        """
        sample = sample_per_class(documents, "lang", documents_per_language)
        counts = materialize(
            sample.select("lang", sanitize_text("text").alias("text"))
            .mapInArrow(
                partial(_count, longest_ngram=longest_ngram),
                "lang string, size long, key long, uses double",
            )
            .groupBy("lang", "size", "key")
            .agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang", "size").agg(F.sum("uses").alias("total"))
        top_entries = (
            counts.join(broadcast(totals), ["lang", "size"])
            .select(
                "lang", "size", "key", log(col("total") / col("uses")).alias("cost")
            )
            .orderBy("cost", "key", "lang")
            .limit(max_entries)
            .toArrow()
            .to_pandas()
        )
        languages = sorted(top_entries["lang"].unique())
        tables = [
            _build_cost_table(size, entries, languages)
            for size, entries in top_entries.groupby("size")
        ]
        return cls(
            languages,
            sorted(tables, key=lambda table: (table.size != WHOLE_WORD, -table.size)),
        )

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the full text as a struct of `lang` and `score`.

        The score is the top language's posterior probability times the fraction of words matched in any cost table.
        Ties are broken by language name. Returns `und` with score 0 if the text is null or has no letters, or if the
        model is empty.
        """
        return map_slices(
            self._predict, "lang string, score double", sanitize_text(text)
        )

    def accepts(self, text: Column | str, min_score: float = 0.3) -> Column:
        """Return whether the text is in a known language. An empty model rejects only texts without letters."""
        if not self.languages:
            return sanitize_text(text).rlike(r"\p{L}")

        def exceeds_min_score(texts: pa.Array) -> pa.Array:
            return pc.greater(self._predict(texts).field("score"), min_score)

        return map_slices(exceeds_min_score, "boolean", sanitize_text(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = Words.of(texts, LETTERS_AND_MARKS)
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            totals = words.totals(np.column_stack(self._word_costs(words)))[has_letter]
            posterior = softmax(-totals[:, :-1])
            known_word_counts = totals[:, -1]
            labels[has_letter] = np.array(self.languages, object)[
                posterior.argmax(axis=1)
            ]
            scores[has_letter] = (
                posterior.max(axis=1)
                * known_word_counts
                / np.maximum(words.lengths[has_letter], 1)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def _word_costs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's cost per language, and a mask of the words matched in any cost table."""
        costs = np.zeros((len(words), len(self.languages)))
        is_known = np.zeros(len(words), bool)
        for table in self.backoff:
            if is_known.all():
                break
            word_indices, keys = _extract_features(words, table.size)
            needs_lookup = ~is_known[word_indices]
            table_rows = table.keys.get_indexer(keys[needs_lookup])
            word_indices = word_indices[needs_lookup][table_rows >= 0]
            table_rows = table_rows[table_rows >= 0]
            matched_words, group_starts, match_counts = np.unique(
                word_indices, return_index=True, return_counts=True
            )
            costs[matched_words] = (
                np.add.reduceat(table.costs[table_rows], group_starts, dtype=float)
                / match_counts[:, None]
            )
            is_known[matched_words] = True
        return costs, is_known


def _extract_features(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    return (
        (np.arange(len(words)), words.keys())
        if size == WHOLE_WORD
        else words.ngrams(size)
    )


def _count(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slices(texts):
                words = Words.of(texts[row_slice], LETTERS_AND_MARKS)
                word_counts = np.bincount(words.codes)
                for size in range(longest_ngram + 1):
                    word_indices, keys = _extract_features(words, size)
                    codes, keys = pd.factorize(keys)
                    feature_counts = np.bincount(
                        codes, word_counts[word_indices]
                    ).astype(float)
                    constant_columns = {
                        "lang": pa.repeat(language, len(keys)),
                        "size": pa.repeat(size, len(keys)),
                    }
                    yield pa.record_batch(
                        {**constant_columns, "key": keys, "uses": feature_counts}
                    )


def _build_cost_table(
    size: int, entries: pd.DataFrame, languages: list[str]
) -> CostTable:
    costs = entries.pivot(index="key", columns="lang", values="cost").reindex(
        columns=languages
    )
    unseen_cost = entries["cost"].max() + np.log(UNSEEN_FACTOR)
    return CostTable(
        size, costs.index, np.ascontiguousarray(costs.fillna(unseen_cost), np.float32)
    )
