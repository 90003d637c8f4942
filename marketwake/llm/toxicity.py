"""Toxicity scoring with a fastText-style bag of subwords, after Joulin, Grave, Bojanowski and Mikolov (2017).

Each word is represented by itself and its character n-grams. Their embeddings are averaged over the text and fed to a
linear softmax layer, and both are trained jointly. An unseen misspelling still shares most subwords with the original.

A few percent of the words can make a text toxic, and a plain average would dilute that signal. So only subwords that
are predictive of the label get an embedding, and each is weighted by how predictive it is.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, xxhash64

from marketwake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_positions,
    softmax,
)
from marketwake.llm.frames import SIGNIFICANT_DEVIANCE, deviance, sample_labelled_texts
from marketwake.llm.text import Words, map_slices, slices, sanitize_text
from marketwake.workspace import materialize

NGRAM_SIZES = (3, 4, 5, 6)
BAG_TYPE = "array<struct<subword: int, weight: float>>"

# Minimum effect size: in a large sample, even common subwords show significant but negligible class differences.
MIN_LOG_RATIO = 1.0

# Smooth averages with this many extra neutral words, so that a single word cannot dominate a short text's score.
SMOOTHING_WORDS = 60

# Expanding a text into all its subwords takes about 100 times the text's size in memory.
COUNTING_SLICE_BYTES = 512 << 10

LEARNING_RATE = 0.05
WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class Subwords:
    """The subword vocabulary: the hash of each subword that has an embedding, and its pooling weight."""

    keys: pd.Index
    weights: np.ndarray

    @classmethod
    def select(
        cls, sample: DataFrame, num_clean: int, num_toxic: int, max_subwords: int
    ) -> "Subwords":
        """Select up to `max_subwords` of the most predictive subwords in `sample` (label, text), given class sizes."""
        clean_freq = col("texts") - col("toxic")
        toxic_freq = col("toxic")
        num_texts = num_clean + num_toxic
        pooled_rate = col("texts") / num_texts
        log_ratio = log(
            (toxic_freq / num_toxic + 1 / num_texts)
            / (clean_freq / num_clean + 1 / num_texts)
        )
        selected = (
            sample.mapInArrow(
                _count_document_frequencies, "key long, texts long, toxic long"
            )
            .groupBy("key")
            .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
            .withColumn(
                "deviance",
                deviance(clean_freq, lit(num_clean), pooled_rate)
                + deviance(toxic_freq, lit(num_toxic), pooled_rate),
            )
            .where(
                (col("deviance") >= SIGNIFICANT_DEVIANCE)
                & (F.abs(log_ratio) >= MIN_LOG_RATIO)
            )
            .orderBy(desc("deviance"), "key")
            .limit(max_subwords)
            .select("key", (log_ratio**2).alias("weight"))
            .toArrow()
        )
        weights = selected["weight"].to_numpy()
        return cls(
            pd.Index(selected["key"].to_numpy()), weights / weights.max(initial=1.0)
        )

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word ids and subword ids for the in-vocabulary subwords of each distinct word."""
        word_ids, keys = _subword_keys(words)
        subword_ids = self.keys.get_indexer(keys)
        return word_ids[subword_ids >= 0], subword_ids[subword_ids >= 0]

    def bags(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a bag of subword ids and their pooling weights."""
        words = Words.of(texts)
        text_ids, subword_ids, counts = _count_subword_occurrences(
            words, *self.of(words)
        )
        weights = (
            counts * self.weights[subword_ids] * _averaging_weights(words)[text_ids]
        )
        entries = pa.StructArray.from_arrays(
            [subword_ids.astype("i4"), weights.astype("f4")], ["subword", "weight"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), entries
        )


@dataclass(frozen=True)
class ToxicityModel:
    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        texts_per_class: int = 4000,
        max_subwords: int = 4096,
        dimensions: int = 8,
        epochs: int = 150,
    ) -> "ToxicityModel":
        """Train on `documents` (doc_id, text) and `labels` (doc_id, label), where 1 is toxic and 0 is clean.

        At most `texts_per_class` full texts per class are used. Each is reduced to at most `max_subwords` features
        before being collected to the driver. If either class has no texts, every score is 0.5.
        """
        texts = sample_labelled_texts(documents, labels, texts_per_class)
        sample = materialize(texts.select("label", sanitize_text("text").alias("text")))
        class_counts = dict(sample.groupBy("label").count().collect())
        output = np.random.default_rng(0).normal(0, 0.3, (dimensions, 2))
        if len(class_counts) < 2:
            return cls(
                Subwords(pd.Index([], np.int64), np.zeros(0)),
                np.zeros((0, dimensions)),
                output,
                np.zeros(2),
            )
        subwords = Subwords.select(
            sample, class_counts[0], class_counts[1], max_subwords
        )
        bag = map_slices(subwords.bags, BAG_TYPE, col("text")).alias("bag")
        bags = (
            sample.select("label", bag, xxhash64("label", "text").alias("order"))
            .toArrow()
            .sort_by("order")
        )
        model = cls(
            subwords, np.zeros((len(subwords.keys), dimensions)), output, np.zeros(2)
        )
        model._train(bags["bag"].combine_chunks(), bags["label"].to_numpy(), epochs)
        return model

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, assuming equal class priors.

        A null or empty text gets the same score as one with no in-vocabulary subwords.
        """
        return map_slices(self._score, "double", sanitize_text(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        """Score a batch. The model is linear, so the output layer can be applied to the subwords before averaging."""
        words = Words.of(texts)
        word_ids, subword_ids = self.subwords.of(words)
        subword_logits = self.subwords.weights[:, None] * self.embeddings @ self.output
        word_logits = np.stack(
            [
                np.bincount(word_ids, logits[subword_ids], len(words))
                for logits in subword_logits.T
            ],
            1,
        )
        return pa.array(
            softmax(
                words.totals(word_logits) * _averaging_weights(words)[:, None]
                + self.bias
            )[:, 1]
        )

    def _train(self, bags: pa.ListArray, labels: np.ndarray, epochs: int) -> None:
        """Minimize the class-balanced cross-entropy with full-batch gradient descent.

        Uses Adam with one step size per layer; per-parameter steps would let rare subwords learn as fast as common ones.
        """
        text_ids = lengths_to_parent_indices(bags.value_lengths().to_numpy())
        subword_ids, weights = (
            column.to_numpy() for column in bags.flatten().flatten()
        )
        sample_weights = 0.5 / np.bincount(labels)[labels, None]
        layers = [self.embeddings, self.output, self.bias]
        first_moments = [np.zeros_like(layer) for layer in layers]
        second_moments = np.zeros(len(layers))
        for epoch in range(1, epochs + 1):
            subword_logits = self.embeddings @ self.output
            logits = np.stack(
                [
                    np.bincount(text_ids, weights * column[subword_ids], len(labels))
                    for column in subword_logits.T
                ],
                1,
            )
            errors = (softmax(logits + self.bias) - np.eye(2)[labels]) * sample_weights
            subword_grads = np.stack(
                [
                    np.bincount(
                        subword_ids, weights * column[text_ids], len(self.embeddings)
                    )
                    for column in errors.T
                ],
                1,
            )
            gradients = [
                subword_grads @ self.output.T,
                self.embeddings.T @ subword_grads,
                errors.sum(axis=0),
            ]
            for i, (layer, first_moment, gradient) in enumerate(
                zip(layers, first_moments, gradients)
            ):
                gradient = gradient + WEIGHT_DECAY * layer
                first_moment += 0.1 * (gradient - first_moment)
                second_moments[i] += 0.01 * (
                    np.sum(gradient**2) / max(gradient.size, 1) - second_moments[i]
                )
                scale = np.sqrt(second_moments[i] / (1 - 0.99**epoch)) + 1e-12
                layer -= LEARNING_RATE * first_moment / (1 - 0.9**epoch) / scale


def _averaging_weights(words: Words) -> np.ndarray:
    return SMOOTHING_WORDS / (words.lengths + SMOOTHING_WORDS)


def _subword_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    word_ids, keys = zip(
        (np.arange(len(words)), words.keys()), *map(words.ngrams, NGRAM_SIZES)
    )
    return np.concatenate(word_ids), np.concatenate(keys)


def _count_subword_occurrences(
    words: Words, word_ids: np.ndarray, subword_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of text id, subword id and count, ordered by text, given parallel `word_ids` and `subword_ids`."""
    subword_ids = subword_ids[np.argsort(word_ids, kind="stable")]
    subwords_per_word = np.bincount(word_ids, minlength=len(words))
    text_ids, text_word_ids, counts = words.counts()
    fanout = subwords_per_word[text_word_ids]
    exploded_ids = subword_ids[
        np.repeat(lengths_to_offsets(subwords_per_word)[text_word_ids], fanout)
        + lengths_to_positions(fanout)
    ]
    pairs, pair_ids = np.unique(
        np.repeat(text_ids, fanout) << 32 | exploded_ids, return_inverse=True
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(pair_ids, np.repeat(counts, fanout)),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each subword, over all texts and over toxic texts."""
    for batch in batches:
        for row_slice in slices(batch["text"], COUNTING_SLICE_BYTES):
            words = Words.of(batch["text"][row_slice])
            word_ids, keys = _subword_keys(words)
            subword_ids, keys = pd.factorize(keys)
            text_ids, text_subword_ids, _ = _count_subword_occurrences(
                words, word_ids, subword_ids
            )
            toxic_subword_ids = text_subword_ids[
                batch["label"][row_slice].to_numpy()[text_ids] == 1
            ]
            counts = {
                "texts": np.bincount(text_subword_ids),
                "toxic": np.bincount(toxic_subword_ids, minlength=len(keys)),
            }
            yield pa.record_batch({"key": keys, **counts})
