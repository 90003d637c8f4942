"""Document quality scoring from text features and host and path priors, using hierarchical empirical Bayes.

A classifier maps each text to evidence, the log-likelihood ratio of good versus bad. The evidence updates a prior:
the quality rate of the document's path, shrunk towards the host rate, which is in turn shrunk towards the corpus
rate. The shrinkage strength at each level is estimated from the between-group variance, so a site with few
documents, or a corpus in which quality does not vary by site, falls back to the global rate.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    tanh,
)

from marketwake.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from marketwake.llm.frames import sample_labelled_texts, join_lookup
from marketwake.llm.text import (
    Words,
    classify_code_points,
    to_code_points,
    map_slices,
    sanitize_text,
)
from marketwake.workspace import materialize

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "prose sign",
    "other sign",
    "space",
    "line break",
)
PROSE_PUNCTUATION = ".,;:'\"-()’“”。、，"

# Smooth character ratios with this many extra plain letters, so that very short texts do not get extreme values.
PADDING = 40

RIDGE_PENALTY = 1.0
NEWTON_STEPS = 100
RATE_EPSILON = 1e-4
MAX_PRIOR_STRENGTH = 1e12


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on `compute_text_statistics` features, piecewise linear with knots at the quartiles."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    good_rate: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, texts_per_class: int = 5000
    ) -> "QualityClassifier":
        """Train on `documents` (doc_id, text) and `labels` (doc_id, label), where 1 is good and 0 is bad.

        The weights are fitted on at most `texts_per_class` full texts per class, while the rate of good documents
        is computed over all labels. If either class has no texts, the model returns zero evidence.
        """
        num_good, num_bad = labels.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        good_rate = (num_good + 1) / (num_good + num_bad + 2)
        features_col = map_slices(
            lambda texts: pa.array(list(compute_text_statistics(texts))),
            "array<double>",
            sanitize_text("text"),
        )
        sample = (
            sample_labelled_texts(documents, labels, texts_per_class)
            .select("label", features_col.alias("row"))
            .toArrow()
        )
        targets = sample["label"].to_numpy()
        if len(set(targets)) < 2:
            return cls(np.zeros(0), np.zeros(0), np.zeros(0), good_rate)
        features = np.stack(sample["row"].to_numpy())
        knots = np.quantile(features, [0, 0.25, 0.5, 0.75, 1], axis=0)
        scales = features.std(axis=0) + 1e-3
        return cls(
            knots,
            scales,
            _fit_balanced_logistic(
                _build_design_matrix(features, knots, scales), targets
            ),
            good_rate,
        )

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of good versus bad for the full text. Null is treated as empty."""
        if not len(self.weights):
            return lit(0.0)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _build_design_matrix(
                    compute_text_statistics(texts), self.knots, self.scales
                )
                @ self.weights
            )

        return map_slices(score_batch, "double", sanitize_text(text))


def compute_quality_posteriors(evidence_df: DataFrame, good_rate: float) -> DataFrame:
    """Combine the `evidence` in `evidence_df` (doc_id, host, path, evidence) with host and path priors.

    Returns each row's `doc_id`, its `text_score` (the posterior with `good_rate` as the only prior), the `host_rate`
    and `path_rate`, and the final `score`. The rates are leave-one-out, so a document's own evidence is not counted
    twice. A null host or path is treated as an empty string, and duplicate rows are counted separately.
    """
    group_cols = {
        name: coalesce(col(name).cast("string"), lit("")) for name in ("host", "path")
    }
    scored = evidence_df.select(
        "doc_id", *group_cols, coalesce("evidence", lit(0.0)).alias("evidence")
    ).withColumns(group_cols)
    scored = materialize(scored.withColumn("text_score", _posterior(lit(good_rate))))
    text_score = col("text_score")
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_size"),
            F.sum(text_score).alias("path_sum"),
            F.sum(text_score**2).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            count("*").alias("paths"),
            F.sum("path_size").alias("host_size"),
            F.sum("path_sum").alias("host_sum"),
            F.sum("squares").alias("squares"),
            F.sum(col("path_sum") ** 2 / col("path_size")).alias("path_squares"),
            F.sum(col("path_size") ** 2).alias("squared_sizes"),
        )
    )
    global_rate, host_strength, path_strength = _estimate_priors(host_stats, good_rate)

    def shrink_rate(level: str, parent_rate: Column, strength: float) -> Column:
        return (col(f"{level}_sum") - text_score + strength * parent_rate) / (
            col(f"{level}_size") - 1 + strength
        )

    group_stats = path_stats.drop("squares").join(
        host_stats.select("host", "host_size", "host_sum"), "host"
    )
    return (
        join_lookup(scored, group_stats, ["host", "path"])
        .withColumn("host_rate", shrink_rate("host", lit(global_rate), host_strength))
        .withColumn("path_rate", shrink_rate("path", col("host_rate"), path_strength))
        .select(
            "doc_id",
            "text_score",
            "host_rate",
            "path_rate",
            _posterior(col("path_rate")).alias("score"),
        )
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, plus word length, repetition and count statistics."""
    code_points, text_lengths = to_code_points(texts)
    char_classes = classify_code_points(code_points, _classify_character)
    starts = lengths_to_offsets(text_lengths)[:-1]
    class_counts = [
        np.add.reduceat(char_classes == class_id, starts, dtype=np.int32)
        for class_id in range(1, len(CHARACTER_CLASSES))
    ]
    words = Words.of(texts)
    text_ids, _, term_freqs = words.counts()
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, text_ids, term_freqs)
    word_chars, short_words = words.totals(
        np.column_stack([words.widths - 1, words.widths <= 4])
    ).T
    token_text_ids = lengths_to_parent_indices(words.lengths)
    adjacent_repeat_text_ids = token_text_ids[1:][
        (words.codes[1:] == words.codes[:-1])
        & (token_text_ids[1:] == token_text_ids[:-1])
    ]
    repeats = words.lengths - np.bincount(text_ids, minlength=len(texts))
    word_stats = [
        word_chars,
        short_words,
        max_term_freqs,
        repeats,
        np.bincount(adjacent_repeat_text_ids, minlength=len(texts)),
    ]
    class_ratios = np.column_stack(class_counts) / (text_lengths + PADDING)[:, None]
    return np.column_stack(
        [
            class_ratios,
            np.column_stack(word_stats) / (words.lengths + 1)[:, None],
            np.log1p(words.lengths),
        ]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        char_class = "capital" if category == "Lu" else "letter"
    elif category[0] == "N":
        char_class = "digit"
    elif character.isspace():
        char_class = "line break" if character == "\n" else "space"
    else:
        char_class = "prose sign" if character in PROSE_PUNCTUATION else "other sign"
    return CHARACTER_CLASSES.index(char_class)


def _build_design_matrix(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return an intercept column and a piecewise linear basis, with one column per feature and knot interval."""
    basis = [
        (np.clip(features, low, high) - (low + high) / 2) / scales
        for low, high in zip(knots, knots[1:])
    ]
    return np.column_stack([np.ones(len(features)), *basis])


def _fit_balanced_logistic(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit with Newton's method. Balanced class weights make the fitted log odds a log-likelihood ratio."""
    sample_weights = len(targets) / 2 / np.bincount(targets)[targets]
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            design.T @ (sample_weights * (targets - probs)) - RIDGE_PENALTY * weights,
        )
        weights += step / max(np.linalg.norm(step), 1)
        if np.abs(step).max() < 1e-8:
            return weights
    raise ArithmeticError(
        f"the quality classifier did not converge in {NEWTON_STEPS} steps"
    )


def _estimate_priors(
    host_stats: DataFrame, good_rate: float
) -> tuple[float, float, float]:
    """Return the global rate and the host and path prior strengths, as pseudo-counts of documents.

    Each strength is the ratio of within-group to between-group variance, estimated by the method of moments.
    """
    totals = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_size) AS documents",
        "sum(host_sum) AS total",
        "sum(squares) AS squares",
        "sum(path_squares) AS path_squares",
        "sum(host_sum * host_sum / host_size) AS host_squares",
        "sum(squared_sizes / host_size) AS path_crowding",
        "sum(host_size * host_size) / sum(host_size) AS host_crowding",
    ).first()
    if not totals.hosts:
        return good_rate, MAX_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH

    def estimate_strength(
        num_groups: int,
        group_squares: float,
        num_parents: int,
        parent_squares: float,
        size_correction: float,
    ) -> float:
        if num_groups in (num_parents, totals.documents):
            return MAX_PRIOR_STRENGTH
        within_var = (totals.squares - group_squares) / (totals.documents - num_groups)
        between_var = (
            group_squares - parent_squares - (num_groups - num_parents) * within_var
        ) / (totals.documents - size_correction)
        return (
            min(max(within_var / between_var, 1.0), MAX_PRIOR_STRENGTH)
            if between_var > 0
            else MAX_PRIOR_STRENGTH
        )

    return (
        (totals.total + good_rate) / (totals.documents + 1),
        estimate_strength(
            totals.hosts,
            totals.host_squares,
            1,
            totals.total**2 / totals.documents,
            totals.host_crowding,
        ),
        estimate_strength(
            totals.paths,
            totals.path_squares,
            totals.hosts,
            totals.host_squares,
            totals.path_crowding,
        ),
    )


def _posterior(rate: Column) -> Column:
    prior = least(greatest(rate, lit(RATE_EPSILON)), lit(1 - RATE_EPSILON))
    return 0.5 + 0.5 * tanh((col("evidence") + log(prior / (1 - prior))) / 2)
