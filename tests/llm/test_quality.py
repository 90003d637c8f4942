import math
import random

import pytest

from marketwake.llm import jobs
from marketwake.llm.frames import read_table
from marketwake.llm.quality import QualityClassifier, compute_quality_posteriors
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table

SCHEMA = "doc_id long, host string, path string, evidence double"


@pytest.fixture(scope="module")
def classifier(spark, sample):
    labels_df = (
        read_table(spark, sample.dir, "labels")
        .where("doc_id % 3 > 0")
        .selectExpr("doc_id", "quality label")
    )
    return QualityClassifier.fit(read_table(spark, sample.dir, "documents"), labels_df)


def score_docs_without_evidence(spark, sites):
    """Return the score of one zero-evidence document per site. Each site is a (host, path, size, good rate) tuple."""
    rng = random.Random(0)
    rows = [
        (None, *site, 6.0 if rng.random() < rate else -6.0)
        for *site, size, rate in sites
        for _ in range(size)
    ]
    rows += [
        (doc_id, host, path, 0.0) for doc_id, (host, path, _, _) in enumerate(sites)
    ]
    scored_df = compute_quality_posteriors(
        spark.createDataFrame(rows, SCHEMA), 0.5
    ).where("doc_id IS NOT NULL")
    return [row.score for row in sorted(scored_df.collect())]


def test_per_class_accuracy_on_held_out_documents(spark, sample, classifier):
    scored_df = read_table(spark, sample.dir, "documents").select(
        "doc_id", classifier.evidence("text").alias("e")
    )
    held_out_pdf = (
        scored_df.where("doc_id % 3 = 0")
        .toPandas()
        .merge(read_sample_table(sample, "labels"))
    )
    assert ((held_out_pdf.e > 0) == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_edge_case_texts_have_finite_evidence(spark, classifier):
    evidence_df = documents(spark, EDGE_CASE_TEXTS).select(classifier.evidence("text"))
    assert all(math.isfinite(row[0]) for row in evidence_df.collect())


def test_large_sites_use_observed_rate_and_sparse_sites_shrink_to_prior(spark):
    sites = [
        ("good", "a", 200, 0.95),
        ("bad", "a", 200, 0.05),
        ("tiny", "a", 1, 0.0),
        ("new", "a", 0, 0.0),
    ]
    sites += [("good", "spam", 60, 0.05), ("good", "unseen", 0, 0.0)]
    good, bad, tiny, new, spam_path, unseen_path = score_docs_without_evidence(
        spark, sites
    )
    assert bad < 0.1 < tiny < new < unseen_path < 0.9 < good
    assert spam_path < 0.15
    assert new == pytest.approx(0.44, abs=0.05)


def test_sites_differing_only_by_sampling_noise_shrink_to_global_rate(spark):
    scores = score_docs_without_evidence(
        spark, [(f"host {n // 2}", f"path {n}", 10, 0.7) for n in range(400)]
    )
    assert max(scores) - min(scores) < 0.2


def test_scores_every_edge_case_row(spark):
    rows = [
        (1, None, None, 800.0),
        (1, None, None, 800.0),
        (None, "h", None, -800.0),
        (2, "h", "p", None),
    ]
    actual = compute_quality_posteriors(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS score"), 0.5
    ).collect()
    assert len(actual) == 4 and all(0 <= row.score <= 1 for row in actual)
    assert (
        compute_quality_posteriors(spark.createDataFrame([], SCHEMA), 0.5).collect()
        == []
    )


def test_untrained_classifier_returns_zero_evidence(spark):
    docs_df = documents(spark, ["some text"])
    untrained_model = QualityClassifier.fit(
        docs_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert (
        untrained_model.good_rate,
        docs_df.select(untrained_model.evidence("text")).first()[0],
    ) == (0.5, 0.0)


def test_quality_filter_matches_sample_labels(spark, sample):
    result_pdf = jobs.quality_scores(spark, sample.dir).toPandas()
    labelled_pdf = result_pdf.merge(read_sample_table(sample, "labels"))
    assert len(result_pdf) == len(read_sample_table(sample, "documents"))
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() >= 0.98
