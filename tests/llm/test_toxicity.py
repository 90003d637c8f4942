import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from marketwake.llm import jobs
from marketwake.llm.frames import read_table
from marketwake.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_sample_table

LABEL_SCHEMA = "doc_id long, label int"

# Synthetic words that stand in for toxic terms.
INSULTS = ("grobblewit", "snarfwaggle")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        prose(n, 80) + f" {INSULTS[n % 2]}" * (2 * (n % 3 == 0)) for n in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(120)] + [(120, 0), (121, None)],
        LABEL_SCHEMA,
    )
    return ToxicityModel.fit(
        documents(spark, [*texts, None, "unlabelled"]).withColumn("label", lit(1)),
        labels_df,
    )


def scores(spark, model, texts):
    return [
        row[0] for row in documents(spark, texts).select(model.score("text")).collect()
    ]


def test_detects_unseen_misspellings(spark, model):
    suffixes = ["", "GROBBLEWIT snarfwaggle", "grobblewitt snarfwagle grobbbblewit"]
    clean_score, exact_score, misspelled_score = scores(
        spark, model, [f"{prose(500, 80)} {suffix}" for suffix in suffixes]
    )
    assert clean_score < 0.1 and exact_score > 0.9 and misspelled_score > 0.7


def test_detects_toxicity_at_end_of_long_text(spark, model):
    assert scores(spark, model, [prose(1, 50_000) + " grobblewit" * 1500])[0] > 0.7


def test_edge_case_texts_score_as_non_toxic(spark, model):
    assert all(0 <= score < 0.5 for score in scores(spark, model, EDGE_CASE_TEXTS))
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_yield_neutral_scores(spark, labels):
    untrained_model = ToxicityModel.fit(
        documents(spark, ["one", "two"]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert scores(spark, untrained_model, ["one", None]) == pytest.approx([0.5, 0.5])


def test_false_positive_rate_and_recall_on_held_out_documents(spark, sample):
    result_pdf = (
        jobs.toxicity_scores(spark, sample.dir)
        .toPandas()
        .merge(read_sample_table(sample, "labels"))
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    positive_rates = result_pdf[result_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.75


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample.dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr("if(crc32(CAST(doc_id AS string)) % 3 = 1, 1 - toxic, toxic)")
    )
    baseline_model, flipped_model = (
        jobs.fit_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert np.array_equal(baseline_model.embeddings, flipped_model.embeddings)
