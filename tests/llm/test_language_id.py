import zlib

import pytest
from pyspark.sql.functions import expr

from marketwake.llm import jobs
from marketwake.llm.frames import read_table
from marketwake.llm.language_id import LanguageIdentifier
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_sample_table

SCHEMA = "doc_id long, text string, lang string"

# Syllables for two synthetic languages.
SYLLABLES = {"aa": ("ka", "lo", "mi", "ten"), "bb": ("zür", "wex", "qui", "yo")}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, prose(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [
        (20, "kalomitenka " * 3, "bb"),
        (21, None, "aa"),
        (22, "ignored", None),
        (None, "ka", "aa"),
        rows[0],
    ]
    return LanguageIdentifier.fit(spark.createDataFrame(rows, SCHEMA))


def predict(spark, identifier, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(identifier.predict("text")).collect()
    ]


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(
    spark, identifier
):
    predictions = predict(
        spark, identifier, ["KALOMITENKA", "tentenlolomimi", "wexwexyoyoquizür", "ü"]
    )
    assert [row.lang for row in predictions] == ["bb", "aa", "bb", "bb"]


def test_prediction_uses_full_text_not_prefix(spark, identifier):
    text = f"{prose(1, 3000, SYLLABLES['aa'])} {prose(2, 9000, SYLLABLES['bb'])}"
    assert predict(spark, identifier, [text])[0].lang == "bb"


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    for text, row in zip(
        EDGE_CASE_TEXTS, predict(spark, identifier, EDGE_CASE_TEXTS), strict=True
    ):
        assert (row.lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= (row.lang != "und")


def test_unknown_script_scores_zero_and_is_rejected(spark, identifier):
    assert tuple(predict(spark, identifier, ["日本語"])[0]) == ("aa", 0.0)
    accepted_df = documents(spark, ["日本語", None, "123", "kalo miten"]).where(
        identifier.accepts("text")
    )
    assert [row.doc_id for row in accepted_df.collect()] == [3]


def test_untrained_model_predicts_undetermined_and_accepts_texts_with_letters(spark):
    untrained_model = LanguageIdentifier.fit(spark.createDataFrame([], SCHEMA))
    assert [tuple(row) for row in predict(spark, untrained_model, ["word"])] == [
        ("und", 0.0)
    ]
    assert (
        documents(spark, ["word", "1", None])
        .where(untrained_model.accepts("text"))
        .count()
        == 1
    )


def test_accuracy_on_held_out_documents(spark, sample):
    result_pdf = (
        jobs.identify_languages(spark, sample.dir)
        .toPandas()
        .merge(read_sample_table(sample, "documents"))
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    relabelled_lang = expr("if(crc32(CAST(doc_id AS string)) % 4 = 2, 'leak', lang)")
    relabelled_df = read_table(spark, sample.dir, "documents").withColumn(
        "lang", relabelled_lang
    )
    assert "leak" not in jobs.fit_language_identifier(relabelled_df).languages
