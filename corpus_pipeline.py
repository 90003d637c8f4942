"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables used to
train the two classifiers. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from marketwake.llm import jobs
from marketwake.llm.frames import read_table
from marketwake.llm.line_dedup import deduplicate_lines, apply_deduplicated_text
from marketwake.llm.simhash import drop_near_duplicates
from marketwake.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or is not in one of the corpus languages."""
    language_identifier = jobs.fit_language_identifier(
        read_table(spark, sf_dir, "documents")
    )
    return docs.filter(language_identifier.accepts("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Nothing is dropped unless the labels include both classes."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        jobs.fit_toxicity_model(documents, labels).score("text")
        < jobs.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that already appear in an earlier document. Documents left empty are retained."""
    return apply_deduplicated_text(deduplicate_lines(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. All empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that maps each document chunk to its position in a training sequence."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
