"""Jobs that run each operator with its production settings on the corpus tables in an input directory.

The directory contains `documents`, `labels`, `pages` and `embeddings`, each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, sha2

from marketwake.llm.bpe import BytePairCodec
from marketwake.llm.chunks import ID_TYPE
from marketwake.llm.embedding_dedup import cluster_embeddings
from marketwake.llm.frames import read_table
from marketwake.llm.language_id import LanguageIdentifier
from marketwake.llm.line_dedup import deduplicate_lines
from marketwake.llm.neighbours import nearest_neighbours
from marketwake.llm.packing import ByteLevelTokenizer, tokenize_and_split, pack_pieces
from marketwake.llm.quality import QualityClassifier, compute_quality_posteriors
from marketwake.llm.simhash import cluster_near_duplicates
from marketwake.llm.toxicity import ToxicityModel
from marketwake.llm.url_filter import Rule, classify_urls

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
QUERY_STRIDE = 20

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Keywords that flag a page as likely spam. This is a weak label, so a URL template is blocked only if nearly all of its
# pages are flagged.
SPAM_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")


def fit_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    return LanguageIdentifier.fit(documents.filter(~_is_language_holdout()))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return ToxicityModel.fit(
        documents,
        labels.filter(~_is_toxicity_holdout()).selectExpr("doc_id", "toxic AS label"),
    )


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are `held_out` from training to measure accuracy."""
    documents = read_table(spark, input_dir, "documents")
    prediction = fit_language_identifier(documents).predict("text")
    predicted = documents.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        prediction.alias("prediction"),
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and SHA-256 digests of the ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        _resolve_tokenizer_path(tokenizer_dir, MULTILINGUAL_RANKS)
    )
    encoded = read_table(spark, input_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, input_dir, "documents"))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every twentieth id."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning each document's line counts and a digest of its remaining text."""
    deduplicated = deduplicate_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("text", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to the spam rate of its URL template."""
    is_spam = col("html").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    pages = read_table(spark, input_dir, "pages").select(
        "page_id", "url", is_spam.alias("is_bad")
    )
    return classify_urls(pages, URL_RULES)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality and flag it as `kept` if it meets the threshold.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    documents = read_table(spark, input_dir, "documents")
    labels = read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    classifier = QualityClassifier.fit(documents, labels)
    evidence = classifier.evidence("text").alias("evidence")
    features = documents.select(
        "doc_id", col("source").alias("host"), col("lang").alias("path"), evidence
    )
    return compute_quality_posteriors(features, classifier.good_rate).withColumn(
        "kept", col("score") >= QUALITY_THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each label's embeddings at a cosine similarity threshold of 0.98, keeping the smallest id per cluster."""
    return cluster_embeddings(read_table(spark, input_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the ids are `held_out` from training to measure accuracy."""
    documents = read_table(spark, input_dir, "documents")
    model = fit_toxicity_model(documents, read_table(spark, input_dir, "labels"))
    scored = documents.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's sequence id and offset."""
    return build_packing_manifest(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per packed piece of `documents`, with its token ids replaced by a CRC32 checksum."""
    tokenizer = ByteLevelTokenizer(
        _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    )
    pieces = tokenize_and_split(documents, tokenizer, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_language_holdout() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _resolve_tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
