"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    broadcast,
    col,
    collect_set,
    create_map,
    length,
    lit,
    log,
    lower,
    octet_length,
    sort_array,
    struct,
    translate,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from marketwake.sources.feeds import feed_path
from marketwake.workspace import materialize

# Chi-square critical value for p = 0.001 with one degree of freedom.
SIGNIFICANT_DEVIANCE = 10.83


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(input_dir, name))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup table is materialised first, so Spark knows its actual size and broadcasts it only if it is small.
    Otherwise both sides are plain shuffles, the only plan shape in which adaptive query execution can split a hot key
    across tasks.
    """
    return df.join(materialize(lookup_df), keys, how)


def document_key() -> Column:
    """Return a composite key that distinguishes documents even if `doc_id` is null or reused for different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct alongside its `key` to avoid name collisions with an operator's columns."""
    return documents_df.select(
        document_key().alias("key"), struct("*").alias("document")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ASCII text uses `lower`, which is equivalent there and many times faster than `translate`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def sample_per_class(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Return the rows of up to `sample_size` ids per class, sampled by a hash of `doc_id`. Null labels are dropped.

    Only ids and labels are read to find each class's hash cutoff, so the other columns are never shuffled.
    """
    id_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    labelled_df = df.filter(col(label_col).isNotNull())

    def filter_by_cutoffs(cutoffs: Sequence[tuple[object, float]]) -> DataFrame:
        cutoff_map = create_map(*(lit(value) for pair in cutoffs for value in pair))
        return (
            labelled_df.filter(id_hash <= try_element_at(cutoff_map, label_col))
            if cutoffs
            else labelled_df.limit(0)
        )

    id_counts = (
        labelled_df.groupBy(label_col).agg(approx_count_distinct(id_hash)).collect()
    )
    candidates_df = filter_by_cutoffs(
        [(label, (2 * sample_size + 20) / count) for label, count in id_counts]
    )
    hash_cutoff = array_max(F.slice(sort_array(collect_set(id_hash)), 1, sample_size))
    return filter_by_cutoffs(
        candidates_df.groupBy(label_col).agg(hash_cutoff).collect()
    )


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` distinct texts for each of the labels 0 and 1 in `labels_df` (doc_id, label).

    Other labels are ignored, and an id with conflicting labels resolves to 1.
    """
    resolved_labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels_df = broadcast(
        sample_per_class(resolved_labels_df, "label", max_per_class)
    )
    texts_df = documents_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text")
        .distinct()
    )


def deviance(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the G statistic of `successes` in `trials` against `rate`; chi-square distributed if the rate is true."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    return 2 * (
        log_ratio_term(successes, trials * rate)
        + log_ratio_term(trials - successes, trials * (1 - rate))
    )
