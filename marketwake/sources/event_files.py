"""Daily bronze event documents: `{"event_date", "event_count", "events": [...]}`, overwritten by later writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from marketwake.functions.documents import json_integer, json_strings, parse_document
from marketwake.operators.ranking import last_per_key
from marketwake.periods import DateRange
from marketwake.sources.unnest import unnest

EVENT_FIELD_TYPES = {
    "event_date": "string",
    "event_category": "string",
    "event_summary": "string",
    "severity": "variant",
    "date_confidence": "string",
    "actors": "variant",
    "location": "string",
    "description": "string",
    "source_hint": "string",
}
EVENT_FIELDS_DDL = ", ".join(map(" ".join, EVENT_FIELD_TYPES.items()))

EVENT_DOCUMENT_SCHEMA = f"""struct<
    event_count variant, events array<struct<{EVENT_FIELDS_DDL}, url_hash string, ingest_period string>>>"""


def read_event_folder(
    spark: SparkSession, folder: str, default_desk: str = "main"
) -> DataFrame:
    """Read `<folder>/[desk=.../]event_date=.../*.json` into the `event_files` feed schema."""
    files_df = spark.read.schema("value string, event_date date").text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        (
            col("desk").cast("string")
            if "desk" in files_df.columns
            else lit(default_desk)
        ).alias("desk"),
        col("event_date").alias("file_date"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("body"),
    )


def parse_event_files(files_df: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `events` (null if unreadable) and their `declared_count`."""
    parsed_df = files_df.withColumn(
        "body", parse_document(col("body"), EVENT_DOCUMENT_SCHEMA, allow_nan=True)
    )
    body_columns = {
        "events": col("body.events"),
        "declared_count": json_integer(col("body.event_count")),
    }
    return parsed_df.withColumns(body_columns).drop("body")


def get_latest_event_documents(
    files_df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Parse the latest document per desk and date, with no fallback to an earlier version if it is unreadable."""
    filtered_df = (
        files_df
        if date_range is None
        else files_df.filter(date_range.covers("file_date"))
    )
    return parse_event_files(
        last_per_key(filtered_df, ["desk", "file_date"], ["written_at", "file_id"])
    )


def explode_events(documents_df: DataFrame, mark_unreadable: bool = False) -> DataFrame:
    """Explode parsed documents into one typed row per event, with its position in the `events` array.

    With `mark_unreadable`, each unreadable document produces one row with a null `event_pos`.
    """
    events_df = unnest(
        documents_df,
        "events",
        "event_pos",
        ["file_id", "desk", "file_date"],
        keep_null=mark_unreadable,
    )
    casts = {
        "severity": json_integer(col("severity"), "tinyint"),
        "actors": json_strings(col("actors")),
    }
    key_cols = ["file_id", "event_pos"]
    return events_df.withColumns(casts).select(
        *key_cols, *(name for name in events_df.columns if name not in key_cols)
    )


def find_unreadable_documents(documents_df: DataFrame) -> DataFrame:
    return documents_df.filter(col("events").isNull()).select(
        "file_id", "desk", "file_date"
    )
