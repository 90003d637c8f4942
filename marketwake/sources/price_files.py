"""Bronze price documents: `{"meta": {...}, "rows": [...]}`, one per symbol and run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from marketwake.functions.dates import parse_iso_date
from marketwake.functions.documents import json_integer, json_number, parse_document
from marketwake.sources.unnest import unnest

PRICE_DOCUMENT_SCHEMA = """struct<
    meta struct<row_count variant>,
    rows array<struct<date string, open variant, high variant, low variant, close variant, adj_close variant,
                      volume variant, dividends variant, stock_splits variant>>>"""


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/symbol=.../ingest_date=.../*.json` into the `price_files` feed schema."""
    files_df = spark.read.schema("value string, symbol string, ingest_date date").text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "symbol",
        "ingest_date",
        "value AS body",
    )


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `rows` (null if unreadable) and their `declared_count`."""
    parsed_df = files_df.withColumn(
        "body", parse_document(col("body"), PRICE_DOCUMENT_SCHEMA, allow_nan=True)
    )
    body_columns = {
        "rows": col("body.rows"),
        "declared_count": json_integer(col("body.meta.row_count")),
    }
    return parsed_df.withColumns(body_columns).drop("body")


def explode_price_bars(documents_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one typed row per bar. The symbol comes from the partition path, never `meta`."""
    return unnest(
        documents_df, "rows", "bar_pos", ["file_id", "symbol", "ingest_date"]
    ).select(
        "file_id",
        "bar_pos",
        "symbol",
        "ingest_date",
        parse_iso_date(col("date")).alias("trade_date"),
        *(
            json_number(col(name)).alias(name)
            for name in ("open", "high", "low", "close", "adj_close")
        ),
        json_integer(col("volume")).alias("volume"),
        *(json_number(col(name)).alias(name) for name in ("dividends", "stock_splits")),
    )


def find_files_without_bars(documents_df: DataFrame) -> DataFrame:
    """Return the parsed documents that have no bars, with `problem` set to 'unreadable_file' or 'empty_file'."""
    problem = when(col("rows").isNull(), "unreadable_file").when(
        size("rows") == 0, "empty_file"
    )
    return documents_df.select(
        "file_id", "symbol", "ingest_date", problem.alias("problem")
    ).dropna(subset="problem")
