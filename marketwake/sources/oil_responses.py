"""Parse raw responses from the oil spot-price API: `{"response": {"data": [...]}}`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from marketwake.functions.dates import parse_iso_date
from marketwake.functions.documents import json_number, json_string, parse_document
from marketwake.sources.feeds import read_documents
from marketwake.sources.unnest import unnest

OIL_RECORDS_SCHEMA = "array<struct<period string, product string, value variant>>"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `records`, which is null if the request failed or the body has no data array."""
    records = when(col("http_status") == 200, extract_response_data(OIL_RECORDS_SCHEMA))
    return responses_df.withColumn("records", records).drop("body")


def extract_response_data(data_type: str) -> Column:
    """Extract `response.data` from `body` as `data_type`. Use "string" to get the JSON text with all its fields."""
    return parse_document(col("body"), f"struct<response struct<data {data_type}>>")[
        "response"
    ]["data"]


def explode_typed_records(
    parsed_df: DataFrame, keep_cols: Sequence[str] = ("response_id", "fetched_at")
) -> DataFrame:
    """Explode `records` into one row per element, with `price_date` and `price` set to null where invalid."""
    records_df = unnest(parsed_df, "records", "record_pos", keep_cols)
    return records_df.withColumns(
        {
            "price_date": parse_iso_date(col("period")),
            "price": _parse_price(col("value")),
        }
    ).drop("value")


def parse_oil_records(responses_df: DataFrame) -> DataFrame:
    """Parse raw responses into typed records. Redelivered responses are not deduplicated."""
    return explode_typed_records(parse_responses(responses_df))


def read_oil_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_oil_records(read_documents(spark, input_dir, "oil_responses"))


def _parse_price(value: Column) -> Column:
    text = json_string(value)
    price_from_text = when(
        text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("decimal(18,6)")
    )
    return coalesce(price_from_text, json_number(value, "decimal(18,6)"))
