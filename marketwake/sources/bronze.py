"""Read bronze documents from any of three sources, normalized to the `price_files` or `event_files` feed schema."""

from typing import Literal

from pyspark.sql import DataFrame

from marketwake.sources.event_files import read_event_folder
from marketwake.sources.feeds import read_documents, read_feed
from marketwake.sources.price_files import read_price_folder
from marketwake.storage.lake import Lake

# The landed feed table, a sibling JSON folder with the same name, or the lake table written by the ingest jobs.
BronzeSource = Literal["feed", "folder", "lake"]


def price_files(lake: Lake, input_dir: str, source: BronzeSource) -> DataFrame:
    readers = {
        "feed": lambda: read_documents(lake.spark, input_dir, "price_files"),
        "folder": lambda: read_price_folder(lake.spark, f"{input_dir}/price_files"),
        "lake": lambda: lake.bronze_prices.read().selectExpr(
            "fetch_id AS file_id",
            "symbol",
            "ingest_date",
            "to_json(struct(meta, rows)) AS body",
        ),
    }
    return readers[source]()


def event_files(lake: Lake, input_dir: str, source: BronzeSource) -> DataFrame:
    readers = {
        "feed": lambda: read_feed(lake.spark, input_dir, "event_files"),
        "folder": lambda: read_event_folder(lake.spark, f"{input_dir}/event_files"),
        "lake": lambda: lake.bronze_events.read().selectExpr(
            "reply_id AS file_id",
            "desk",
            "event_date AS file_date",
            "timestamp_micros(fetched_micros) AS written_at",
            "to_json(struct(event_date, event_count, events)) AS body",
        ),
    }
    return readers[source]()
