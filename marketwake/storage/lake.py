"""Data lake tables under one output directory, with a quarantine table and a report journal for each stage."""

import json
import logging
from dataclasses import replace
from typing import Any, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from marketwake import schemas
from marketwake.operators.quality import union_all
from marketwake.storage.journal import Journal
from marketwake.storage.table import Grain, TableLayout, Table
from marketwake.workspace import cached, new_temp_path

log = logging.getLogger(__name__)

# 'month' avoids small files for a modest ticker universe; 'day' lets a daily load rewrite only that day's partition.
PARTITION_GRAIN_CONF = "spark.marketwake.partitionGrain"


class Lake:
    """Catalog of all stored tables. Without `root`, creates a new lake in the cluster's shared temporary directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "lake")
        self.grain = grain = spark.conf.get(PARTITION_GRAIN_CONF, "month")
        if grain not in get_args(Grain):
            raise ValueError(
                f"{PARTITION_GRAIN_CONF} must be one of {get_args(Grain)}, not {grain!r}"
            )

        bronze_layout = TableLayout("", (), "ingest_date", "day", file_format="json")
        price_layout = TableLayout(
            schemas.PRICE_FACT,
            ("price_sk",),
            "trade_date",
            grain,
            ("trade_date", "ticker_sk"),
        )
        conflict_layout = TableLayout(
            schemas.CONFLICT_DAILY, ("event_date",), "event_date", "year"
        )
        dim_date_layout = TableLayout(schemas.DIM_DATE, ("date_sk",))
        dim_ticker_layout = TableLayout(schemas.DIM_TICKER, ("ticker_sk",))

        self.bronze_prices = self.table(
            "bronze/prices",
            replace(
                bronze_layout,
                schema=schemas.BRONZE_PRICES,
                keys=("symbol", "ingest_date"),
            ),
        )
        self.bronze_oil = self.table(
            "bronze/oil",
            replace(
                bronze_layout, schema=schemas.BRONZE_OIL, keys=("desk", "ingest_date")
            ),
        )
        self.bronze_events = self.table(
            "bronze/events",
            TableLayout(
                schemas.BRONZE_EVENTS,
                ("event_date", "desk"),
                "event_date",
                grain,
                file_format="json",
            ),
        )
        self.silver_prices = self.table(
            "silver/prices",
            TableLayout(
                schemas.SILVER_PRICES, ("symbol", "trade_date"), "trade_date", "month"
            ),
        )
        self.silver_events = self.table(
            "silver/events",
            TableLayout(
                schemas.SILVER_EVENTS,
                ("file_date", "desk", "event_pos"),
                "file_date",
                "month",
            ),
        )
        self.gold_prices = self.table("gold/prices", price_layout)
        self.gold_conflict = self.table("gold/conflict_daily", conflict_layout)
        self.gold_dim_date = self.table("gold/dim_date", dim_date_layout)
        self.gold_dim_ticker = self.table("gold/dim_ticker", dim_ticker_layout)
        self.dim_date = self.table("warehouse/dim_date", dim_date_layout)
        self.dim_ticker = self.table("warehouse/dim_ticker", dim_ticker_layout)
        self.price_fact = self.table("warehouse/price_fact", price_layout)
        self.conflict_fact = self.table(
            "warehouse/conflict_fact",
            replace(conflict_layout, schema=schemas.CONFLICT_FACT),
        )
        self.event_fact = self.table(
            "warehouse/event_fact",
            TableLayout(
                schemas.EVENT_FACT, ("event_date", "event_summary"), "event_date"
            ),
        )
        self.oil_fact = self.table(
            "warehouse/oil_fact", TableLayout(schemas.OIL_FACT, ("date_sk", "oil_type"))
        )
        self.brent_prices = self.table(
            "warehouse/brent_prices", TableLayout(schemas.BRENT_PRICES, ("price_date",))
        )

    def table(self, name: str, layout: TableLayout) -> Table:
        return Table(self.spark, f"{self.root}/{name}", layout)

    def ledger(self, stage: str, layout: TableLayout) -> Table:
        """Return the stage's table of processed inputs. The next run picks up all others, including late arrivals."""
        return self.table(f"ledgers/{stage}", layout)

    def quarantine(self, stage: str) -> Table:
        return self.table(
            f"quarantine/{stage}",
            TableLayout(schemas.QUARANTINE, ("day", "reason", "record"), "day", "year"),
        )

    def set_aside(self, stage: str, *rejected_dfs: DataFrame) -> dict[str, int]:
        """Deduplicate rejected records, merge them into the stage's quarantine table and return counts by reason.

        Each DataFrame must have the schema produced by `to_quarantine_records`.
        """
        with cached(union_all(rejected_dfs).distinct()) as deduped_df:
            counts = dict(deduped_df.groupBy("reason").count().collect())
            if counts:
                self.quarantine(stage).merge(deduped_df)
        return counts

    def report(self, stage: str, **metrics: Any) -> dict[str, Any]:
        """Log and persist the metrics for one run of a stage."""
        log.info("%s: %s", stage, json.dumps(metrics, default=str))
        journal = self._reports(stage)
        journal.append(metrics, after=journal.latest())
        return metrics

    def last_report(self, stage: str) -> dict[str, Any] | None:
        return self._reports(stage).latest()

    def _reports(self, stage: str) -> Journal:
        return Journal(self.spark, f"{self.root}/reports/{stage}")


def to_quarantine_records(
    df: DataFrame, reason: Column | str, date_col: str
) -> DataFrame:
    """Convert `df` to the quarantine schema, using the non-null date column `date_col` as `day`."""
    record = to_json(struct("*"), {"timeZone": "UTC"})
    return df.select(
        col(date_col).alias("day"), lit(reason).alias("reason"), record.alias("record")
    )
