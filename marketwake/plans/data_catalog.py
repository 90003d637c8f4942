"""Data catalog for the lake: table descriptions, storage locations and column statistics."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, create_map, inline, lit, struct

from marketwake import config
from marketwake.operators.conflict import CATEGORY_PREFIXES
from marketwake.operators.profile import compute_column_statistics
from marketwake.operators.quality import union_all
from marketwake.plans import dimensions, events, oil, prices
from marketwake.sources.feeds import read_feed
from marketwake.storage.lake import Lake
from marketwake.storage.table import TableLayout, Table
from marketwake.workspace import run_concurrently

TABLE_CATALOG_LAYOUT = TableLayout(
    "table_name string, location string, owner string, tags array<string>, description string",
    ("table_name",),
)
COLUMN_CATALOG_LAYOUT = TableLayout(
    """table_name string, column_name string, data_type string, description string, row_count bigint, null_count bigint,
       distinct_count bigint, min_value double, max_value double, min_date date, max_date date""",
    ("table_name", "column_name"),
)

TABLE_DESCRIPTIONS = {
    "dim_ticker": "One row per version of an instrument.",
    "bronze_prices": "The vendor's bars as they were fetched, by symbol and run date.",
    "silver_prices": "One typed bar per symbol and day, from the newest snapshot that holds the day.",
    "gold_prices": "The bars of known instruments under their surrogate keys.",
    "oil_fact": "The daily spot prices of Brent and WTI.",
    "conflict_daily": "The measures of each day's significant events, quiet days included.",
    "dim_date": "The calendar with its holidays and trading days.",
}

COLUMN_DESCRIPTIONS = {
    "ticker_sk": "Surrogate key of an instrument version.",
    "ticker": "The instrument's symbol on its exchange.",
    "company_name": "Name of the issuer.",
    "sector": "Broad line of business.",
    "subsector": "Role in the oil business, such as refiner or tanker.",
    "country": "Home country of the issuer.",
    "exchange": "Where the instrument is listed.",
    "is_benchmark": "Whether the instrument stands for a whole market.",
    "valid_from": "When the version took effect.",
    "valid_to": "When the version ended; null while it is current.",
    "symbol": "The symbol that the vendor was asked for.",
    "ingest_date": "Run date of the snapshot that the bar came from.",
    "bar_pos": "Place of the bar in its snapshot, from 0.",
    "start_date": "First day that the fetch asked for.",
    "row_count": "Number of bars in the snapshot.",
    "date_text": "The bar's day as the vendor wrote it.",
    "trade_date": "The bar's day in exchange time.",
    "open": "First price of the day.",
    "high": "Highest price of the day.",
    "low": "Lowest price of the day.",
    "close": "Last price of the day.",
    "adj_close": "Last price, adjusted for dividends and splits as of the snapshot.",
    "volume": "Number of shares traded.",
    **dict.fromkeys(
        ["dividends", "dividend_amount"], "Dividend per share; 0 for none."
    ),
    **dict.fromkeys(
        ["stock_splits", "split_coefficient"],
        "New shares for each old one; 0 for no split.",
    ),
    "log_return": "Log change of the adjusted close since the bar before, within one snapshot.",
    "price_sk": "Surrogate key of the bar, made of the instrument's key and the day's.",
    "date_sk": "The day as the number yyyyMMdd.",
    "ingest_timestamp": "Time of the run that wrote the row.",
    "source": "Label of the price vendor.",
    "oil_type": "Brent or WTI.",
    "price": "Spot price in dollars a barrel, from the newest fetch.",
    "event_date": "The day under which the events are filed.",
    "event_count": "Number of significant events.",
    "max_severity": "Highest severity; 0 on a quiet day.",
    "avg_severity": "Mean severity; 0 on a quiet day.",
    "has_conflict": "Whether the day has a significant event.",
    "top_event_summary": "Summary of the most severe event.",
    "top_event_category": "Category of the most severe event.",
    "category_sk": "Key of the top event's category; null if it has none that is known.",
    "severity_sk": "Key of the highest severity; null on a quiet day.",
    **{
        f"{prefix}_count": f"Number of significant {prefix} events."
        for prefix in CATEGORY_PREFIXES
    },
    **{
        f"{prefix}_max_sev": f"Highest severity of a {prefix} event; 0 for none."
        for prefix in CATEGORY_PREFIXES
    },
    "hormuz_flag": "Whether an event names a shipping chokepoint.",
    "approximate_count": "Loosely dated events among the significant ones, which by rule is 0.",
    "full_date": "The day.",
    "year": "Calendar year.",
    "quarter": "Quarter of the year, from 1.",
    "month": "Month of the year, from 1.",
    "month_name": "English name of the month.",
    "day": "Day of the month.",
    "day_of_week": "Day of the week, from 0 for Sunday.",
    "day_name": "English name of the weekday.",
    "week_of_year": "ISO week number.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "is_us_holiday": "Whether the day is a federal holiday or a weekday without trading.",
    "is_us_trading_day": "Whether the exchange is open.",
    "fiscal_year": "Fiscal year, which is the calendar year.",
}


class CatalogEntry(NamedTuple):
    """A lake table, the job that builds it, and a function that returns its user-facing view."""

    table: Table
    build: Callable[[], object]
    view: Callable[[], DataFrame]


def catalog_lake_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    owner: str = "data-engineering",
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Catalog and profile the lake's main tables, and register each as a temp view. Return one row per column.

    Missing tables are built first; existing tables are only read. `distinct_count` is approximate.
    """
    lake = Lake(spark, output_dir)
    entries = _build_catalog_entries(lake, input_dir, today)

    def build_missing_tables(*names: str) -> None:
        for name in names:
            if not entries[name].table.exists():
                entries[name].build()

    sequential_tables = ["dim_ticker", "silver_prices", "gold_prices"]
    independent_builds = (
        partial(build_missing_tables, name)
        for name in entries
        if name not in sequential_tables
    )
    run_concurrently(
        spark, partial(build_missing_tables, *sequential_tables), *independent_builds
    )

    table_structs, column_stats = [], []
    for name, (table, _, view) in entries.items():
        view().createOrReplaceTempView(name)
        layer = table.path.removeprefix(f"{lake.root}/").partition("/")[0]
        metadata = (
            name,
            table.path,
            owner,
            [layer, table.layout.file_format],
            TABLE_DESCRIPTIONS[name],
        )
        table_structs.append(struct(*map(lit, metadata)))
        column_stats.append(
            compute_column_statistics(spark.table(name)).withColumn(
                "table_name", lit(name)
            )
        )
    table_catalog = lake.table("catalog/tables", TABLE_CATALOG_LAYOUT)
    table_catalog.overwrite(
        spark.range(1)
        .select(inline(array(*table_structs)))
        .toDF(*table_catalog.schema.names)
    )
    description_map = create_map(
        *(lit(text) for pair in COLUMN_DESCRIPTIONS.items() for text in pair)
    )
    column_metadata = union_all(column_stats).withColumn(
        "description", description_map[col("column_name")]
    )
    return lake.table("catalog/columns", COLUMN_CATALOG_LAYOUT).overwrite(
        column_metadata
    )


def _build_catalog_entries(
    lake: Lake, input_dir: str, today: date
) -> dict[str, CatalogEntry]:
    def bind_job(job: Callable, **options: object) -> Callable[[], object]:
        return partial(job, lake.spark, input_dir, lake.root, **options)

    def make_entry(
        table: Table, build: Callable[[], object], columns: list[str] | None = None
    ) -> CatalogEntry:
        return CatalogEntry(table, build, lambda: table.read().select(columns or "*"))

    gold_columns = [
        name for name in lake.gold_prices.schema.names if name != "ingest_date"
    ]
    ticker_feed = read_feed(lake.spark, input_dir, "dim_ticker")
    ingest_bronze = bind_job(prices.ingest_price_snapshots)
    refresh_silver = bind_job(prices.refresh_silver_prices, today=today)
    return {
        "dim_ticker": make_entry(
            lake.dim_ticker,
            partial(dimensions.export_dimension, ticker_feed, lake.dim_ticker),
        ),
        "bronze_prices": CatalogEntry(
            lake.bronze_prices, ingest_bronze, partial(prices.bronze_rows, lake)
        ),
        "silver_prices": make_entry(
            lake.silver_prices, refresh_silver, prices.SILVER_COLUMNS
        ),
        "gold_prices": make_entry(
            lake.gold_prices,
            bind_job(prices.build_gold_prices, today=today),
            gold_columns,
        ),
        "oil_fact": make_entry(
            lake.oil_fact, bind_job(oil.build_oil_fact), [*oil.FACT_KEY, "price"]
        ),
        "conflict_daily": make_entry(
            lake.gold_conflict, bind_job(events.build_conflict_daily, today=today)
        ),
        "dim_date": make_entry(lake.gold_dim_date, bind_job(dimensions.build_dim_date)),
    }
