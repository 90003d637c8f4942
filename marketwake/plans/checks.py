"""Pre-load data quality checks that validate incoming data against the warehouse constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    greatest,
    lit,
    nanvl,
    unix_micros,
    when,
)

from marketwake.functions.dates import parse_iso_or_compact_date
from marketwake.functions.events import is_known_category, is_known_severity
from marketwake.operators.calendar import date_keys
from marketwake.operators.quality import (
    find_duplicate_keys,
    find_orphan_keys,
    count_rule_violations,
    union_all,
)
from marketwake.operators.tickers import REQUIRED_LISTING_COLUMNS, get_current_versions
from marketwake.sources.event_files import parse_event_files
from marketwake.sources.feeds import read_documents, read_feed
from marketwake.sources.price_files import parse_price_files
from marketwake.sources.vendor_bars import read_bars

# The smallest price that overflows decimal(18,6).
PRICE_LIMIT = 1e12


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duplicate keys in the incoming data for each uniqueness rule."""
    listings = read_feed(spark, input_dir, "ticker_listings").withColumn(
        "valid_from", unix_micros("valid_from")
    )
    duplicates_by_rule = {
        "bar_day": find_duplicate_keys(
            read_bars(spark, input_dir), ["fetch_id", "date_text"]
        ),
        "listing_key": find_duplicate_keys(listings, ["ticker_sk"]),
        "listing_version": find_duplicate_keys(listings, ["ticker", "valid_from"]),
        "current_ticker": find_duplicate_keys(
            get_current_versions(read_feed(spark, input_dir, "dim_ticker")), ["ticker"]
        ),
    }
    return union_all(
        _format_key_violations(rule, keys) for rule, keys in duplicates_by_rule.items()
    )


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the incoming symbols and dates that are missing from the dimensions, for each foreign key rule."""
    bars = read_bars(spark, input_dir)
    calendar = date_keys(spark)
    orphans_by_rule = {
        "bar_ticker": find_orphan_keys(
            bars, "symbol", read_feed(spark, input_dir, "dim_ticker"), "ticker"
        ),
        "bar_date": find_orphan_keys(bars, "trade_date", calendar, "full_date"),
        "event_date": find_orphan_keys(
            read_feed(spark, input_dir, "news_events"),
            "file_date",
            calendar,
            "full_date",
        ),
    }
    return union_all(
        _format_key_violations(rule, keys) for rule, keys in orphans_by_rule.items()
    )


def check_row_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the incoming rows that violate each not-null and range rule."""
    abs_prices = [
        F.abs(nanvl(name, lit(0.0)))
        for name in ("open", "high", "low", "close", "adj_close")
    ]
    bar_rules = {
        "bar_date": col("trade_date").isNotNull(),
        "bar_price_size": greatest(*abs_prices, lit(0.0)) < PRICE_LIMIT,
    }
    event_rules = {
        "event_severity": is_known_severity(col("severity")),
        "event_category": is_known_category(col("event_category")),
        "event_date": parse_iso_or_compact_date(col("event_date")).isNotNull(),
    }
    listing_rules = {
        f"listing_{name}": col(name).isNotNull() for name in REQUIRED_LISTING_COLUMNS
    }
    return union_all(
        [
            count_rule_violations(read_bars(spark, input_dir), bar_rules),
            count_rule_violations(
                read_feed(spark, input_dir, "news_events"), event_rules
            ),
            count_rule_violations(
                read_feed(spark, input_dir, "ticker_listings"), listing_rules
            ),
        ]
    )


def check_bronze_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each bronze document can be parsed and matches its declared row count."""
    prices = _audit_documents(
        "prices",
        parse_price_files(read_documents(spark, input_dir, "price_files")),
        col("rows"),
    )
    events = _audit_documents(
        "events",
        parse_event_files(read_documents(spark, input_dir, "event_files")),
        col("events"),
    )
    return prices.unionByName(events)


def _format_key_violations(rule: str, keys: DataFrame) -> DataFrame:
    key_cols = [
        col(name).cast("string") for name in keys.columns if name != "row_count"
    ]
    return keys.select(
        lit(rule).alias("rule"),
        concat_ws("|", *key_cols).alias("key_text"),
        "row_count",
    )


def _audit_documents(feed: str, documents: DataFrame, records: Column) -> DataFrame:
    actual_count = array_size(records).cast("bigint")
    status = (
        when(records.isNull(), "corrupt")
        .when(~actual_count.eqNullSafe(col("declared_count")), "miscounted")
        .when(actual_count == 0, "empty")
        .otherwise("ok")
    )
    return documents.select(
        lit(feed).alias("feed"),
        "file_id",
        status.alias("status"),
        when(records.isNotNull(), col("declared_count")).alias("declared_count"),
        actual_count.alias("actual_count"),
    )
