"""Jobs that build and maintain the date and ticker dimensions."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from marketwake import config, schemas
from marketwake.functions.dates import utc_date
from marketwake.operators import calendar, tickers
from marketwake.operators.merge import (
    upsert,
    classify_upsert_actions,
    upsert_attributes,
)
from marketwake.operators.quality import (
    Constraints,
    QualityError,
    conform_to_schema,
    conform_for_load,
    make_row_count_audit,
    find_duplicate_keys,
    enforce,
    format_key_sample,
    require_count_in_range,
)
from marketwake.plans.prices import read_dim_ticker
from marketwake.sources.feeds import read_feed
from marketwake.storage.lake import Lake, to_quarantine_records
from marketwake.storage.table import Table
from marketwake.workspace import materialize

log = logging.getLogger(__name__)

audit_dim_ticker = partial(enforce, constraints=schemas.DIM_TICKER_CONSTRAINTS)


def trading_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Holidays and exchange trading days, from the public rules and the table of one-off closures."""
    return calendar.build_trading_calendar(
        spark, read_feed(spark, input_dir, "market_closures")
    )


def adjacent_trading_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each calendar day with its previous and next trading day and a running count of trading sessions."""
    return calendar.with_sessions(trading_calendar(spark, input_dir)).drop(
        "is_us_holiday", "is_us_trading_day"
    )


def build_dim_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trading_day_bounds: tuple[int, int] = config.TRADING_DAY_BOUNDS,
) -> DataFrame:
    """Publish a snapshot of the date dimension, failing if its trading day count is outside `trading_day_bounds`."""
    dim_date = calendar.build_date_dimension(trading_calendar(spark, input_dir))
    audit = partial(_require_trading_days, bounds=trading_day_bounds)
    return Lake(spark, output_dir).gold_dim_date.overwrite(dim_date, audit)


def load_dim_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trading_day_bounds: tuple[int, int] = config.TRADING_DAY_BOUNDS,
) -> DataFrame:
    """Validate the gold date dimension and upsert it into the warehouse. `load_action` gives each row's outcome."""
    lake = Lake(spark, output_dir)
    if not lake.gold_dim_date.exists():
        build_dim_date(
            spark, input_dir, lake.root, trading_day_bounds=trading_day_bounds
        )
    # Infer the schema from the files: an explicit schema would silently fill a missing column with nulls.
    source = conform_to_schema(
        spark.read.parquet(*lake.gold_dim_date.partitions().values()),
        lake.dim_date.schema,
    )
    _require_trading_days(source, trading_day_bounds)
    enforce(source, schemas.DIM_DATE_CONSTRAINTS)

    upsert_actions = classify_upsert_actions(lake.dim_date.read(), source, ["date_sk"])
    merged = lake.dim_date.merge(source, cache=False)
    report = lake.report(
        "dim_date", source_rows=source.count(), stored_rows=merged.count()
    )
    if report["source_rows"] != report["stored_rows"]:
        log.warning(
            "dim_date holds %(stored_rows)d rows after loading %(source_rows)d", report
        )
    return merged.join(
        calendar.broadcast_daily(upsert_actions), "date_sk", "left"
    ).fillna({"load_action": "same"})


def current_tickers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current version of each ticker, with total and open version counts to help detect duplicates."""
    dimension = read_feed(spark, input_dir, "dim_ticker")
    version_counts = dimension.groupBy("ticker").agg(
        count("*").alias("version_count"),
        count_if(col("valid_to").isNull()).alias("open_count"),
    )
    columns = [
        "ticker_sk",
        "ticker",
        "company_name",
        "subsector",
        "is_benchmark",
        "valid_from",
    ]
    return (
        tickers.get_current_versions(dimension)
        .join(version_counts, "ticker")
        .select(*columns, "version_count", "open_count")
    )


def upsert_dim_ticker(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Upsert the manually maintained listings into the ticker dimension, preserving existing validity periods."""
    lake = Lake(spark, output_dir)
    valid_listings, incomplete_listings = tickers.split_valid_listings(
        read_feed(spark, input_dir, "ticker_listings")
    )
    updates = conform_for_load(
        valid_listings, lake.dim_ticker.schema, schemas.DIM_TICKER_CONSTRAINTS.defaults
    )
    merged = upsert_attributes(
        read_dim_ticker(lake, input_dir),
        updates,
        ["ticker_sk"],
        preserve=tickers.VALIDITY_COLUMNS,
    )
    published = lake.dim_ticker.overwrite(merged, audit_dim_ticker)

    violations = {
        "incomplete_line": incomplete_listings,
        "repeated_version": find_duplicate_keys(published, schemas.TICKER_VERSION_KEY),
    }
    quarantine_records = [
        to_quarantine_records(df.withColumn("seen_on", lit(today)), reason, "seen_on")
        for reason, df in violations.items()
    ]
    lake.report(
        "ticker_listings",
        set_aside=lake.set_aside("ticker_listings", *quarantine_records),
    )
    return published


def apply_ticker_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corporate actions as SCD Type 2: close the current version and insert a new one, flagged `is_new`."""
    lake = Lake(spark, output_dir)
    return publish_ticker_changes(
        lake,
        input_dir,
        read_dim_ticker(lake, input_dir),
        schemas.DIM_TICKER_CONSTRAINTS,
    )


def export_dim_ticker(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    expected_rows: int | None = None,
) -> DataFrame:
    """Export the ticker dimension as a Parquet snapshot, and summarise the export by sector and subsector.

    The previous snapshot is replaced only if the export has `expected_rows` rows (default: the dimension's row count).
    """
    lake = Lake(spark, output_dir)
    dimension = read_dim_ticker(lake, input_dir)
    snapshot = export_dimension(dimension, lake.gold_dim_ticker, expected_rows)
    return (
        snapshot.fillna({"sector": "unknown", "subsector": "unknown"})
        .groupBy("sector", "subsector")
        .agg(
            count("*").alias("row_count"),
            count_if(col("valid_to").isNull()).alias("current_count"),
            count_if("is_benchmark").alias("benchmark_count"),
            count_distinct("ticker").alias("ticker_count"),
            F.min("ticker_sk").alias("min_ticker_sk"),
            F.max("ticker_sk").alias("max_ticker_sk"),
        )
    )


def publish_ticker_changes(
    lake: Lake, input_dir: str, dimension: DataFrame, constraints: Constraints
) -> DataFrame:
    """Apply corporate actions to `dimension` and publish the result, failing if it violates `constraints`."""
    changes = tickers.validate_changes(
        dimension, read_feed(lake.spark, input_dir, "ticker_changes")
    )
    invalid_changes = changes.dropna(subset="problem").withColumn(
        "received_on", utc_date("received_at")
    )
    quarantine_counts = lake.set_aside(
        "ticker_changes",
        to_quarantine_records(invalid_changes, col("problem"), "received_on"),
    )

    max_ticker_sk = dimension.agg(F.max("ticker_sk")).first()[0] or 0
    history = tickers.apply_scd2_changes(
        dimension, changes.filter(col("problem").isNull()), max_ticker_sk + 1
    )
    published = lake.dim_ticker.overwrite(
        history, partial(enforce, constraints=constraints)
    )
    lake.report(
        "ticker_changes", first_new_key=max_ticker_sk + 1, set_aside=quarantine_counts
    )
    return published.withColumn("is_new", col("ticker_sk") > max_ticker_sk)


def sync_ticker_feed(lake: Lake, input_dir: str) -> None:
    """Merge ticker feed changes into the lake's dimension, failing if that would create duplicate versions."""
    with dimension_with_feed_changes(lake, input_dir) as merged:
        enforce(merged, schemas.VERSIONED_TICKER_CONSTRAINTS)
        lake.dim_ticker.overwrite(merged, make_row_count_audit(merged.count()))


@contextmanager
def dimension_with_feed_changes(lake: Lake, input_dir: str) -> Iterator[DataFrame]:
    """Yield the lake's ticker dimension with new and changed feed rows upserted, for the caller to publish.

    The feed is recorded as synced only if the `with` block succeeds. Versions and edits made in the lake are preserved.
    Raises QualityError if a new surrogate key in the feed is already assigned to a different version in the lake.
    """
    feed = read_feed(lake.spark, input_dir, "dim_ticker")
    existing = lake.dim_ticker.read()
    last_synced = lake.ledger("dim_ticker", lake.dim_ticker.layout)
    # Before the first sync, any difference could be an edit made in the lake, including a ticker rename.
    version_key = schemas.TICKER_VERSION_KEY if last_synced.exists() else ["valid_from"]
    key_collisions = feed.join(last_synced.read(), "ticker_sk", "left_anti").join(
        existing, "ticker_sk", "left_semi"
    )
    if conflicting_keys := format_key_sample(
        key_collisions.join(existing, ["ticker_sk", *version_key], "left_anti").select(
            "ticker_sk"
        )
    ):
        raise QualityError(
            f"the lake has other versions under these keys of the feed: {conflicting_keys}"
        )
    updates = feed.exceptAll(last_synced.read()).join(
        key_collisions, "ticker_sk", "left_anti"
    )
    yield materialize(upsert(existing, updates, ["ticker_sk"]))
    last_synced.overwrite(feed)


def export_dimension(
    dimension: DataFrame, target: Table, expected_rows: int | None = None
) -> DataFrame:
    """Overwrite `target` with a copy of `dimension` sorted by key. Works with any source, including a database."""
    expected_count = dimension.count() if expected_rows is None else expected_rows
    return target.overwrite(
        dimension,
        audit=lambda df: require_count_in_range(
            "rows", df.count(), expected_count, expected_count
        ),
    )


def _require_trading_days(dim_date: DataFrame, bounds: tuple[int, int]) -> None:
    require_count_in_range(
        "trading days", dim_date.filter("is_us_trading_day").count(), *bounds
    )
