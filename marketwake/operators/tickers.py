"""Maintenance, SCD Type 2 history and point-in-time lookups for the instrument dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    struct,
    unix_micros,
    when,
)

from marketwake.functions.dates import ceil_to_utc_date
from marketwake.operators.ranking import last_per_key, add_row_numbers, with_lag
from marketwake.workspace import materialize

ATTRIBUTE_COLUMNS = [
    "company_name",
    "sector",
    "subsector",
    "country",
    "exchange",
    "is_benchmark",
]
VALIDITY_COLUMNS = ["valid_from", "valid_to"]
REQUIRED_LISTING_COLUMNS = ["ticker_sk", "ticker", "valid_from"]

# Microseconds per minute and minutes per day, so the largest sort for a ticker has one row per day.
TIME_BLOCK_WIDTHS = (60_000_000, 1_440)


def split_valid_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the manually maintained listings into the latest valid row per key and rows missing a required value."""
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_LISTING_COLUMNS)
    )
    return last_per_key(
        listings.filter(is_complete), ["ticker_sk"], ["line_id"]
    ), listings.filter(~is_complete)


def get_current_versions(dimension: DataFrame) -> DataFrame:
    return dimension.filter(col("valid_to").isNull())


def validate_changes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a `problem` column with each change's rejection reason: 'invalid_change', 'outdated_change' or null."""
    watermarks = dimension.groupBy("ticker").agg(
        F.max(greatest(*VALIDITY_COLUMNS)).alias("horizon")
    )
    is_valid = expr(
        "ticker IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('set', 'end')"
    )
    reason = when(~is_valid.eqNullSafe(True), "invalid_change").when(
        expr("changed_at <= horizon"), "outdated_change"
    )
    return changes.join(watermarks, "ticker", "left").select(
        *changes.columns, reason.alias("problem")
    )


def apply_scd2_changes(
    dimension: DataFrame, changes: DataFrame, next_surrogate_key: int
) -> DataFrame:
    """Apply validated changes to the dimension as SCD Type 2 history.

    Each change fully determines the resulting state: its attributes, or null after an 'end'. A change therefore takes
    effect if its state differs from the previous one, and a ticker's changes need not be processed sequentially.
    """
    changed_at_micros = unix_micros("changed_at")
    state = when(col("change_kind") == "set", struct(*ATTRIBUTE_COLUMNS))
    new_states = changes.fillna({"is_benchmark": False}).select(
        "ticker", "changed_at", "change_id", state.alias("state")
    )
    stored_states = last_per_key(
        get_current_versions(dimension), ["ticker"], ["valid_from", "ticker_sk"]
    ).select(
        "ticker",
        col("valid_from").alias("changed_at"),
        struct(*ATTRIBUTE_COLUMNS).alias("state"),
    )
    timeline = last_per_key(
        new_states, ["ticker", "changed_at"], ["change_id"]
    ).unionByName(stored_states, allowMissingColumns=True)
    effective_changes = materialize(
        with_lag(
            materialize(timeline),
            ["ticker"],
            changed_at_micros,
            TIME_BLOCK_WIDTHS,
            "state",
            "state_before",
        )
        .filter("change_id IS NOT NULL AND NOT state <=> state_before")
        .select("ticker", "changed_at", "state")
    )

    first_changes = effective_changes.groupBy("ticker").agg(
        F.min("changed_at").alias("first_change")
    )
    existing_versions = dimension.join(first_changes, "ticker", "left").withColumn(
        "valid_to", coalesce("valid_to", "first_change")
    )
    new_versions = (
        with_lag(
            effective_changes,
            ["ticker"],
            -changed_at_micros,
            TIME_BLOCK_WIDTHS,
            "changed_at",
            "valid_to",
        )
        .filter(col("state").isNotNull())
        .select("ticker", "state.*", col("changed_at").alias("valid_from"), "valid_to")
    )
    keyed_versions = add_row_numbers(
        new_versions, ["ticker", "valid_from"], "ticker_sk", next_surrogate_key
    )
    return existing_versions.select(*dimension.columns).unionByName(keyed_versions)


def join_versions_as_of(
    bars: DataFrame, dimension: DataFrame, attributes: list[str]
) -> DataFrame:
    """Join each distinct bar to the `attributes` of the version valid at 00:00 UTC that day, and add `match_count`.

    Versions with the same date range are aggregated first, which limits join fan-out for symbols with many versions.
    """
    version_ranges = (
        dimension.groupBy(
            "ticker",
            ceil_to_utc_date("valid_from").alias("first_day"),
            ceil_to_utc_date("valid_to").alias("end_day"),
        )
        .agg(
            count("*").alias("versions"),
            F.max(struct("valid_from", *attributes)).alias("version"),
        )
        .filter("end_day IS NULL OR first_day < end_day")
    )
    join_condition = expr(
        "symbol = ticker AND first_day <= trade_date AND (end_day IS NULL OR trade_date < end_day)"
    )
    return (
        bars.join(version_ranges, join_condition, "left")
        .groupBy(*bars.columns)
        .agg(
            F.max("version").alias("version"),
            F.sum("versions").cast("int").alias("match_count"),
        )
        .select(
            *bars.columns, *(f"version.{name}" for name in attributes), "match_count"
        )
        .fillna({"match_count": 0})
    )
