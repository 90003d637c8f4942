"""Consolidate overlapping vendor snapshots into one keyed bar per instrument and day.

A snapshot is the result of one fetch for a symbol on a run date. The vendor adjusts historical prices as of each
fetch, so returns are always computed within a single snapshot.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from marketwake import config
from marketwake.functions.dates import date_key, parse_iso_date
from marketwake.functions.numbers import to_fixed_point, log_ratio
from marketwake.operators.ranking import last_per_key, top_n_per_group
from marketwake.operators.series import expanding_window
from marketwake.operators.sizing import estimate_task_count
from marketwake.sources.unnest import unnest

SNAPSHOT_KEY = ["symbol", "ingest_date"]
BAR_KEY = ["symbol", "trade_date"]
VENDOR_VALUE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividends",
    "stock_splits",
]
SILVER_VALUE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividend_amount",
    "split_coefficient",
]
RETURN_COLUMNS = {
    "log_return": "log_return",
    "return_ingest_date": "ingest_date",
    "return_fetch_id": "fetch_id",
}
DATE_KEYS_PER_TICKER = 10**9

# A symbol above either threshold is treated as skewed, e.g. the benchmark, which every watchlist fetches.
CROWDED_SYMBOL_ROWS = 50_000
CROWDED_SYMBOL_SHARE = 0.01
MAX_LISTED_SYMBOLS = 1_000


def snapshot_envelopes(bars: DataFrame, source: str = config.PRICE_SOURCE) -> DataFrame:
    """Nest the latest fetch of each symbol and run date into a bronze document with `meta` and `rows`.

    Reruns and redeliveries are deduplicated first, so an array is never longer than one vendor response. The data is
    range-partitioned by run date and symbol, so the documents can be written by date without another shuffle.
    """
    row = struct(col("date_text").alias("date"), *VENDOR_VALUE_COLUMNS).alias("row")
    packed_bars = bars.select(*SNAPSHOT_KEY, "row_pos", "fetch_id", "start_date", row)
    entry = struct("row_pos", "fetch_id", "start_date", "row")
    meta = struct(
        *SNAPSHOT_KEY,
        array_min("entries.start_date").alias("start_date"),
        lit(source).alias("source"),
        size("entries").cast("bigint").alias("row_count"),
    )
    deduplicate = partial(
        last_per_key, keys=[*SNAPSHOT_KEY, "row_pos"], order=["fetch_id"]
    )
    reduced_bars, num_partitions = _reduce_symbol_skew(packed_bars, deduplicate)
    return (
        deduplicate(
            reduced_bars.repartitionByRange(num_partitions, "ingest_date", "symbol")
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            sort_array(collect_list(entry)).alias("entries"),
        )
        .withColumn(
            "entries", F.filter("entries", lambda x: x["fetch_id"] == col("fetch_id"))
        )
        .select(
            *SNAPSHOT_KEY,
            "fetch_id",
            meta.alias("meta"),
            col("entries.row").alias("rows"),
        )
    )


def extract_bronze_bars(envelopes: DataFrame) -> DataFrame:
    """Flatten bronze documents back into bars, in the format they were fetched in."""
    bars = unnest(envelopes, "rows", "row_pos", [*SNAPSHOT_KEY, "fetch_id"])
    return bars.withColumn("trade_date", parse_iso_date(col("date"))).withColumnRenamed(
        "date", "date_text"
    )


def summarize_snapshots(bars: DataFrame) -> DataFrame:
    """Return each snapshot's latest `fetch_id` and `rows_delivered`. Any new delivery changes at least one of them."""
    return bars.groupBy(*SNAPSHOT_KEY).agg(
        F.max("fetch_id").alias("fetch_id"), count("*").alias("rows_delivered")
    )


def find_unprocessed_snapshots(delivered: DataFrame, processed: DataFrame) -> DataFrame:
    """Return `delivered` snapshots not yet `processed` in their current state or superseded by a processed rerun."""
    processed_state = processed.selectExpr(
        *SNAPSHOT_KEY, "fetch_id AS handled_id", "rows_delivered AS rows_handled"
    )
    is_processed = "fetch_id < handled_id OR (fetch_id = handled_id AND rows_delivered = rows_handled)"
    return (
        delivered.join(processed_state, SNAPSHOT_KEY, "left")
        .filter(f"({is_processed}) IS NOT TRUE")
        .select(*delivered.columns)
    )


def find_superseded_bars(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the keys of silver rows whose values or return came from a fetch superseded by `snapshots`."""
    lineage = "array(struct(ingest_date, fetch_id), struct(return_ingest_date ingest_date, return_fetch_id fetch_id))"
    return (
        silver.selectExpr(*BAR_KEY, f"inline({lineage})")
        .join(
            snapshots.select(*SNAPSHOT_KEY, col("fetch_id").alias("rerun_id")),
            SNAPSHOT_KEY,
        )
        .filter("fetch_id < rerun_id")
        .select(*BAR_KEY)
        .distinct()
    )


def get_latest_snapshot(files: DataFrame) -> DataFrame:
    """Return each symbol's latest price file in full, rather than the latest bar for each date."""
    return last_per_key(files, ["symbol"], ["ingest_date", "file_id"])


def snapshot_returns(bars: DataFrame, last_fetch_only: bool = True) -> DataFrame:
    """Return one bar per snapshot and valid `trade_date`, with its unrounded `log_return` and an `is_first` flag.

    Rows are shuffled once, by symbol, with a partition count based on the row count. All later per-symbol steps reuse
    that partitioning, so the memory used by their sorts and windows does not grow with the feed.
    """
    snapshot_key = SNAPSHOT_KEY if last_fetch_only else [*SNAPSHOT_KEY, "fetch_id"]
    fetch_id_desc = desc("fetch_id")
    # Drop undated bars only at the end: a rerun containing only undated bars still supersedes the earlier fetch.
    snapshot_window = Window.partitionBy(*snapshot_key).orderBy(
        fetch_id_desc, asc_nulls_last("trade_date")
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        order = [fetch_id_desc, desc("row_pos")]
        return top_n_per_group(
            rows, [*snapshot_key, "trade_date"], order, 1, "place"
        ).drop("place")

    reduced_bars, num_partitions = _reduce_symbol_skew(bars, deduplicate)
    return (
        deduplicate(reduced_bars.repartition(num_partitions, "symbol"))
        .withColumns(
            {
                "last_fetch": first("fetch_id").over(expanding_window(snapshot_window)),
                "previous_close": lag("adj_close").over(snapshot_window),
                "place": row_number().over(snapshot_window),
            }
        )
        .filter("fetch_id = last_fetch AND trade_date IS NOT NULL")
        .withColumn("log_return", log_ratio("adj_close", "previous_close"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "fetch_id",
            "trade_date",
            *VENDOR_VALUE_COLUMNS,
            "log_return",
            "place = 1 AS is_first",
        )
    )


def to_silver_schema(bars: DataFrame) -> DataFrame:
    """Convert vendor columns to their silver names and decimal types."""
    decimal_cols = {
        name: to_fixed_point(name, 6)
        for name in VENDOR_VALUE_COLUMNS
        if name != "volume"
    }
    rounded = bars.withColumns(
        {**decimal_cols, "log_return": to_fixed_point("log_return", 8)}
    )
    return rounded.withColumnsRenamed(
        dict(zip(VENDOR_VALUE_COLUMNS, SILVER_VALUE_COLUMNS))
    )


def build_silver_history(
    bars: DataFrame, keep_boundary_return: bool = True, last_fetch_only: bool = True
) -> DataFrame:
    """Build one silver bar per symbol and date from the latest snapshot that contains the date.

    A snapshot's first bar has no previous close and therefore no return. With `keep_boundary_return`, that bar keeps
    the return from an older snapshot; without it, a sliding fetch window nulls out one valid return every day.
    """
    recency = "ingest_date" if last_fetch_only else "struct(ingest_date, fetch_id)"
    return_recency = (
        f"if(is_first, NULL, {recency})" if keep_boundary_return else recency
    )
    agg_exprs = [
        f"max_by({name}, {recency}) AS {name}"
        for name in [*VENDOR_VALUE_COLUMNS, "ingest_date", "fetch_id"]
    ]
    agg_exprs += [
        f"max_by({source_col}, {return_recency}) AS {name}"
        for name, source_col in RETURN_COLUMNS.items()
    ]
    return to_silver_schema(
        snapshot_returns(bars, last_fetch_only)
        .groupBy(*BAR_KEY)
        .agg(*map(expr, agg_exprs))
    )


def build_silver_history_from_files(
    file_bars: DataFrame, keep_boundary_return: bool = True
) -> DataFrame:
    """Apply `build_silver_history` to bars from price files, treating each file as one snapshot."""
    bars = file_bars.withColumnsRenamed({"file_id": "fetch_id", "bar_pos": "row_pos"})
    return build_silver_history(bars, keep_boundary_return, last_fetch_only=False)


def merge_silver(
    stored: DataFrame, incoming: DataFrame, last_write_wins: bool = False
) -> DataFrame:
    """Upsert incoming silver bars into the stored ones, resolving each bar's values and return independently.

    By default the newer snapshot takes precedence, so arrival order does not matter. Replays set `last_write_wins`.
    A bar updated from `incoming` also takes its `ingest_timestamp`. Uses a single join, so each side is shuffled once.
    """

    def should_update(*version_cols: str) -> Column:
        old, new = (
            struct(*(f"{side}.{name}" for name in version_cols))
            for side in ("old", "new")
        )
        supersedes = lit(True) if last_write_wins else new >= old
        return col("old").isNull() | (
            col(f"new.{version_cols[0]}").isNotNull() & supersedes
        )

    update_conditions = dict.fromkeys(RETURN_COLUMNS, "new_return") | {
        "ingest_timestamp": "new_bar OR new_return"
    }
    value_cols = [name for name in stored.columns if name not in BAR_KEY]
    return (
        incoming.select(*BAR_KEY, struct(*value_cols).alias("new"))
        .join(
            stored.select(*BAR_KEY, struct(*value_cols).alias("old")), BAR_KEY, "full"
        )
        .withColumn("new_bar", should_update("ingest_date", "fetch_id"))
        .withColumn(
            "new_return", should_update("return_ingest_date", "return_fetch_id")
        )
        .selectExpr(
            *BAR_KEY,
            *(
                f"if({update_conditions.get(c, 'new_bar')}, new.{c}, old.{c}) AS {c}"
                for c in value_cols
            ),
        )
    )


def add_ingest_metadata(
    rows: DataFrame, run_time: datetime, source: str = config.PRICE_SOURCE
) -> DataFrame:
    return rows.withColumns({"ingest_timestamp": lit(run_time), "source": lit(source)})


def with_price_keys(silver: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Add the surrogate keys and any other `dim_ticker` columns. `price_sk` is null if it cannot be derived.

    Each symbol uses the lowest `ticker_sk` among its versions, so its whole history shares one key.
    """
    agg_exprs = [
        expr(f"min_by({name}, ticker_sk) AS {name}")
        for name in dim_ticker.columns
        if name != "ticker"
    ]
    instruments = (
        dim_ticker.withColumnRenamed("ticker", "symbol")
        .groupBy("symbol")
        .agg(*agg_exprs)
    )
    price_key = expr(
        f"try_add(try_multiply(ticker_sk, {DATE_KEYS_PER_TICKER}), date_sk)"
    )
    keyed_bars = silver.join(instruments, "symbol", "left").withColumn(
        "date_sk", date_key("trade_date")
    )
    return keyed_bars.withColumn("price_sk", price_key)


def get_missing_key_reason() -> Column:
    """Return the reason a row from `with_price_keys` has a null `price_sk`."""
    return when(col("ticker_sk").isNull(), "unknown_symbol").otherwise("key_overflow")


def _reduce_symbol_skew(
    bars: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Deduplicate skewed symbols ahead of a shuffle by symbol, and return the bars and the partition count to use.

    `deduplicate` drops refetched and repeated rows, which would overload a skewed symbol's task. It costs an extra
    shuffle, so other symbols are left for the caller to deduplicate after repartitioning. If more than
    `MAX_LISTED_SYMBOLS` symbols are skewed, all bars are deduplicated.
    """
    row_count, skewed_symbols = bars.count(), []
    if row_count > CROWDED_SYMBOL_ROWS:
        symbol_counts = bars.dropna(subset="symbol").groupBy("symbol").count()
        skewed_counts = symbol_counts.filter(
            col("count") > min(CROWDED_SYMBOL_ROWS, CROWDED_SYMBOL_SHARE * row_count)
        )
        skewed_symbols = [
            row.symbol for row in skewed_counts.take(MAX_LISTED_SYMBOLS + 1)
        ]
    num_partitions = estimate_task_count(bars.sparkSession, row_count)
    if len(skewed_symbols) > MAX_LISTED_SYMBOLS:
        return deduplicate(bars), num_partitions
    is_skewed = col("symbol").isNull() | col("symbol").isin(skewed_symbols)
    return (
        bars.filter(~is_skewed).unionByName(deduplicate(bars.filter(is_skewed))),
        num_partitions,
    )
