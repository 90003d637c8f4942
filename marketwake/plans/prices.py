"""Price jobs: ingest snapshots, merge them into silver, add surrogate keys for gold and load the fact table."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit

from marketwake import config, schemas
from marketwake.operators import prices
from marketwake.operators.merge import keep_newest
from marketwake.operators.quality import (
    Constraints,
    validate_and_count_by_day,
    conform_for_load,
    make_row_count_audit,
    enforce,
    raise_for_failed_symbols,
)
from marketwake.operators.sizing import is_broadcastable, broadcast_if_small
from marketwake.periods import (
    CALENDAR,
    DateList,
    Mode,
    collect_distinct_days,
    is_backfill,
    resolve_price_load_days,
)
from marketwake.sources.bronze import BronzeSource, price_files
from marketwake.sources.feeds import read_feed
from marketwake.sources.price_files import (
    find_files_without_bars,
    parse_price_files,
    explode_price_bars,
)
from marketwake.sources.unnest import unnest
from marketwake.sources.vendor_bars import read_bars
from marketwake.storage.lake import Lake, to_quarantine_records
from marketwake.storage.table import TableLayout, Table
from marketwake.workspace import cached, checkpoint, run_concurrently, materialize

# Run date of the last full backfill, which a recovery replays by default.
LAST_FULL_BACKFILL = date(2026, 5, 3)

SILVER_COLUMNS = [
    *prices.BAR_KEY,
    *prices.SILVER_VALUE_COLUMNS,
    "log_return",
    "ingest_date",
]

LATEST_SNAPSHOTS_LAYOUT = TableLayout(
    "symbol string, ingest_date date, fetch_id bigint", ("symbol",)
)
PROCESSED_SNAPSHOTS_LAYOUT = TableLayout(
    "symbol string, ingest_date date, fetch_id bigint, rows_delivered bigint",
    ("ingest_date", "symbol"),
    "ingest_date",
)


def scan_price_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: BronzeSource = "feed",
) -> DataFrame:
    """Read all bronze price documents as typed bars, and quarantine and report unreadable or empty documents."""
    lake = Lake(spark, output_dir)
    documents = materialize(parse_price_files(price_files(lake, input_dir, source)))
    lake.report(
        "price_files",
        set_aside=lake.set_aside("price_files", _build_file_rejects(documents)),
    )
    return explode_price_bars(documents)


def snapshot_log_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast every snapshot's bars to the silver schema, with log returns computed within each snapshot."""
    return prices.to_silver_schema(
        prices.snapshot_returns(read_bars(spark, input_dir))
    ).drop("fetch_id")


def ingest_price_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "backfill",
    tickers: Sequence[str] | None = None,
    today: date = config.DEFAULT_TODAY,
    strict: bool = False,
) -> DataFrame:
    """Ingest vendor bars into bronze as one JSON document per symbol and run date.

    An incremental run writes every snapshot that is new or has changed since the last ingest, regardless of date. A
    backfill writes all snapshots. Returns the bronze table with one row per bar.

    With `strict`, the job raises after writing if any symbol in `tickers` (by default, the ticker dimension) has no
    bars. An incremental run limits this check to fetches from the last seven days.
    """
    lake = Lake(spark, output_dir)
    bars = _filter_by_symbols(read_bars(spark, input_dir), tickers)
    ledger = lake.ledger("price_ingest", PROCESSED_SNAPSHOTS_LAYOUT)
    snapshots_to_check = unprocessed = all_snapshots = materialize(
        prices.summarize_snapshots(bars)
    )
    if not is_backfill(mode):
        unprocessed = materialize(
            prices.find_unprocessed_snapshots(all_snapshots, ledger.read())
        )
        bars = _filter_by_snapshots(bars, unprocessed)
        snapshots_to_check = all_snapshots.filter(_is_within_lookback(today))
    write_bronze_snapshots(lake, bars)
    ledger.merge(unprocessed, cache=False)

    symbols = snapshots_to_check.select("symbol").distinct()
    symbols_with_bars = {row.symbol for row in symbols.collect()} if tickers else set()
    lake.report(
        "bronze_prices",
        mode=mode,
        symbols_without_bars=sorted(set(tickers or ()) - symbols_with_bars),
    )
    if strict:
        raise_for_failed_symbols(
            get_symbol_universe(lake, input_dir, tickers).subtract(symbols)
        )
    return bronze_rows(lake)


def transform_price_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: BronzeSource = "feed",
    tickers: Sequence[str] | None = None,
    ingest_date: date | None = None,
    today: date = config.DEFAULT_TODAY,
    strict: bool = False,
) -> DataFrame:
    """Transform each symbol's latest bronze file, or its file for a pinned `ingest_date`, into silver and gold rows.

    Symbols with a missing or malformed file are quarantined without blocking the others. With `strict`, the job
    raises at the end if any symbol did not reach gold. Returns the gold table.
    """
    lake = Lake(spark, output_dir)
    run_time = config.run_time(today, config.PRICE_RUN_HOUR)
    files = _filter_by_symbols(price_files(lake, input_dir, source), tickers)
    candidates = (
        files.filter(col("ingest_date") == ingest_date) if ingest_date else files
    )
    with cached(parse_price_files(prices.get_latest_snapshot(candidates))) as documents:
        silver, quarantine_counts = merge_price_documents(
            lake, documents, run_time, last_write_wins=ingest_date is not None
        )
    gold = publish_gold(lake, silver, read_dim_ticker(lake, input_dir), run_time)
    if tickers or ingest_date:
        missing = _build_missing_snapshot_rejects(
            files, candidates, tickers, ingest_date or today
        )
        quarantine_counts |= lake.set_aside("silver_prices", missing)
    lake.report("silver_prices", run_time=run_time, set_aside=quarantine_counts)
    if strict:
        expected_symbols = (
            get_symbol_universe(lake, input_dir, tickers)
            if tickers
            else files.select("symbol")
        )
        raise_for_failed_symbols(expected_symbols.subtract(gold.select("symbol")))
    return lake.gold_prices.read().drop("ingest_date", "ingest_timestamp", "source")


def refresh_silver_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
    keep_boundary_return: bool = True,
) -> DataFrame:
    """Upsert overlapping snapshots into silver, replacing existing bars with their revisions.

    Merges every snapshot that is new or has changed since the last refresh, regardless of date, so the result does
    not depend on how deliveries are batched. If silver does not exist yet, older snapshots are backfilled first.
    """
    lake = Lake(spark, output_dir)
    is_recent = _is_within_lookback(today)
    store_snapshots(
        lake,
        input_dir,
        read_bars(spark, input_dir),
        today,
        keep_boundary_return,
        [~is_recent, is_recent],
    )
    return lake.silver_prices.read().select(*SILVER_COLUMNS)


def replay_pinned_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    ingest_date: date = LAST_FULL_BACKFILL,
    tickers: Sequence[str] | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Replay one run date's snapshots into silver, overwriting even newer bars, to recover from bad fetches."""
    lake = Lake(spark, output_dir)
    run_time = config.run_time(today, config.PRICE_RUN_HOUR)
    bars = read_bars(spark, input_dir)
    if not lake.silver_prices.exists():
        store_snapshots(lake, input_dir, bars, today)
    pinned = _filter_by_symbols(bars, tickers).filter(col("ingest_date") == ingest_date)
    merge_into_silver(
        lake, prices.build_silver_history(pinned), run_time, last_write_wins=True
    )
    missing = _build_missing_snapshot_rejects(bars, pinned, tickers, ingest_date)
    lake.report(
        "price_replay",
        ingest_date=ingest_date,
        set_aside=lake.set_aside("price_replay", missing),
    )
    return lake.silver_prices.read().select(*SILVER_COLUMNS)


def build_gold_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "backfill",
    tickers: Sequence[str] | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Add surrogate keys to silver prices and publish them to gold.

    An incremental run reads only the silver rows written since the last run that covered all symbols. If silver does
    not exist, the job builds the price history directly from the feed.
    """
    lake = Lake(spark, output_dir)
    run_time = config.run_time(today, config.PRICE_RUN_HOUR)
    if lake.silver_prices.exists():
        # The initial load sorts within its read tasks, which would spill if each read several large monthly partitions.
        all_silver = (
            lake.silver_prices.read()
            if lake.gold_prices.exists()
            else lake.silver_prices.read_in_small_tasks()
        )
        silver = _filter_by_symbols(all_silver, tickers)
        if not is_backfill(mode) and (watermark := _get_gold_watermark(lake)):
            silver = silver.filter(col("ingest_timestamp") >= watermark)
        dim_ticker = read_dim_ticker(lake, input_dir)
        # Silver is read partitioned by month, and broadcasting the dimension preserves that partitioning.
        is_prepartitioned = lake.grain == "month" and is_broadcastable(dim_ticker)
        publish_gold(
            lake,
            silver,
            broadcast(dim_ticker) if is_prepartitioned else dim_ticker,
            run_time,
            is_prepartitioned,
        )
    else:
        with cached(
            prices.build_silver_history(
                _filter_by_symbols(read_bars(spark, input_dir), tickers)
            )
        ) as silver:
            publish_gold(lake, silver, read_dim_ticker(lake, input_dir), run_time)
    if not tickers:
        lake.report("gold_refresh", run_time=run_time)
    return lake.gold_prices.read().drop("ingest_date")


def load_price_dates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    backfill: bool = False,
    trade_dates: Iterable[date] | None = None,
    trade_date: date | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Upsert gold into the price fact for all dates, a list of dates, a single date or, by default, yesterday."""
    lake = Lake(spark, output_dir)
    if not lake.gold_prices.exists():
        build_gold_prices(spark, input_dir, lake.root, today=today)
    days = resolve_price_load_days(today, backfill, trade_dates, trade_date)
    load_fact(
        lake,
        lake.gold_prices.read(days),
        read_dim_ticker(lake, input_dir),
        days,
        arranged=True,
    )
    return lake.price_fact.read().drop("ingest_date")


def load_price_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Backfill the price fact from every gold date, enforcing its keys and constraints."""
    return load_price_dates(spark, input_dir, output_dir, backfill=True, today=today)


def write_bronze_snapshots(lake: Lake, bars: DataFrame) -> None:
    """Write snapshots to bronze and record the latest one per symbol, so that lookups avoid a table scan."""
    lake.bronze_prices.merge(prices.snapshot_envelopes(bars), arranged=True)
    merge_fn = partial(
        keep_newest, keys=["symbol"], version=["ingest_date", "fetch_id"]
    )
    get_latest_snapshots_table(lake).merge(
        prices.summarize_snapshots(bars).drop("rows_delivered"), merge_fn, cache=False
    )


def get_latest_snapshots_table(lake: Lake) -> Table:
    return lake.ledger("bronze_prices", LATEST_SNAPSHOTS_LAYOUT)


def bronze_rows(lake: Lake) -> DataFrame:
    """Read the bronze documents and explode them into one row per bar."""
    documents = lake.bronze_prices.read().select(
        *prices.SNAPSHOT_KEY, "meta.start_date", "meta.row_count", "rows"
    )
    return unnest(
        documents, "rows", "bar_pos", [*prices.SNAPSHOT_KEY, "start_date", "row_count"]
    ).select(
        *prices.SNAPSHOT_KEY,
        "bar_pos",
        "start_date",
        "row_count",
        col("date").alias("date_text"),
        *prices.VENDOR_VALUE_COLUMNS,
    )


def store_snapshots(
    lake: Lake,
    input_dir: str,
    bars: DataFrame,
    today: date,
    keep_boundary_return: bool = True,
    initial_load_filters: Sequence[Column | str] = ("true",),
) -> None:
    """Merge the new or changed snapshots in `bars` into silver.

    If silver does not exist yet, it is loaded in one batch per condition in `initial_load_filters`. Together, the
    conditions must cover all bars.
    """
    ledger = lake.ledger("silver_prices", PROCESSED_SNAPSHOTS_LAYOUT)
    all_snapshots = prices.summarize_snapshots(bars)

    def run_initial_load() -> None:
        for condition in initial_load_filters:
            merge_bars(lake, bars.filter(condition), today, keep_boundary_return)

    if lake.silver_prices.exists():
        unprocessed = materialize(
            prices.find_unprocessed_snapshots(all_snapshots, ledger.read())
        )
        recompute_superseded_bars(
            lake, input_dir, unprocessed, lambda: bars, today, keep_boundary_return
        )
        merge_bars(
            lake, _filter_by_snapshots(bars, unprocessed), today, keep_boundary_return
        )
    else:
        unprocessed, _ = run_concurrently(
            lake.spark, lambda: materialize(all_snapshots), run_initial_load
        )
    ledger.merge(unprocessed, cache=False)


def merge_bars(
    lake: Lake, bars: DataFrame, today: date, keep_boundary_return: bool = True
) -> None:
    """Merge complete snapshots into the affected months of silver, and quarantine bars without a valid trade date."""
    run_time = config.run_time(today, config.PRICE_RUN_HOUR)
    invalid_bars = bars.filter(col("trade_date").isNull()).drop("date_text")
    quarantine_counts, _ = run_concurrently(
        lake.spark,
        lambda: lake.set_aside(
            "silver_prices",
            to_quarantine_records(invalid_bars, "invalid_date", "ingest_date"),
        ),
        lambda: merge_into_silver(
            lake, prices.build_silver_history(bars, keep_boundary_return), run_time
        ),
    )
    lake.report("silver_refresh", today=today, set_aside=quarantine_counts)


def recompute_superseded_bars(
    lake: Lake,
    input_dir: str,
    snapshots: DataFrame,
    get_all_bars: Callable[[], DataFrame],
    today: date,
    keep_boundary_return: bool = True,
) -> None:
    """Recompute from `get_all_bars()` the silver rows whose source fetch is superseded by `snapshots`.

    A rerun replaces the entire snapshot, so bars found only in a superseded fetch are deleted from silver, gold and
    the fact. Silver is updated last so that a retry after an interruption detects the same superseded rows.
    """
    superseded = prices.find_superseded_bars(
        lake.silver_prices.read(), broadcast_if_small(snapshots)
    )
    if superseded.isEmpty():
        return
    keys = materialize(superseded)
    symbol_bars = get_all_bars().join(
        keys.select("symbol").distinct(), "symbol", "left_semi"
    )
    history = prices.build_silver_history(symbol_bars, keep_boundary_return).join(
        keys, prices.BAR_KEY, "left_semi"
    )
    recomputed = materialize(
        prices.add_ingest_metadata(
            history, config.run_time(today, config.PRICE_RUN_HOUR)
        )
    )
    if lake.gold_prices.exists():
        deleted_bars = keys.join(recomputed, prices.BAR_KEY, "left_anti")
        delete_keys = prices.with_price_keys(
            deleted_bars, read_dim_ticker(lake, input_dir).select("ticker", "ticker_sk")
        )
        for table in filter(Table.exists, (lake.price_fact, lake.gold_prices)):
            table.merge(
                delete_keys,
                lambda existing, deletes: existing.join(
                    deletes, "price_sk", "left_anti"
                ),
            )
    lake.silver_prices.merge(
        keys,
        lambda existing, _: existing.join(
            keys, prices.BAR_KEY, "left_anti"
        ).unionByName(recomputed),
        cache=False,
    )


def merge_price_documents(
    lake: Lake,
    documents: DataFrame,
    run_time: datetime,
    last_write_wins: bool = False,
    keep_boundary_return: bool = True,
) -> tuple[DataFrame, dict[str, int]]:
    """Merge parsed price files into silver, and return the resulting rows for their bars and the quarantine counts."""

    def merge_documents() -> DataFrame:
        history = checkpoint(
            prices.build_silver_history_from_files(
                explode_price_bars(documents), keep_boundary_return
            )
        )
        merged = merge_into_silver(lake, history, run_time, last_write_wins)
        return checkpoint(merged.join(history, prices.BAR_KEY, "left_semi"))

    silver, quarantine_counts = run_concurrently(
        lake.spark,
        merge_documents,
        lambda: lake.set_aside("silver_prices", _build_file_rejects(documents)),
    )
    return silver, quarantine_counts


def merge_into_silver(
    lake: Lake, history: DataFrame, run_time: datetime, last_write_wins: bool = False
) -> DataFrame:
    """Merge deduplicated bars into silver, and return the rows of the affected months.

    A rerun with its original date writes rows older than the gold watermark, so the watermark is rewound first.
    """
    if run_time < (_get_gold_watermark(lake) or run_time):
        lake.report("gold_refresh", run_time=run_time)
    merge_fn = partial(prices.merge_silver, last_write_wins=last_write_wins)
    return lake.silver_prices.merge(
        prices.add_ingest_metadata(history, run_time), merge_fn, amend=True
    )


def publish_gold(
    lake: Lake,
    silver: DataFrame,
    dim_ticker: DataFrame,
    run_time: datetime,
    arranged: bool = False,
) -> DataFrame:
    """Add surrogate keys to `silver`, upsert the rows into gold and return them.

    Rows without a key are quarantined. Other symbols on the same dates are left unchanged.
    """
    keyed = prices.with_price_keys(silver, dim_ticker.select("ticker", "ticker_sk"))
    has_key = col("price_sk").isNotNull()
    missing_key_rows = keyed.filter(~has_key).select(*SILVER_COLUMNS, "ticker_sk")
    gold = prices.add_ingest_metadata(keyed.filter(has_key), run_time)
    quarantine_counts, _ = run_concurrently(
        lake.spark,
        lambda: lake.set_aside(
            "gold_prices",
            to_quarantine_records(
                missing_key_rows, prices.get_missing_key_reason(), "trade_date"
            ),
        ),
        lambda: lake.gold_prices.merge(
            gold, cache=False, amend=True, arranged=arranged
        ),
    )
    lake.report("gold_prices", run_time=run_time, set_aside=quarantine_counts)
    return gold


def load_fact(
    lake: Lake,
    gold: DataFrame,
    dim_ticker: DataFrame,
    requested_dates: DateList | None = None,
    arranged: bool = False,
) -> None:
    """Atomically upsert gold rows into the fact table. `requested_dates` is None when loading all dates."""
    constraints = schemas.PRICE_FACT_CONSTRAINTS
    rows = conform_for_load(gold, lake.price_fact.schema, constraints.defaults)
    is_outside_calendar = ~CALENDAR.covers("trade_date")
    rows_to_load = rows.filter(~is_outside_calendar | col("trade_date").isNull())
    # A row rule checks date_sk against trade_date, so every row within the calendar has a valid date key.
    _, daily_counts, existing_count = run_concurrently(
        lake.spark,
        lambda: enforce(
            rows_to_load,
            Constraints(unique=constraints.unique),
            parents={"ticker_sk": dim_ticker},
        ),
        lambda: validate_and_count_by_day(rows, constraints.row_rules, "trade_date"),
        lambda: lake.price_fact.read().count(),
    )
    loaded_counts = {
        day: count
        for day, count in daily_counts.items()
        if CALENDAR.first <= day <= CALENDAR.last
    }
    audit = make_row_count_audit(sum(loaded_counts.values()), existing_count)
    run_concurrently(
        lake.spark,
        lambda: lake.set_aside(
            "price_fact",
            to_quarantine_records(
                rows.filter(is_outside_calendar), "outside_calendar", "trade_date"
            ),
        ),
        lambda: lake.price_fact.merge(
            rows_to_load, audit=audit, cache=False, amend=True, arranged=arranged
        ),
    )
    lake.report(
        "price_fact",
        dates_attempted=len(
            daily_counts if requested_dates is None else requested_dates
        ),
        dates_loaded=len(loaded_counts),
        dates_outside_calendar=len(daily_counts) - len(loaded_counts),
        dates_missing=[day for day in requested_dates or () if day not in daily_counts],
        rows_loaded=sum(loaded_counts.values()),
    )


def read_dim_ticker(lake: Lake, input_dir: str) -> DataFrame:
    """Read the ticker dimension from the lake if it exists, otherwise from the input feed."""
    return (
        lake.dim_ticker.read()
        if lake.dim_ticker.exists()
        else read_feed(lake.spark, input_dir, "dim_ticker")
    )


def get_symbol_universe(
    lake: Lake, input_dir: str, tickers: Sequence[str] | None
) -> DataFrame:
    """Return the distinct symbols in `tickers`, or in the ticker dimension if none are given."""
    if tickers:
        return lake.spark.range(1).select(
            explode(lit(sorted(set(tickers)))).alias("symbol")
        )
    return (
        read_dim_ticker(lake, input_dir)
        .select(col("ticker").alias("symbol"))
        .distinct()
    )


def _get_gold_watermark(lake: Lake) -> datetime | None:
    """Return the gold watermark, if any. Silver rows with an earlier ingest timestamp are already in gold."""
    last_report = lake.last_report("gold_refresh")
    return last_report and datetime.fromisoformat(last_report["run_time"])


def _is_within_lookback(today: date) -> Column:
    return col("ingest_date") >= today - timedelta(config.PRICE_LOOKBACK_DAYS)


def _filter_by_snapshots(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the bars that belong to `snapshots`, filtering on ingest date first so that the scan can skip files."""
    pruned_bars = bars.filter(
        collect_distinct_days(snapshots, "ingest_date").covers("ingest_date")
    )
    return pruned_bars.join(snapshots, prices.SNAPSHOT_KEY, "left_semi").select(
        *bars.columns
    )


def _build_file_rejects(documents: DataFrame) -> DataFrame:
    return to_quarantine_records(
        find_files_without_bars(documents), col("problem"), "ingest_date"
    )


def _filter_by_symbols(rows: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Filter rows to `tickers`, or return all rows if it is None or empty."""
    return rows.filter(col("symbol").isin(*tickers)) if tickers else rows


def _build_missing_snapshot_rejects(
    feed: DataFrame, available: DataFrame, tickers: Sequence[str] | None, day: date
) -> DataFrame:
    """Build quarantine records for the symbols in `tickers` (by default, in `feed`) missing from `available`."""
    if tickers:
        feed = feed.sparkSession.range(1).select(
            explode(lit(list(tickers))).alias("symbol")
        )
    missing = (
        feed.select("symbol")
        .distinct()
        .join(available.select("symbol").distinct(), "symbol", "left_anti")
    )
    return to_quarantine_records(
        missing.withColumn("ingest_date", lit(day)), "no_snapshot", "ingest_date"
    )
