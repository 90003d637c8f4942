"""Event jobs: ingest model replies into bronze by day, normalise them into silver, and load the daily conflict fact."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from marketwake import config, schemas
from marketwake.operators import conflict, events
from marketwake.operators.calendar import date_keys, broadcast_daily
from marketwake.operators.merge import keep_newest, upsert_with_audit
from marketwake.operators.quality import make_row_count_audit, enforce
from marketwake.periods import (
    DateRange,
    Mode,
    get_trailing_days,
    resolve_event_window,
    is_backfill,
)
from marketwake.sources.bronze import BronzeSource, event_files
from marketwake.sources.event_files import (
    get_latest_event_documents,
    explode_events,
    find_unreadable_documents,
)
from marketwake.sources.event_replies import parse_replies
from marketwake.sources.feeds import read_feed
from marketwake.storage.lake import Lake, to_quarantine_records
from marketwake.workspace import cached, run_concurrently, materialize

FILE_ORDER = ("file_id", "event_pos")


def scan_event_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: BronzeSource = "feed",
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Explode the latest daily bronze documents into events with their positions, and quarantine unreadable files."""
    lake = Lake(spark, output_dir)
    documents = get_latest_event_documents(
        event_files(lake, input_dir, source), _build_optional_date_range(start, end)
    )
    parsed_documents = materialize(documents)
    lake.report(
        "event_files", set_aside=_quarantine_unreadable_files(lake, parsed_documents)
    )
    return explode_events(parsed_documents)


def parse_event_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the event array from each reply, handling code fences and malformed quotes, and classify the failures."""
    return parse_replies(read_feed(spark, input_dir, "event_replies")).selectExpr(
        "reply_id",
        "status",
        "size(events) AS raw_count",
        "events.event_summary AS summaries",
    )


def validate_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the category and severity of each parsed event, and compute `url_hash` for the valid ones."""
    validated = events.validate_replies(
        parse_replies(read_feed(spark, input_dir, "event_replies"))
    )
    return (
        validated.select("reply_id", inline_outer("events"))
        .filter(col("event_pos").isNotNull())
        .select(
            *("reply_id", "event_pos", "event_date", "event_category", "event_summary"),
            *("reject_reason", "severity", "url_hash", "ingest_period"),
        )
    )


def ingest_event_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "backfill",
    start: date | None = None,
    end: date | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Ingest model replies as validated bronze documents, one per desk and requested day.

    A routine run covers the last seven days; a backfill covers `start` to `end`, each unbounded if omitted.
    """
    lake = Lake(spark, output_dir)
    days = (
        _build_optional_date_range(start, end)
        if is_backfill(mode)
        else get_trailing_days(today, config.EVENT_INGEST_LOOKBACK_DAYS)
    )
    ingest_replies(lake, read_feed(spark, input_dir, "event_replies"), days)
    return lake.bronze_events.read().selectExpr(
        "desk",
        "event_date AS file_date",
        "event_count",
        "events.url_hash AS url_hashes",
        "events.severity AS severities",
    )


def transform_silver_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: BronzeSource = "feed",
    mode: Mode = "backfill",
    start: date | None = None,
    end: date | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Normalise daily bronze files into silver, fully overwriting each month that overlaps the run window."""
    lake = Lake(spark, output_dir)
    months = resolve_event_window(mode, today, start, end).whole_months()
    with cached(
        get_latest_event_documents(event_files(lake, input_dir, source), months)
    ) as documents:
        overwrite_silver_months(lake, documents, months)
    return lake.silver_events.read()


def build_conflict_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "backfill",
    start: date = config.EVENT_FEED_START,
    end: date | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Aggregate significant events into gold, one row per day in the run window. `end` defaults to yesterday."""
    lake = Lake(spark, output_dir)
    days = resolve_event_window(mode, today, start, end or today - timedelta(1))
    lake.gold_conflict.replace_days(
        conflict.conflict_daily(read_feed(spark, input_dir, "news_events"), days), days
    )
    return lake.gold_conflict.read()


def load_conflict_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "routine",
    start: date | None = None,
    end: date | None = None,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Upsert the gold conflict rows in the run window into the warehouse, adding the date key and load timestamp."""
    lake = Lake(spark, output_dir)
    if not lake.gold_conflict.exists():
        build_conflict_daily(spark, input_dir, lake.root, today=today)
    load_conflict_days(
        lake,
        resolve_event_window(mode, today, start, end),
        config.run_time(today, config.EVENT_LOAD_HOUR),
    )
    return lake.conflict_fact.read()


def refresh_events_weekly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: BronzeSource = "feed",
    run_time: datetime = config.run_time(
        config.DEFAULT_TODAY, config.EVENT_REFRESH_HOUR
    ),
    lookback_days: int = config.EVENT_REFRESH_LOOKBACK_DAYS,
    initial_weeks: int = 3,
) -> DataFrame:
    """Recompute the lookback window from the daily files, catching up on any missed weekly runs.

    The first refresh starts with a backfill as of `initial_weeks` before `run_time`. Each run reads only the files
    written before its scheduled time, so catch-up runs produce the same tables as on-time runs.
    """
    lake = Lake(spark, output_dir)
    files = event_files(lake, input_dir, source)
    last_report = lake.last_report("event_refresh")
    if last_report:
        last_run_time = datetime.fromisoformat(last_report["run_time"])
    else:
        last_run_time = run_time - timedelta(weeks=initial_weeks)
        refresh_events(
            lake,
            files,
            DateRange(config.BACKFILL_START, last_run_time.date() - timedelta(1)),
            last_run_time,
        )
    missed_weeks = max((run_time - last_run_time) // timedelta(weeks=1) - 1, 0)
    for weeks_ago in range(missed_weeks, -1, -1):
        scheduled_time = run_time - timedelta(weeks=weeks_ago)
        refresh_events(
            lake,
            files,
            get_trailing_days(scheduled_time.date(), lookback_days),
            scheduled_time,
        )
    return (
        lake.conflict_fact.read()
        .drop("date_sk")
        .withColumnRenamed("ingest_timestamp", "refreshed_at")
    )


def ingest_replies(
    lake: Lake, replies: DataFrame, days: DateRange | None = None
) -> None:
    """Merge the replies into bronze as daily documents. Failed replies are quarantined and never overwrite data."""
    if days is not None:
        replies = replies.filter(
            (col("period_start") <= days.last) & (col("period_end") >= days.first)
        )
    with cached(events.validate_replies(parse_replies(replies))) as validated:
        failed_replies = to_quarantine_records(
            validated.filter("status != 'ok'").drop("events"),
            col("status"),
            "period_start",
        )
        rejected_events = to_quarantine_records(
            events.get_rejected_events(validated), col("reject_reason"), "period_start"
        )
        envelopes = events.build_daily_envelopes(validated)
        envelopes_in_range = (
            envelopes if days is None else envelopes.filter(days.covers("event_date"))
        )
        keep_latest_reply = partial(
            keep_newest, keys=events.ENVELOPE_KEY, version=events.ENVELOPE_VERSION
        )
        quarantine_counts, _ = run_concurrently(
            lake.spark,
            lambda: lake.set_aside("bronze_events", failed_replies, rejected_events),
            lambda: lake.bronze_events.merge(envelopes_in_range, keep_latest_reply),
        )
    lake.report("bronze_events", set_aside=quarantine_counts)


def overwrite_silver_months(
    lake: Lake, documents: DataFrame, months: DateRange
) -> None:
    """Overwrite `months` in silver with the documents' events, and report reconciliation and quarantine counts."""
    bronze_events = explode_events(documents, mark_unreadable=True)
    monthly_counts, quarantine_counts, _ = run_concurrently(
        lake.spark,
        lambda: events.monthly_layer_counts(bronze_events, months)
        .drop("gold_count", "gold_only_count")
        .collect(),
        lambda: _quarantine_unreadable_files(lake, documents),
        lambda: lake.silver_events.replace_days(
            events.silver_events(bronze_events), months
        ),
    )
    lake.report(
        "silver_events",
        months=[row.asDict() for row in sorted(monthly_counts)],
        set_aside=quarantine_counts,
    )


def load_conflict_days(lake: Lake, days: DateRange, load_time: datetime) -> None:
    """Upsert the gold rows for `days` into the conflict fact in one commit, skipping days with no date key."""
    date_lookup = get_date_keys(lake).select(
        col("full_date").alias("event_date"), "date_sk"
    )
    gold_rows = lake.gold_conflict.read(days)
    keyed_rows = gold_rows.join(
        broadcast_daily(date_lookup), "event_date", "left"
    ).fillna(conflict.DEFAULT_TEXTS)
    _, (source_count, matched_count), existing_count = run_concurrently(
        lake.spark,
        lambda: enforce(gold_rows, schemas.CONFLICT_DAILY_CONSTRAINTS),
        lambda: keyed_rows.selectExpr("count(*)", "count(date_sk)").first(),
        lambda: lake.conflict_fact.read().count(),
    )
    merge_fn = partial(upsert_with_audit, keys=["event_date"], load_time=load_time)
    lake.conflict_fact.merge(
        keyed_rows.dropna(subset="date_sk"),
        merge_fn,
        make_row_count_audit(matched_count, existing_count),
        cache=False,
    )
    lake.report(
        "conflict_fact",
        days_loaded=matched_count,
        days_skipped=source_count - matched_count,
        days_absent=len(days) - source_count,
    )


def refresh_events(
    lake: Lake, files: DataFrame, days: DateRange, run_time: datetime
) -> None:
    """Refresh `days` in gold and the conflict fact, and the months that contain them in silver.

    Gold is built from bronze rather than silver, so an event with an invalid date is still counted under its file date.
    """

    def refresh_gold_and_fact(documents: DataFrame) -> None:
        lake.gold_conflict.replace_days(
            conflict.conflict_daily(explode_events(documents), days, FILE_ORDER), days
        )
        load_conflict_days(lake, days, run_time)

    months = days.whole_months()
    with cached(
        get_latest_event_documents(files.filter(col("written_at") < run_time), months)
    ) as documents:
        run_concurrently(
            lake.spark,
            lambda: overwrite_silver_months(lake, documents, months),
            lambda: refresh_gold_and_fact(documents),
        )
    lake.report(
        "event_refresh", run_time=run_time, first_date=days.first, last_date=days.last
    )


def get_date_keys(lake: Lake) -> DataFrame:
    """Return a `full_date` to `date_sk` lookup: the lake's date dimension if it exists, else the generated calendar."""
    return lake.dim_date.read() if lake.dim_date.exists() else date_keys(lake.spark)


def _quarantine_unreadable_files(lake: Lake, documents: DataFrame) -> dict[str, int]:
    return lake.set_aside(
        "event_files",
        to_quarantine_records(
            find_unreadable_documents(documents), "unreadable_file", "file_date"
        ),
    )


def _build_optional_date_range(
    start: date | None, end: date | None
) -> DateRange | None:
    return DateRange(start or date.min, end or date.max) if start or end else None
