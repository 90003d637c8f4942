"""Event fact table, deduplicated across the three event feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from marketwake import schemas
from marketwake.operators import events
from marketwake.operators.quality import make_row_count_audit, enforce, union_all
from marketwake.operators.ranking import add_row_numbers
from marketwake.plans.events import get_date_keys
from marketwake.sources.event_files import get_latest_event_documents, explode_events
from marketwake.sources.event_replies import parse_replies
from marketwake.sources.feeds import read_feed
from marketwake.storage.lake import Lake, to_quarantine_records
from marketwake.workspace import run_concurrently, materialize

EVENT_KEY = ["event_date", "event_summary"]
REPORT_COLUMNS = [
    "event_pos",
    "desk",
    "file_date",
    *EVENT_KEY,
    "severity",
    *events.LEADING_TEXTS,
]

# Feeds in order of precedence, each mapped to the ID column used to order its reports.
FEED_ID_COLUMNS = {
    "news_events": "event_id",
    "event_files": "file_id",
    "event_replies": "reply_id",
}


def load_event_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one row per event date and summary, deduplicating reports across desks and feeds.

    Reports that lack a summary or a date within the calendar are quarantined. Surrogate keys are stable across reloads.
    """
    lake = Lake(spark, output_dir)
    reports = materialize(events.validate_reports(_reports(spark, input_dir)))
    valid_reports = reports.filter("problem IS NULL")
    invalid_reports = reports.filter("problem IS NOT NULL").drop("day")
    fact = materialize(
        _with_event_keys(
            materialize(events.distinct_events(valid_reports)), lake.event_fact.read()
        )
    )
    feed_counts, audit, *_ = run_concurrently(
        spark,
        lambda: reports.groupBy("feed").agg(count("*"), count("problem")).collect(),
        lambda: make_row_count_audit(fact.count(), lake.event_fact.read().count()),
        lambda: enforce(
            fact,
            schemas.EVENT_FACT_CONSTRAINTS,
            parents={"date_sk": get_date_keys(lake)},
        ),
        lambda: lake.set_aside(
            "event_fact",
            to_quarantine_records(invalid_reports, col("problem"), "file_date"),
        ),
    )
    lake.event_fact.merge(fact, audit=audit, cache=False)
    metrics = dict.fromkeys(FEED_ID_COLUMNS, {"read": 0, "used": 0, "set_aside": 0})
    metrics |= {
        feed: {"read": total, "used": total - invalid, "set_aside": invalid}
        for feed, total, invalid in feed_counts
    }
    lake.report("event_fact", **metrics)
    return lake.event_fact.read()


def _reports(spark: SparkSession, input_dir: str) -> DataFrame:
    news, files, replies = (
        read_feed(spark, input_dir, feed) for feed in FEED_ID_COLUMNS
    )
    envelopes = events.build_daily_envelopes(
        events.validate_replies(parse_replies(replies))
    )
    sources = [
        news.withColumn("event_pos", lit(0)),
        explode_events(get_latest_event_documents(files)),
        envelopes.select(
            "reply_id", "desk", col("event_date").alias("file_date"), inline("events")
        ),
    ]
    return union_all(
        df.selectExpr(
            f"'{feed}' AS feed",
            f"{rank} AS feed_rank",
            f"{id_column} AS source_id",
            *REPORT_COLUMNS,
        )
        for rank, ((feed, id_column), df) in enumerate(
            zip(FEED_ID_COLUMNS.items(), sources)
        )
    )


def _with_event_keys(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    max_event_sk = existing.agg(F.max("event_sk")).first()[0] or 0
    matched_events = incoming.join(existing.select(*EVENT_KEY, "event_sk"), EVENT_KEY)
    new_events = incoming.join(existing, EVENT_KEY, "left_anti")
    return matched_events.unionByName(
        add_row_numbers(new_events, EVENT_KEY, "event_sk", max_event_sk + 1)
    )
