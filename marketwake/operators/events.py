"""Validate classified events, group them by day and normalise them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    unix_micros,
    when,
    year,
)

from marketwake.functions.dates import (
    date_key,
    date_sequence,
    parse_iso_date,
    parse_iso_or_compact_date,
    month_label,
    two_digit_month,
)
from marketwake.functions.documents import json_integer, json_strings
from marketwake.functions.events import (
    category_key,
    fingerprint,
    is_known_category,
    is_known_severity,
    is_significant,
)
from marketwake.operators.calendar import month_spine, broadcast_daily
from marketwake.operators.ranking import last_per_key
from marketwake.periods import CALENDAR, DateRange

ENVELOPE_KEY = ["desk", "event_date"]
ENVELOPE_VERSION = ["fetched_micros", "reply_id"]
LEADING_TEXTS = ["event_category", "date_confidence", "location"]
TEXT_FIELDS = [
    "event_category",
    "event_summary",
    "date_confidence",
    "location",
    "description",
    "source_hint",
    "url_hash",
    "ingest_period",
]


def validate_replies(replies: DataFrame) -> DataFrame:
    """Cast and validate each element of the `events` array in the parsed replies.

    Adds `event_pos`, `reject_reason` ('category', 'severity' or null) and `file_date` to each event. `file_date` is
    null unless the event's date falls within the reply's period. Valid events also get `url_hash` and `ingest_period`.
    """
    start = col("period_start")
    end = col("period_end")

    def validate_event(event: Column, position: Column) -> Column:
        severity = json_integer(event["severity"], "tinyint")
        has_known_category = is_known_category(event["event_category"])
        is_valid = has_known_category & is_known_severity(severity)
        event_date = when(event["event_date"].isNull(), start).otherwise(
            parse_iso_date(event["event_date"])
        )
        fields = {
            "event_pos": position,
            **{
                name: event[name]
                for name in ("event_date", "event_category", "event_summary")
            },
            "severity": when(is_valid, severity),
            "date_confidence": event["date_confidence"],
            "actors": json_strings(event["actors"]),
            **{
                name: event[name] for name in ("location", "description", "source_hint")
            },
            "url_hash": when(
                is_valid, fingerprint(event["event_date"], event["event_summary"])
            ),
            "ingest_period": when(is_valid, concat_ws("/", start, end)),
            "reject_reason": when(is_valid, None)
            .when(has_known_category, "severity")
            .otherwise("category"),
            "file_date": when(event_date.between(start, end), event_date),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return replies.withColumn("events", transform("events", validate_event))


def build_daily_envelopes(validated_replies: DataFrame) -> DataFrame:
    """Build one bronze document per desk and requested day from the latest 'ok' reply, even if it has no events."""
    days = date_sequence(col("period_start"), col("period_end"))
    # Sort once to make each day's events contiguous, so the cost per event does not grow with the period length.
    sorted_index = """sort_array(transform(
        filter(events, it -> it.reject_reason IS NULL AND it.file_date IS NOT NULL),
        it -> struct(it.file_date AS day, it.event_pos AS position)))"""
    day_offsets = "array_compact(transform(places, (it, n) -> if(it.day <=> get(places, n - 1).day, NULL, n)))"

    def to_bronze_event(entry: Column) -> Column:
        event, other_fields = (
            get(column, entry["position"]) for column in ("events", "other_fields")
        )
        return event.withField("other_fields", other_fields).dropFields(
            "reject_reason", "file_date"
        )

    def build_envelope(day: Column, start: Column, end: Column) -> Column:
        day_events = transform(
            F.slice("places", start + 1, end - start), to_bronze_event
        )
        return struct(day.alias("event_date"), day_events.alias("events"))

    def build_envelope_at(start: Column, i: Column) -> Column:
        return build_envelope(
            get("places", start)["day"],
            start,
            coalesce(get("starts", i + 1), size("places")),
        )

    empty_envelopes = transform(
        array_except(days, "places.day"),
        lambda day: build_envelope(day, lit(0), lit(0)),
    )
    envelopes = when(
        col("status") == "ok",
        concat(transform("starts", build_envelope_at), empty_envelopes),
    )
    candidates = (
        validated_replies.withColumn("places", expr(sorted_index))
        .withColumn("starts", expr(day_offsets))
        .select(
            "desk",
            "reply_id",
            unix_micros("fetched_at").alias("fetched_micros"),
            inline_outer(envelopes),
        )
        .dropna(subset="event_date")
    )
    return last_per_key(candidates, ENVELOPE_KEY, ENVELOPE_VERSION).withColumn(
        "event_count", size("events")
    )


def get_rejected_events(validated_replies: DataFrame) -> DataFrame:
    """Return the rejected events with their `reject_reason`: 'category', 'severity' or 'outside_period'."""
    events = validated_replies.select(
        "reply_id", "desk", "period_start", inline("events")
    )
    return (
        events.filter("reject_reason IS NOT NULL OR file_date IS NULL")
        .fillna({"reject_reason": "outside_period"})
        .drop("file_date")
    )


def silver_events(events: DataFrame) -> DataFrame:
    """Flatten bronze events and fill nulls with defaults. Only events without a parseable `event_date` are dropped."""
    normalised = events.withColumns(
        {
            "year": year("file_date"),
            "month": two_digit_month("file_date"),
            "event_date": parse_iso_or_compact_date(col("event_date")),
            "actors": array_join("actors", ", "),
        }
    )
    return normalised.dropna(subset="event_date").fillna(
        {"severity": 0, **dict.fromkeys(["actors", *TEXT_FIELDS], "")}
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add each report's parsed date (`day`) and validation error (`problem`, null if the report is valid)."""
    validation_error = (
        when(coalesce("event_summary", lit("")) == "", "no_summary")
        .when(col("day").isNull(), "invalid_date")
        .when(~CALENDAR.covers("day"), "outside_calendar")
    )
    return reports.withColumn(
        "day", parse_iso_or_compact_date(col("event_date"))
    ).withColumn("problem", validation_error)


def distinct_events(reports: DataFrame) -> DataFrame:
    """Deduplicate validated reports by day and summary, keeping the attributes of the most severe report.

    Ties are broken by the lowest `feed_rank`, `source_id` and `event_pos`. Reports are pre-aggregated by desk, so
    heavily reported events are reduced map-side.
    """
    report = struct(
        -col("severity").cast("int"),
        "feed_rank",
        "source_id",
        "event_pos",
        "severity",
        *LEADING_TEXTS
    )
    return (
        reports.fillna({"severity": 0, **dict.fromkeys(LEADING_TEXTS, "")})
        .groupBy(col("day").alias("event_date"), "event_summary", "desk")
        .agg(count("*").alias("reports"), F.min(report).alias("leading"))
        .groupBy("event_date", "event_summary")
        .agg(
            F.sum("reports").alias("report_count"),
            count("*").alias("desk_count"),
            F.min("leading").alias("leading"),
        )
        .withColumns(
            {name: col("leading")[name] for name in ["severity", *LEADING_TEXTS]}
        )
        .withColumns(
            {
                "date_sk": date_key("event_date"),
                "category_sk": category_key(col("event_category")),
            }
        )
        .drop("leading")
    )


def monthly_layer_counts(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Count the bronze events that reach the silver and gold layers for each `month` in the range.

    A row with a null `event_pos` represents an unreadable file.
    """
    is_event = col("event_pos").isNotNull()
    in_gold = is_significant()
    in_silver = parse_iso_or_compact_date(col("event_date")).isNotNull()
    counts = events.groupBy(month_label("file_date").alias("month")).agg(
        count_if(is_event).alias("bronze_count"),
        count_if(in_silver).alias("silver_count"),
        count_if(is_event & ~in_silver).alias("dropped"),
        count_if(in_gold).alias("gold_count"),
        count_if(in_gold & ~in_silver).alias("gold_only_count"),
        count_if(~is_event).alias("unreadable_files"),
    )
    months = month_spine(events.sparkSession, date_range).select(
        month_label("month_start").alias("month")
    )
    return months.join(broadcast_daily(counts), "month", "left").fillna(0)
