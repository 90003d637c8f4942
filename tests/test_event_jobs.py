from decimal import Decimal

from marketwake.operators.conflict import aggregate_daily_events
from marketwake.plans import events
from tests.builders import (
    utc_timestamp,
    day,
    make_event,
    make_event_file,
    make_df,
    news,
    make_reply,
    collect_tuples,
)


def test_avg_severity_rounds_half_to_even_and_includes_duplicates(spark):
    rows = [news(n, "2025-01-15", 2) for n in range(7)] + [
        news(7, "2025-01-15", 3, None, "piracy")
    ]
    [row] = aggregate_daily_events(make_df(spark, "news_events", rows)).collect()
    assert (row.event_count, row.avg_severity, row.sanctions_count) == (
        8,
        Decimal("2.12"),
        7,
    )
    assert (row.top_event_summary, row.top_event_category, row.category_sk) == (
        "",
        "piracy",
        None,
    )


def test_writes_envelope_per_requested_day_and_failed_response_does_not_overwrite_it(
    spark, feeds, lake
):
    reply_events = [
        make_event("2025-01-07", 4, notes={"checked": True}),
        make_event(None, 2),
    ]
    reply_events += [
        make_event("2025-01-09"),
        make_event("20250107"),
        make_event("2025-01-07", 9),
    ]
    feeds.deliver(
        "event_replies",
        [make_reply(1, reply_events), make_reply(2, "Sorry.", fetched_at="2025-01-14")],
    )
    envelopes_df = events.ingest_event_days(spark, feeds.dir, lake.root)
    assert collect_tuples(envelopes_df, "day(file_date)", "severities") == [
        (6, [2]),
        (7, [4]),
        (8, []),
    ]
    [stored_event] = (
        lake.bronze_events.read().filter("day(event_date) = 7").first().events
    )
    assert stored_event.other_fields == {"notes": '{"checked":true}'}
    assert lake.last_report("bronze_events")["set_aside"] == {
        "outside_period": 2,
        "severity": 1,
        "empty_response": 1,
    }

    feeds.deliver("event_replies", [make_reply(3, [], fetched_at="2025-01-14")])
    envelopes_df = events.ingest_event_days(
        spark, feeds.dir, lake.root, mode="routine", today=day("2025-01-14")
    )
    assert collect_tuples(envelopes_df, "day(file_date)", "severities") == [
        (6, [2]),
        (7, []),
        (8, []),
    ]
    scanned_df = events.scan_event_files(spark, feeds.dir, lake.root, source="lake")
    assert collect_tuples(scanned_df, "day(file_date)", "event_date", "severity") == [
        (6, None, 2)
    ]


def test_overwrites_affected_month_partition_even_when_new_data_is_empty(
    spark, feeds, lake
):
    january_events = [
        make_event("20241231", None, None, actors=["a", None, "b"]),
        make_event("2025-02-30"),
    ]
    feeds.deliver(
        "event_files", [make_event_file(1, "2025-01-06", "2025-01-07", january_events)]
    )
    feeds.deliver(
        "event_files",
        [make_event_file(2, "2025-02-01", "2025-02-02", [make_event("2025-02-01")])],
    )
    assert (
        events.transform_silver_events(
            spark, feeds.dir, lake.root, today=day("2025-02-03")
        ).count()
        == 2
    )
    counts = lake.last_report("silver_events")["months"][0]
    assert counts == {
        "month": "2025-01",
        "bronze_count": 2,
        "silver_count": 1,
        "dropped": 1,
        "unreadable_files": 0,
    }

    feeds.deliver("event_files", [make_event_file(3, "2025-02-01", "2025-02-20", [])])
    silver_df = events.transform_silver_events(
        spark, feeds.dir, lake.root, mode="routine", today=day("2025-02-24")
    )
    actual = collect_tuples(
        silver_df, "month", "event_date", "severity", "event_summary", "actors"
    )
    assert actual == [("01", day("2024-12-31"), 0, "", "a, b")]


def test_load_skips_days_outside_calendar_and_updates_timestamp_only_for_loaded_days(
    spark, feeds, lake
):
    events.load_conflict_daily(spark, feeds.dir, lake.root, today=day("2025-01-04"))
    report = lake.last_report("conflict_fact")
    assert (report["days_loaded"], report["days_skipped"]) == (3, 11)

    backfill_options = {
        "mode": "backfill",
        "start": day("2025-01-03"),
        "today": day("2025-01-06"),
    }
    fact_df = events.load_conflict_daily(
        spark, feeds.dir, lake.root, **backfill_options
    )
    first_load_ts = utc_timestamp("2025-01-04 10:00")
    second_load_ts = utc_timestamp("2025-01-06 10:00")
    assert collect_tuples(fact_df, "date_sk", "ingest_timestamp") == [
        (20250101, first_load_ts),
        (20250102, first_load_ts),
        (20250103, second_load_ts),
    ]
    assert lake.last_report("conflict_fact")["days_absent"] == 3


def test_event_older_than_lookback_reaches_silver_but_not_gold(spark, feeds, lake):
    late_dates = ["2025-01-12", "2025-01-13"]
    feeds.deliver(
        "event_files",
        [
            make_event_file(n, date_str, "2025-01-26", [make_event(date_str)])
            for n, date_str in enumerate(late_dates)
        ],
    )
    options = {"run_time": utc_timestamp("2025-01-27 08:00"), "initial_weeks": 1}
    fact_df = events.refresh_events_weekly(spark, feeds.dir, lake.root, **options)
    assert collect_tuples(
        fact_df.filter("has_conflict"), "event_date", "refreshed_at"
    ) == [(day(late_dates[1]), options["run_time"])]
    assert lake.silver_events.read().count() == 2
    assert collect_tuples(
        events.refresh_events_weekly(spark, feeds.dir, lake.root, **options)
    ) == collect_tuples(fact_df)
