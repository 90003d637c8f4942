from marketwake.plans.event_fact import load_event_fact
from tests.builders import make_event, make_event_file, news, make_reply, collect_tuples
from tests.comparison import diff_tables


def test_deduplication_keeps_most_severe_report_and_surrogate_keys_are_stable_on_reload(
    spark, feeds, lake
):
    feeds.deliver(
        "news_events",
        [news(1, "2025-01-06", 3, location="News"), news(2, "2025-01-06", 5, "")],
    )
    file_events = [
        make_event("20250106", 4, location="File"),
        make_event("2024-12-31"),
        make_event("2025-1-6"),
        make_event("20250107", None),
    ]
    feeds.deliver(
        "event_files", [make_event_file(1, "2025-01-06", "2025-01-07", file_events)]
    )
    feeds.deliver(
        "event_replies",
        [make_reply(1, [make_event("2025-01-06", 4, location="Reply")])],
    )
    fact_df = load_event_fact(spark, feeds.dir, lake.root)
    actual = collect_tuples(
        fact_df,
        "date_sk",
        "severity",
        "location",
        "category_sk",
        "report_count",
        "desk_count",
    )
    assert actual == [(20250106, 4, "File", 2, 3, 3), (20250107, 0, "", 2, 1, 1)]
    quarantine_reasons = collect_tuples(lake.quarantine("event_fact").read(), "reason")
    assert quarantine_reasons == [
        ("invalid_date",),
        ("no_summary",),
        ("outside_calendar",),
    ]
    assert lake.last_report("event_fact")["event_files"] == {
        "read": 4,
        "used": 2,
        "set_aside": 2,
    }

    existing_keys = collect_tuples(fact_df, "event_sk", "date_sk")
    feeds.deliver("news_events", [news(3, "2025-01-02")])
    assert collect_tuples(
        load_event_fact(spark, feeds.dir, lake.root), "event_sk", "date_sk"
    ) == [*existing_keys, (3, 20250102)]


def test_sample_fact_matches_reference_sql(spark, sample):
    fact_df = load_event_fact(spark, sample.dir).drop("event_sk")
    assert not diff_tables(
        fact_df.toArrow(), sample.twin("distinct_reported_events").to_arrow_table()
    )
