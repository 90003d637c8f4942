"""Test the streaming jobs across incremental deliveries, failures and restarts."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketwake.operators.quality import QualityError
from marketwake.sources.feeds import FEED_SCHEMAS
from marketwake.storage.change_log import ChangeLog
from marketwake.storage.table import Table
from marketwake.streaming import events, prices
from marketwake.streaming.runner import run_stream, read_feed_stream
from tests.builders import (
    make_arrow_table,
    utc_timestamp,
    day,
    make_event,
    make_price_fetch,
    make_instrument,
    news,
    make_oil_response,
    make_price_file,
    make_reply,
    collect_tuples,
)


def test_single_file_feed_is_processed_exactly_once_in_multiple_batches(sample, lake):
    batch_sizes = []
    for _ in range(2):
        stream_df = read_feed_stream(lake, sample.dir, "news_events")
        run_stream(
            lake,
            "sizes",
            stream_df,
            lambda batch_df: batch_sizes.append(batch_df.count()),
        )
    assert len(batch_sizes) == 3
    assert [(sum(batch_sizes),)] == sample.query(
        "SELECT count(*) FROM news_events"
    ).fetchall()


def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, feeds, lake, monkeypatch
):
    original_merge = Table.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError

    feeds.deliver("news_events", [news(5, "2025-03-10", 4, "first to arrive")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "merge", merge_then_fail)
        events.stream_conflict_daily(spark, feeds.dir, lake.root)
    feeds.deliver(
        "news_events", [news(2, "2025-03-10", 4, "late but earlier in the list")]
    )
    daily_df = events.stream_conflict_daily(spark, feeds.dir, lake.root)
    assert collect_tuples(daily_df, "event_count", "top_event_summary") == [
        (2, "late but earlier in the list")
    ]


def test_late_event_merges_two_episodes_across_month_boundary(spark, feeds, lake):
    feeds.deliver(
        "news_events",
        [
            news(1, "2025-01-28", location="Gulf"),
            news(2, "2025-02-03", 5, location=" GULF"),
        ],
    )
    assert events.stream_location_episodes(spark, feeds.dir, lake.root).count() == 2
    feeds.deliver("news_events", [news(3, "2025-01-31", location="gulf")])
    episodes_df = events.stream_location_episodes(spark, feeds.dir, lake.root)
    assert collect_tuples(episodes_df) == [
        ("gulf", day("2025-01-28"), day("2025-02-03"), 3, 5)
    ]


def test_older_reply_does_not_overwrite_newer_and_failures_are_quarantined_once(
    spark, feeds, lake
):
    failed_reply = make_reply(9, "", http_status=429)
    feeds.deliver(
        "event_replies",
        [make_reply(2, [], end="2025-01-06", fetched_at="2025-01-20"), failed_reply],
    )
    events.stream_event_ingest(spark, feeds.dir, lake.root)
    feeds.deliver(
        "event_replies",
        [
            make_reply(1, [make_event("2025-01-06"), make_event("2025-01-07")]),
            failed_reply,
        ],
    )
    assert collect_tuples(
        events.stream_event_ingest(spark, feeds.dir, lake.root), "reply_id", "event_pos"
    ) == [(1, 1)]
    assert collect_tuples(lake.quarantine("bronze_events").read(), "reason") == [
        ("http_error",)
    ]


def test_older_price_file_backfills_return_without_overwriting_newer_prices(
    spark, feeds, lake
):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    feeds.deliver(
        "price_files", [make_price_file(2, "AAA", "2025-01-17", {"2025-01-15": 50.0})]
    )
    prices.stream_price_refresh(spark, feeds.dir, lake.root)
    feeds.deliver(
        "price_files",
        [
            make_price_file(
                1, "AAA", "2025-01-16", {"2025-01-14": 102.0, "2025-01-15": 101.0}
            )
        ],
    )
    fact_df = prices.stream_price_refresh(spark, feeds.dir, lake.root)
    actual = collect_tuples(fact_df, "date_sk", "close", "log_return")
    assert actual == [(20250114, 102, None), (20250115, 50, Decimal("-0.0098523"))]


def test_oil_quotes_are_ordered_by_fetch_time_not_arrival_time(spark, feeds, lake):
    feeds.deliver(
        "oil_responses",
        [
            make_oil_response(
                1, "2025-01-09", [("EPCWTI", "2025-01-02", price) for price in (71, 72)]
            )
        ],
    )
    feeds.deliver(
        "oil_responses",
        [
            make_oil_response(
                2,
                "2025-01-03",
                [("EPCWTI", "2025-01-02", price) for price in (None, 70)],
            )
        ],
    )
    quotes_df = prices.stream_oil_quotes(spark, feeds.dir, lake.root)
    assert collect_tuples(quotes_df, "first_price", "latest_price", "revised") == [
        (None, 71, True)
    ]


def test_late_arriving_run_splits_existing_feed_gap(spark, feeds, lake):
    def deliver_and_get_health(*run_dates):
        feeds.deliver(
            "price_bars",
            [
                make_price_fetch(int(run_date[-2:]), "AAA", run_date, {run_date: 1.0})[
                    0
                ]
                for run_date in run_dates
            ],
        )
        health_df = prices.stream_feed_outages(
            spark, feeds.dir, lake.root, today=day("2025-01-24")
        )
        return collect_tuples(
            health_df, "run_days", "longest_pause", "outage_count", "is_stale"
        )

    assert deliver_and_get_health("2025-01-02", "2025-01-16") == [(2, 14, 1, True)]
    assert deliver_and_get_health("2025-01-09", "2025-01-16") == [(3, 7, 0, True)]


def test_alert_is_raised_regardless_of_feed_arrival_order(spark, feeds, lake):
    def deliver_and_get_alerts(record_id, trade_date, event_date):
        feeds.deliver(
            "price_bars",
            [
                {
                    **make_price_fetch(
                        record_id, "AAA", "2025-01-20", {trade_date: 100.0}
                    )[0],
                    "open": 90.0,
                }
            ],
        )
        feeds.deliver("news_events", [news(record_id, event_date)])
        return collect_tuples(
            prices.stream_event_price_alerts(spark, feeds.dir, lake.root),
            "day(trade_date)",
            "severe_events",
        )

    assert deliver_and_get_alerts(1, "2025-01-14", "2025-01-15") == []
    assert deliver_and_get_alerts(2, "2025-01-15", "2025-01-14") == [(14, 1), (15, 1)]


def test_rewritten_feed_file_streams_new_rows_and_fails_on_deleted_rows(
    spark, lake, tmp_path
):
    def write_and_count(*event_ids):
        arrow_table = make_arrow_table(
            FEED_SCHEMAS["news_events"],
            [news(event_id, "2025-03-10") for event_id in event_ids],
        )
        pq.write_table(arrow_table, tmp_path / "news_events.parquet")
        return collect_tuples(
            events.stream_trailing_event_counts(spark, str(tmp_path), lake.root),
            "max(event_count)",
        )[0][0]

    assert [
        write_and_count(*event_ids) for event_ids in ([1, 2], [3, 2, 1], [1, 2, 3])
    ] == [2, 3, 3]
    with pytest.raises(QualityError, match="lost or changed"):
        write_and_count(1)


def test_extending_long_episode_reads_only_affected_month_partition(
    spark, feeds, lake, monkeypatch
):
    event_dates = [
        f"2025-{month_day}"
        for month_day in (
            "01-30",
            "02-02",
            *(f"02-{n:02d}" for n in range(4, 29, 3)),
            "03-02",
        )
    ]
    feeds.deliver(
        "news_events",
        [
            news(event_id, event_date, location="Gulf")
            for event_id, event_date in enumerate(event_dates)
        ],
    )
    events.stream_location_episodes(spark, feeds.dir, lake.root)

    original_load = Table._load
    loaded_partitions = set()

    def spy_load(table, version, names):
        loaded_partitions.update(names if table.path.endswith("place_days") else ())
        return original_load(table, version, names)

    monkeypatch.setattr(Table, "_load", spy_load)
    feeds.deliver("news_events", [news(99, "2025-03-04", location="Gulf")])
    episodes_df = events.stream_location_episodes(spark, feeds.dir, lake.root)
    assert collect_tuples(episodes_df) == [
        ("gulf", day("2025-01-30"), day("2025-03-04"), len(event_dates) + 1, 3)
    ]
    assert loaded_partitions == {"year=2025/month=03"}


def test_small_change_log_appends_are_idempotent_and_do_not_rewrite_large_segment(
    spark, tmp_path
):
    change_log = ChangeLog(
        spark, str(tmp_path), "id bigint, version int", ["id"], "version"
    )
    assert change_log.read().isEmpty()
    change_log.append(spark.range(1000).selectExpr("id", "0 AS version"))
    [large_segment] = change_log.segments()
    for version in (1, 2, 2, 3, 4, 1):
        change_log.append(
            spark.range(version, 5).selectExpr("id", f"{version} AS version")
        )
    assert change_log.segments()[0] == large_segment and len(change_log.segments()) <= 3
    assert collect_tuples(change_log.read()) == [
        (n, n if n < 5 else 0) for n in range(1000)
    ]


def test_detects_duplicate_events_across_runs(spark, feeds, lake):
    feeds.deliver(
        "news_events",
        [news(5, "2025-01-10", None), news(6, "2025-01-10", 2, "port strike")],
    )
    events.stream_repeated_events(spark, feeds.dir, lake.root)
    late_event = {**news(1, "2025-01-10", 2), "landed_at": utc_timestamp("2025-06-01")}
    feeds.deliver("news_events", [news(3, "2025-01-10", 4), late_event])
    repeated_df = events.stream_repeated_events(spark, feeds.dir, lake.root)
    actual = collect_tuples(
        repeated_df, "report_count", "first_event_id", "last_landed_at", "max_severity"
    )
    assert actual == [
        (1, 6, utc_timestamp("2025-01-10"), 2),
        (3, 3, utc_timestamp("2025-06-01"), 4),
    ]


def test_event_is_counted_in_both_overlapping_14_day_windows(spark, feeds, lake):
    feeds.deliver("news_events", [news(1, "2025-01-12", 1), news(2, "2025-01-13", 4)])
    counts_df = events.stream_trailing_event_counts(spark, feeds.dir, lake.root)
    actual = collect_tuples(
        counts_df,
        "day(window_end)",
        "day(window_start)",
        "event_count",
        "significant_count",
        "max_severity",
    )
    assert actual == [(12, 30, 1, 0, 0), (19, 6, 2, 1, 4), (26, 13, 1, 1, 4)]
