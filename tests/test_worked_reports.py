"""Test reports and price histories on small synthetic inputs with hand-computed expected results."""

from marketwake.analysis import coverage, price_history
from marketwake.plans import dimensions, reports
from tests.builders import (
    utc_timestamp,
    day,
    make_event,
    make_price_fetch,
    make_instrument,
    news,
    make_reply,
    collect_tuples,
)


def january_dates(*days):
    return [day(f"2025-01-{day_of_month:02d}") for day_of_month in days]


def make_closes(*days, price=10.0):
    return dict.fromkeys(map(str, january_dates(*days)), price)


def make_request(request_id, stage, **options):
    return {
        "request_id": request_id,
        "stage": stage,
        "run_date": day("2025-01-16"),
        **options,
    }


def test_restates_only_bars_fetched_before_stock_split(spark, feeds):
    bars = make_price_fetch(1, "AAA", "2025-01-07", make_closes(6, price=60.0))
    bars += make_price_fetch(
        2, "AAA", "2025-01-09", make_closes(7, 8, price=30.0)
    ) + make_price_fetch(3, "AAA", "2025-01-14", make_closes(13))
    bars[2]["stock_splits"], bars[3]["stock_splits"] = 2.0, 3.0
    feeds.deliver("price_bars", bars)
    actual = collect_tuples(price_history.restate_for_splits(spark, feeds.dir))
    assert [row[2:] for row in actual] == [
        (6, 10, 6000),
        (3, 10, 3000),
        (3, 10, 3000),
        (1, 10, 1000),
    ]


def test_price_revisions_compare_against_previous_snapshot(spark, feeds):
    bars = [
        make_price_fetch(fetch_id, "AAA", str(run_date), make_closes(6))[0]
        for fetch_id, run_date in enumerate(january_dates(7, 8, 9, 10))
    ]
    bars[2]["adj_close"], bars[3]["volume"] = 9.0, None
    feeds.deliver("price_bars", bars)
    revisions_df = price_history.price_revisions(spark, feeds.dir)
    actual = collect_tuples(
        revisions_df,
        "day(ingest_date)",
        "day(previous_ingest_date)",
        "kind",
        "old_adj_close",
        "new_volume",
    )
    assert actual == [(9, 8, "adjustment", 10, 1000), (10, 9, "restatement", 9, None)]


def test_weekends_and_holidays_do_not_split_or_extend_gaps(spark, feeds):
    feeds.deliver(
        "price_bars",
        make_price_fetch(
            1,
            "AAA",
            "2025-01-24",
            make_closes(16, 18, 22) | make_closes(23, price=None),
        ),
    )
    assert collect_tuples(price_history.missing_bar_gaps(spark, feeds.dir)) == [
        ("AAA", *january_dates(17, 21), 2)
    ]


def test_non_trading_day_carries_forward_previous_trading_session(spark, feeds):
    feeds.deliver("market_closures", [(day("2025-01-06"), "storm")])
    calendar_df = dimensions.adjacent_trading_days(spark, feeds.dir).filter(
        "full_date IN ('2025-01-01', '2025-01-04')"
    )
    assert collect_tuples(calendar_df) == [
        (*january_dates(1), None, *january_dates(2), 0),
        (*january_dates(4, 3, 7), 2),
    ]


def test_price_ingest_report_covers_requested_tickers_or_defaults_to_all(spark, feeds):
    feeds.deliver(
        "dim_ticker",
        [
            make_instrument(key, ticker)
            for key, ticker in enumerate(["AAA", "AAA", "BBB"])
        ],
    )
    bars = (
        make_price_fetch(1, "AAA", "2025-01-16", make_closes(13, 14, 15))
        + make_price_fetch(2, "AAA", "2025-01-16", make_closes(14, 15)) * 2
    )
    bars += make_price_fetch(3, "X", "2025-01-16", make_closes(9)) + make_price_fetch(
        4, "BBB", "2025-01-15", make_closes(9)
    )
    feeds.deliver("price_bars", bars)
    ticker_lists = [None, ["X", "X", None], [None]]
    feeds.deliver(
        "run_requests",
        [
            make_request(request_id, "price_ingest", tickers=tickers)
            for request_id, tickers in enumerate(ticker_lists)
        ],
    )
    feeds.deliver(
        "run_requests",
        [make_request(3, "price_ingest", tickers=[], run_date=day("2025-01-01"))],
    )
    assert collect_tuples(reports.price_ingest_report(spark, feeds.dir)) == [
        (0, "AAA", "ok", 2, 1, 1),
        (0, "BBB", "empty_response", 0, 1, 1),
        (1, "X", "ok", 1, 1, 0),
        (3, "AAA", "empty_response", 0, 0, 2),
        (3, "BBB", "empty_response", 0, 0, 2),
    ]


def test_price_load_report_and_inventory_count_gold_dates(spark, feeds):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA"), make_instrument(2, "BBB")])
    feeds.deliver(
        "price_bars", make_price_fetch(1, "AAA", "2025-01-16", make_closes(11, 15))
    )
    feeds.deliver(
        "price_bars", make_price_fetch(2, "BBB", "2025-01-17", make_closes(15))
    )
    request_options = [
        {"backfill": True},
        {"trade_dates": january_dates(13, 11, 11, 12)},
        {},
        {"trade_dates": []},
    ]
    feeds.deliver(
        "run_requests",
        [
            make_request(request_id, "price_load", **options)
            for request_id, options in enumerate(request_options)
        ],
    )
    assert collect_tuples(reports.price_load_report(spark, feeds.dir)) == [
        (0, "backfill", 2, 2, 0, 3, []),
        (1, "explicit-list", 3, 1, 2, 1, january_dates(12, 13)),
        (2, "daily-yesterday", 1, 1, 0, 2, []),
        (3, "explicit-list", 0, 0, 0, 0, []),
    ]
    inventory = collect_tuples(
        reports.gold_date_inventory(spark, feeds.dir),
        "row_count",
        "day(last_ingest_date)",
        "day_kind",
    )
    assert inventory == [(1, 16, "closed_day"), (2, 17, "trading_day")]


def test_event_ingest_report_uses_latest_reply_and_flags_rerun_only_if_none_succeeded(
    spark, feeds
):
    ok_reply = make_reply(2, [make_event("2025-01-06"), make_event("2025-01-06", 9)])
    feeds.deliver(
        "event_replies",
        [
            make_reply(1, "", http_status=429),
            ok_reply,
            ok_reply,
            make_reply(3, "Sorry", start="2025-01-08"),
        ],
    )
    actual = collect_tuples(reports.event_ingest_report(spark, feeds.dir))
    assert [row[3:] for row in actual] == [
        (2, 1, "ok", 1, 1, 3, False),
        (1, 0, "empty_response", 0, 0, 0, True),
    ]


def test_event_is_late_if_landed_at_or_after_last_refresh_covering_its_date(
    spark, feeds
):
    landed_at_by_id = {2: "2025-01-20 07:59", 4: "2025-01-20 08:00", 1: "2025-03-01"}
    feeds.deliver(
        "news_events",
        [
            {**news(n, "2025-01-08", n), "landed_at": utc_timestamp(landed_at)}
            for n, landed_at in landed_at_by_id.items()
        ],
    )
    assert collect_tuples(reports.late_event_report(spark, feeds.dir)) == [
        (*january_dates(8), utc_timestamp("2025-01-20 08:00"), 3, 2, 1, 2, 4)
    ]


def test_resolves_run_window_per_stage(spark, feeds):
    stages = ["price_ingest", "event_ingest", "event_load", "price_load", "PRICE_LOAD"]
    feeds.deliver(
        "run_requests",
        [make_request(request_id, stage) for request_id, stage in enumerate(stages)],
    )
    feeds.deliver(
        "run_requests",
        [
            make_request(
                5, "event_transform", backfill=True, start_date=day("2025-01-20")
            )
        ],
    )
    windows = collect_tuples(reports.resolve_run_windows(spark, feeds.dir))
    assert [row[2:] for row in windows] == [
        ("routine", *january_dates(9), None),
        ("routine", *january_dates(9, 15)),
        ("routine", *january_dates(2, 15)),
        ("daily-yesterday", *january_dates(15, 15)),
        ("unknown", None, None),
        ("backfill", *january_dates(20, 16)),
    ]


def test_daily_flags_count_all_events_and_weekly_ranking_deduplicates_eligible_events(
    spark, feeds
):
    approximate_date = {"date_confidence": "approximate"}
    events = [
        news(1, "2025-01-12", 2),
        news(2, "2025-01-12", 3),
        news(3, "2025-01-12", 3, "Straitjacket", **approximate_date),
    ]
    feeds.deliver(
        "news_events",
        [
            *events,
            news(4, "2025-01-12", 5, "Raid", description="Red Sea", **approximate_date),
        ],
    )
    assert collect_tuples(reports.daily_event_flags(spark, feeds.dir)) == [
        ("watch", *january_dates(12), 4, 2, 2, 1, True)
    ]
    weekly_df = coverage.top_events_per_week(spark, feeds.dir)
    assert collect_tuples(weekly_df, "day(week_start)", "place", "event_id") == [
        (6, 1, 4),
        (6, 2, 2),
    ]


def test_current_tickers_returns_one_row_per_open_version(spark, feeds):
    expired = {"valid_to": utc_timestamp("2025-02-01")}
    feeds.deliver(
        "dim_ticker",
        [
            make_instrument(1, "AAA", **expired),
            make_instrument(2, "AAA"),
            make_instrument(3, "AAA"),
        ],
    )
    feeds.deliver("dim_ticker", [make_instrument(4, "BBB", **expired)])
    current_df = dimensions.current_tickers(spark, feeds.dir)
    assert collect_tuples(current_df, "ticker_sk", "version_count", "open_count") == [
        (2, 3, 2),
        (3, 3, 2),
    ]
