"""End-to-end tests from the feeds through an interrupted rebuild to the marts.

The input is one week of synthetic data, and the expected values are computed by hand.
"""

from decimal import Decimal

import pytest

from marketwake.analysis.price_history import monthly_bars
from marketwake.operators.quality import QualityError
from marketwake.plans import dimensions, marts, prices, rebuild
from marketwake.storage.lake import Lake
from marketwake.storage.table import Table
from tests.builders import (
    FeedDirectory,
    utc_timestamp,
    day,
    make_price_fetch,
    make_instrument,
    news,
    make_oil_response,
    collect_tuples,
)

TODAY = day("2025-01-20")
WEEK = [f"2025-01-{n}" for n in range(13, 18)]


def parse_decimals(text):
    return tuple(None if token == "-" else Decimal(token) for token in text.split())


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    feeds = FeedDirectory(tmp_path_factory.mktemp("week"))
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA"), make_instrument(2, "BBB")])
    feeds.deliver(
        "price_bars",
        make_price_fetch(
            1, "AAA", "2025-01-18", dict(zip(WEEK, [100.0, 102.0, 101.0, 104.0, 103.0]))
        ),
    )
    feeds.deliver(
        "price_bars",
        make_price_fetch(
            2, "BBB", "2025-01-20", {"2025-01-20": 5.0, "2025-01-21": 5.0}
        ),
    )
    quotes = [
        ("EPCBRENT", quote_date, price)
        for quote_date, price in zip(WEEK, [75, 76, 80, 78, 82])
    ]
    quotes += [
        ("EPCWTI", quote_date, price)
        for quote_date, price in zip(WEEK, [70, 0, 72, None, 63])
        if price is not None
    ]
    feeds.deliver("oil_responses", [make_oil_response(1, "2025-01-18", quotes)])
    feeds.deliver(
        "news_events",
        [
            news(1, "2025-01-14", 1, "Routine statement"),
            news(
                2,
                "2025-01-14",
                5,
                "Reported raid",
                location="Red Sea",
                date_confidence="approximate",
            ),
            news(3, "2025-01-15", 2, "Export limits"),
            news(4, "2025-01-15", 4, "Port strike", "military_conflict"),
            news(
                5,
                "2025-01-15",
                4,
                "Tanker held",
                "security_incidents",
                location="Strait of Hormuz",
            ),
            news(6, "2025-01-16", 3, "Border clash", "military_conflict"),
            news(7, "2025-01-17", 2, "Talks resume", "nuclear_diplomacy"),
            news(8, "2025-01-18", 5, "Ties cut", "diplomatic_shifts"),
        ],
    )
    return feeds.dir


@pytest.fixture(scope="module")
def rebuilt(spark, week, tmp_path_factory):
    """Interrupt a rebuild before the price load, resume it, and return the lake and the resumed run's result."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prices, "load_price_fact", raise_interrupted)
        rebuild.rebuild_warehouse(spark, week, lake.root, today=TODAY)
    assert lake.gold_prices.exists() and not lake.price_fact.exists()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prices, "store_snapshots", raise_interrupted)
        return lake, rebuild.rebuild_warehouse(spark, week, lake.root, today=TODAY)


@pytest.fixture(params=["feeds", "lake"])
def source(request, week, rebuilt):
    return week if request.param == "feeds" else rebuilt[0].root


def test_resumed_rebuild_completes_all_stages(rebuilt):
    assert dict(collect_tuples(rebuilt[1], "stage", "row_count")) == {
        "build_dim_date": 2191,
        "refresh_silver_prices": 7,
        "build_gold_prices": 7,
        "load_price_fact": 7,
        "build_oil_fact": 9,
        "build_conflict_daily": 35,
        "mart_daily_signals": 6,
        "mart_event_study": 2,
        "mart_category_impact": 2,
    }


def test_daily_signals_distinguish_days_without_events_from_unprocessed_days(
    spark, source
):
    marts.mart_daily_signals(spark, source, today=TODAY)
    columns = [
        "day(trade_date)",
        "event_count",
        "avg_severity",
        "top_event_summary",
        "hormuz_flag",
        "wti_price",
    ]
    assert collect_tuples(spark.table("mart_daily_signals"), *columns) == [
        (13, 0, 0, "", False, 70),
        (14, 0, 0, "", False, 0),
        (15, 3, Decimal("3.33"), "Port strike", True, 72),
        (16, 1, 3, "Border clash", False, None),
        (17, 1, 2, "Talks resume", False, 63),
        (20, 0, 0, None, False, None),
    ]


def test_event_study_uses_row_based_offsets(spark, source):
    first, second = marts.mart_event_study(spark, source, today=TODAY).collect()
    assert (first.event_date, second.event_date) == (
        day("2025-01-15"),
        day("2025-01-16"),
    )
    assert first[14:19] == parse_decimals(
        "- 0.01980263 -0.00985230 0.02927038 -0.00966191"
    )
    assert first[19:] == parse_decimals(
        "80 6.6667 5.2632 -2.5 2.5   72 2.8571 - -12.5 -"
    )
    assert second[14:19] == parse_decimals(
        "0.01980263 -0.00985230 0.02927038 -0.00966191 -"
    )
    assert second[19:] == parse_decimals("78 2.6316 -2.5 5.1282 -   - - - - -")


def test_category_impact_attributes_each_day_to_its_top_category(spark, source):
    military, nuclear = marts.mart_category_impact(spark, source, today=TODAY).collect()
    assert military == (
        "military_conflict",
        "AAA",
        "AAA Corp",
        *parse_decimals("2 3.5 0.9709 -0.9852 2.927 2.7664 79 72 1"),
    )
    assert nuclear == (
        "nuclear_diplomacy",
        "AAA",
        "AAA Corp",
        *parse_decimals("1 2 -0.9662 -0.9662 -0.9662 - 82 63 0"),
    )


def test_analyses_read_from_feeds_or_lake(spark, source):
    actual = collect_tuples(
        monthly_bars(spark, source), "open", "close", "month_return", "max_drawdown"
    )
    assert actual == [
        parse_decimals("5 5 0 0"),
        parse_decimals("100 103 0.0295588 0.0098523"),
    ]


def test_new_ticker_appears_in_marts_after_next_rebuild(spark, feeds, lake):
    for key, (ticker, today) in enumerate(
        [("AAA", "2025-01-20"), ("BBB", "2025-01-21")], 1
    ):
        feeds.deliver("dim_ticker", [make_instrument(key, ticker)])
        feeds.deliver(
            "price_bars", make_price_fetch(key, ticker, "2025-01-18", {WEEK[0]: 1.0})
        )
        rebuild.rebuild_warehouse(spark, feeds.dir, lake.root, today=day(today))
    assert collect_tuples(spark.table("mart_daily_signals"), "ticker") == [
        ("AAA",),
        ("BBB",),
    ]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (make_instrument(2, "CCC"), "under these keys of the feed: 2"),
        (make_instrument(8, "AAA"), "valid_from.: AAA"),
    ],
)
def test_ticker_feed_sync_preserves_lake_versions_and_rejects_conflicts(
    spark, feeds, lake, line, complaint
):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    change = {
        "change_id": 1,
        "ticker": "AAA",
        "change_kind": "set",
        "company_name": "Renamed",
    }
    feeds.deliver(
        "ticker_changes",
        [
            {
                **change,
                "changed_at": utc_timestamp("2025-02-01"),
                "received_at": utc_timestamp("2025-02-01"),
            }
        ],
    )
    dimensions.apply_ticker_changes(spark, feeds.dir, lake.root)
    feeds.deliver("dim_ticker", [make_instrument(7, "BBB")])
    dimensions.sync_ticker_feed(lake, feeds.dir)
    feeds.deliver("dim_ticker", [line])
    with pytest.raises(QualityError, match=complaint):
        dimensions.sync_ticker_feed(lake, feeds.dir)
    assert collect_tuples(lake.dim_ticker.read(), "ticker_sk", "valid_to") == [
        (1, utc_timestamp("2025-02-01")),
        (2, None),
        (7, None),
    ]


def test_write_with_missing_rows_is_not_published(spark, week, lake, monkeypatch):
    prices.build_gold_prices(spark, week, lake.root)
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, *args: original_write(table, df.limit(3), *args),
    )
    with pytest.raises(QualityError, match="found 3 written rows, expected 7"):
        prices.load_price_fact(spark, week, lake.root)
    assert not lake.price_fact.exists()


def test_mart_reports_missing_table_in_partially_built_lake(spark, week, lake):
    prices.load_price_fact(spark, week, lake.root)
    with pytest.raises(FileNotFoundError, match="dim_ticker"):
        marts.mart_daily_signals(spark, lake.root)
