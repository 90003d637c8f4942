from decimal import Decimal

import pytest

from marketwake.operators.quality import FailedSymbols, QualityError
from marketwake.plans.daily_prices import admit_new_tickers, run_price_day
from tests.builders import (
    utc_timestamp,
    day,
    make_price_fetch,
    make_instrument,
    collect_tuples,
)
from tests.comparison import diff_tables


def make_listing_change(change_id, ticker):
    timestamp = utc_timestamp("2025-03-01")
    return {
        "change_id": change_id,
        "ticker": ticker,
        "change_kind": "set",
        "changed_at": timestamp,
        "received_at": timestamp,
    }


def test_daily_run_publishes_valid_symbols_before_failing_and_rerun_is_idempotent(
    spark, feeds, lake
):
    feeds.deliver(
        "dim_ticker",
        [
            make_instrument(ticker_sk, ticker)
            for ticker_sk, ticker in enumerate(["AAA", "NAT", "OFF"], 1)
        ],
    )
    feeds.deliver(
        "price_bars",
        make_price_fetch(
            1, "AAA", "2025-01-16", {"2025-01-14": 102.0, "2025-01-15": 101.0}
        ),
    )
    feeds.deliver("price_bars", make_price_fetch(2, "NAT", "2025-01-16", {"NaT": 1.0}))
    with pytest.raises(FailedSymbols, match="NAT, OFF$"):
        run_price_day(spark, feeds.dir, lake.root, today=day("2025-01-16"))
    assert collect_tuples(lake.price_fact.read(), "price_sk", "log_return") == [
        (1020250115, Decimal("-0.0098523"))
    ]

    feeds.deliver(
        "price_bars", make_price_fetch(3, "AAA", "2025-01-16", {"2025-01-15": 100.0})
    )
    for _ in range(2):
        report_df = run_price_day(
            spark, feeds.dir, lake.root, today=day("2025-01-16"), tickers=["AAA"]
        )
        assert collect_tuples(
            report_df, "status", "bars_merged", "close", "log_return"
        ) == [("ok", 1, 100, None)]
        assert collect_tuples(lake.gold_prices.read(), "price_sk", "close") == [
            (1020250115, 100)
        ]


def test_releases_only_symbols_with_new_surrogate_key_exactly_once(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(4, "AAA")])
    for fetch_id, symbol in enumerate(["AAA", "NEW", "new"]):
        feeds.deliver(
            "price_bars",
            make_price_fetch(
                fetch_id, symbol, "2025-01-16", {"2024-12-31": 1.0, "2025-01-15": 2.0}
            ),
        )
    feeds.deliver("ticker_changes", [make_listing_change(1, "NEW")])
    for expected_released in (1, 0):
        fact_df = admit_new_tickers(spark, feeds.dir, lake.root)
        actual = collect_tuples(
            fact_df,
            "ticker",
            "price_sk",
            "log_return",
            "hour(ingest_timestamp)",
            "is_released",
        )
        expected_log_return = Decimal("0.69314718")
        assert actual == [
            ("AAA", 4020250115, expected_log_return, 12, False),
            ("NEW", 5020250115, expected_log_return, 18, True),
        ]
        report = lake.last_report("ticker_admission")
        assert (report["rows_released"], report["rows_set_aside"]) == (
            expected_released,
            4,
        )


def test_new_ticker_in_source_dimension_is_admitted_unless_surrogate_key_collides(
    spark, feeds, lake
):
    def deliver_and_admit(ticker_sk, ticker):
        feeds.deliver("dim_ticker", [make_instrument(ticker_sk, ticker)])
        return collect_tuples(
            admit_new_tickers(spark, feeds.dir, lake.root), "ticker_sk", "ticker"
        )

    for fetch_id, symbol in enumerate(["AAA", "NEW", "BBB", "CCC"]):
        feeds.deliver(
            "price_bars",
            make_price_fetch(fetch_id, symbol, "2025-01-16", {"2025-01-15": 2.0}),
        )
    feeds.deliver("ticker_changes", [make_listing_change(1, "NEW")])
    assert deliver_and_admit(1, "AAA") == [(1, "AAA"), (2, "NEW")]
    assert (
        deliver_and_admit(9, "BBB")
        == deliver_and_admit(2, "CCC")
        == [(1, "AAA"), (2, "NEW"), (9, "BBB")]
    )
    assert lake.last_report("ticker_admission")["refused"].endswith(": 2")


def test_rejects_dimension_with_duplicate_version(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA"), make_instrument(2, "AAA")])
    feeds.deliver(
        "price_bars", make_price_fetch(1, "NEW", "2025-01-16", {"2025-01-15": 2.0})
    )
    feeds.deliver("ticker_changes", [make_listing_change(1, "NEW")])
    assert (
        admit_new_tickers(spark, feeds.dir, lake.root).isEmpty()
        and not lake.dim_ticker.exists()
    )
    assert "AAA 2025-01-01" in lake.last_report("ticker_admission")["refused"]
    with pytest.raises(QualityError):
        admit_new_tickers(spark, feeds.dir, lake.root, strict=True)


def test_sample_fact_matches_silver_for_known_symbols_after_admission(spark, sample):
    columns = [
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "log_return",
    ]
    fact_df = admit_new_tickers(spark, sample.dir)
    known_tickers_sql = "SELECT ticker FROM dim_ticker UNION SELECT ticker FROM ticker_changes WHERE change_kind = 'set'"
    loadable_filter = f"symbol IN ({known_tickers_sql} AND changed_at IS NOT NULL) AND year(trade_date) BETWEEN 2025 AND 2030"
    expected = (
        sample.twin("refresh_silver_prices")
        .filter(loadable_filter)
        .select("symbol", *columns)
        .to_arrow_table()
    )
    assert not diff_tables(
        fact_df.selectExpr("ticker AS symbol", *columns).toArrow(), expected
    )
