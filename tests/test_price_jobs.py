import math
from decimal import Decimal

import pytest

from marketwake.operators import prices as operators
from marketwake.operators.quality import FailedSymbols, QualityError
from marketwake.plans import prices
from marketwake.sources.vendor_bars import normalize_bars
from tests.builders import (
    FeedDirectory,
    utc_timestamp,
    day,
    make_price_fetch,
    make_df,
    make_instrument,
    make_price_file,
    collect_tuples,
)

OLDER_FETCH = make_price_fetch(
    1,
    "AAA",
    "2025-01-16",
    {"2025-01-14": 102.0, "2025-01-15": 101.0, "2025-01-16": 104.0},
)
NEWER_FETCH = make_price_fetch(
    2, "AAA", "2025-01-17", {"2025-01-15": 50.0, "2025-01-16": 50.0, "2025-01-17": None}
)
RETURN_ON_15TH = Decimal("-0.00985230")


def history(spark, bars, **options):
    return operators.build_silver_history(
        normalize_bars(make_df(spark, "price_bars", bars)), **options
    )


def collect_closes_and_returns(df):
    return collect_tuples(df, "day(trade_date)", "close", "log_return")


@pytest.mark.parametrize(
    ("keep", "boundary_return"), [(True, RETURN_ON_15TH), (False, None)]
)
def test_first_bar_of_snapshot_keeps_existing_return_when_enabled(
    spark, keep, boundary_return
):
    expected = [
        (14, 102, None),
        (15, 50, boundary_return),
        (16, 50, 0),
        (17, None, None),
    ]
    older_df, newer_df, combined_df = (
        history(spark, bars, keep_boundary_return=keep)
        for bars in (OLDER_FETCH, NEWER_FETCH, OLDER_FETCH + NEWER_FETCH)
    )
    for silver_df in (
        combined_df,
        operators.merge_silver(older_df, newer_df),
        operators.merge_silver(newer_df, older_df),
    ):
        assert collect_closes_and_returns(silver_df) == expected


def test_returns_are_null_when_current_or_previous_price_is_invalid(spark):
    closes = {
        f"2025-01-{i + 10}": price
        for i, price in enumerate([100.0, None, 102.0, 0.0, 102.0, math.nan, 102.0])
    }
    assert (
        collect_tuples(
            history(spark, make_price_fetch(1, "AAA", "2025-01-20", closes)),
            "log_return",
        )
        == [(None,)] * 7
    )


def test_rerun_without_valid_dates_still_supersedes_earlier_fetch(spark):
    assert history(
        spark, OLDER_FETCH + make_price_fetch(9, "AAA", "2025-01-16", {"NaT": 1.0})
    ).isEmpty()


def test_ingest_overwrites_only_matching_snapshots_and_reports_symbols_without_bars(
    spark, feeds, lake
):
    feeds.deliver(
        "price_bars",
        OLDER_FETCH
        + OLDER_FETCH[:1]
        + make_price_fetch(3, "BBB", "2025-01-16", {"x": math.nan, "y": None}),
    )
    prices.ingest_price_snapshots(spark, feeds.dir, lake.root)
    feeds.deliver(
        "price_bars",
        make_price_fetch(4, "AAA", "2025-01-16", {"z": 7.0})
        + make_price_fetch(5, "AAA", "2025-01-02", {"z": 8.0}),
    )
    bronze_df = prices.ingest_price_snapshots(
        spark,
        feeds.dir,
        lake.root,
        mode="routine",
        tickers=["AAA", "CCC"],
        today=day("2025-01-17"),
    )
    actual = collect_tuples(
        bronze_df, "symbol", "bar_pos", "row_count", "string(close)"
    )
    assert actual == [
        ("AAA", 0, 1, "7.0"),
        ("AAA", 0, 1, "8.0"),
        ("BBB", 0, 2, "NaN"),
        ("BBB", 1, 2, None),
    ]
    assert lake.last_report("bronze_prices")["symbols_without_bars"] == ["CCC"]


def test_incremental_ingest_writes_late_arriving_snapshot_exactly_once(
    spark, feeds, lake
):
    def ingest_and_get_partitions(bars):
        feeds.deliver("price_bars", bars)
        prices.ingest_price_snapshots(
            spark, feeds.dir, lake.root, mode="routine", today=day("2025-03-01")
        )
        return lake.bronze_prices.partitions()

    first = ingest_and_get_partitions(NEWER_FETCH)
    second = ingest_and_get_partitions(OLDER_FETCH)
    assert first and second.items() - first.items() == {
        ("ingest_date=2025-01-16", second["ingest_date=2025-01-16"])
    }
    assert ingest_and_get_partitions([]) == second


def test_fetched_bars_round_trip_through_bronze(spark, feeds, lake):
    feeds.deliver("price_bars", OLDER_FETCH + NEWER_FETCH)
    prices.ingest_price_snapshots(spark, feeds.dir, lake.root)
    columns = ["symbol", "ingest_date", "trade_date", *operators.VENDOR_VALUE_COLUMNS]
    scanned_df = prices.scan_price_files(spark, feeds.dir, lake.root, source="lake")
    assert collect_tuples(scanned_df, *columns) == collect_tuples(
        normalize_bars(make_df(spark, "price_bars", OLDER_FETCH + NEWER_FETCH)),
        *columns,
    )


def test_refresh_rewrites_only_affected_partitions_and_replay_reverts_it(
    spark, feeds, lake
):
    feeds.deliver(
        "price_bars",
        OLDER_FETCH
        + make_price_fetch(
            3, "BBB", "2025-01-02", {"2024-12-30": 5.0, "2024-13-01": 5.0}
        ),
    )
    prices.refresh_silver_prices(spark, feeds.dir, lake.root, today=day("2025-01-16"))
    december_partition = lake.silver_prices.partitions()["year=2024/month=12"]
    assert collect_tuples(lake.quarantine("silver_prices").read(), "reason") == [
        ("invalid_date",)
    ]

    feeds.deliver("price_bars", NEWER_FETCH)
    silver_df = prices.refresh_silver_prices(
        spark, feeds.dir, lake.root, today=day("2025-01-17")
    )
    assert collect_closes_and_returns(silver_df)[1] == (15, 50, RETURN_ON_15TH)

    replayed_df = prices.replay_pinned_snapshot(
        spark, feeds.dir, lake.root, ingest_date=day("2025-01-16")
    )
    assert [close for _, close, _ in collect_closes_and_returns(replayed_df)] == [
        102,
        101,
        104,
        None,
        5,
    ]
    assert lake.last_report("price_replay")["set_aside"] == {"no_snapshot": 1}
    assert lake.silver_prices.partitions()["year=2024/month=12"] == december_partition


def test_transform_skips_bad_symbols_and_partial_rerun_preserves_other_tickers(
    spark, feeds, lake
):
    closes = {"2025-01-15": 10.0}
    tickers_by_key = {15: "AAA", 90: "AAA", 2: "BBB", 3: "CUT", 2**62: "BIG"}
    feeds.deliver(
        "dim_ticker",
        [make_instrument(key, ticker) for key, ticker in tickers_by_key.items()],
    )
    feeds.deliver(
        "price_files",
        [
            make_price_file(i, symbol, "2025-01-16", closes)
            for i, symbol in enumerate({*tickers_by_key.values(), "aaa"})
        ],
    )
    feeds.deliver("price_files", [(8, "CUT", day("2025-01-17"), '{"rows": [')])
    feeds.deliver(
        "price_files", [make_price_file(9, "BBB", "2025-01-17", {"2025-01-15": 11.0})]
    )
    gold_df = prices.transform_price_files(spark, feeds.dir, lake.root)
    assert collect_tuples(gold_df, "price_sk", "close") == [
        (2020250115, 11),
        (15020250115, 10),
    ]
    assert lake.last_report("silver_prices")["set_aside"] == {"unreadable_file": 1}
    assert lake.last_report("gold_prices")["set_aside"] == {
        "unknown_symbol": 1,
        "key_overflow": 1,
    }

    gold_df = prices.transform_price_files(
        spark, feeds.dir, lake.root, tickers=["BBB"], ingest_date=day("2025-01-16")
    )
    assert collect_tuples(gold_df, "price_sk", "close") == [
        (2020250115, 10),
        (15020250115, 10),
    ]


def test_incremental_gold_run_rewrites_only_rows_changed_in_silver(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    prices.merge_into_silver(
        lake, history(spark, OLDER_FETCH), utc_timestamp("2025-01-15 12:00")
    )
    prices.build_gold_prices(
        spark, feeds.dir, lake.root, mode="routine", today=day("2025-01-16")
    )
    prices.merge_into_silver(
        lake, history(spark, NEWER_FETCH), utc_timestamp("2025-01-17 12:00")
    )
    gold_df = prices.build_gold_prices(
        spark, feeds.dir, lake.root, mode="routine", today=day("2025-01-17")
    )
    assert collect_tuples(gold_df, "day(trade_date)", "day(ingest_timestamp)") == [
        (14, 16),
        (15, 17),
        (16, 17),
        (17, 17),
    ]


def test_load_filters_to_requested_dates_and_fails_before_write_on_constraint_violation(
    spark, feeds, lake
):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    feeds.deliver(
        "price_bars",
        OLDER_FETCH + make_price_fetch(2, "AAA", "2025-01-17", {"2031-01-02": 1.0}),
    )
    requested_dates = [
        day(date_str)
        for date_str in ("2025-01-15", "2025-01-15", "2025-01-18", "2031-01-02")
    ]
    assert collect_tuples(
        prices.load_price_dates(
            spark, feeds.dir, lake.root, trade_dates=requested_dates
        ),
        "date_sk",
    ) == [(20250115,)]
    report = lake.last_report("price_fact")
    assert (
        report["dates_attempted"],
        report["dates_missing"],
        report["rows_loaded"],
    ) == (3, ["2025-01-18"], 1)
    assert collect_tuples(lake.quarantine("price_fact").read(), "reason") == [
        ("outside_calendar",)
    ]

    with pytest.raises(QualityError, match="FOREIGN KEY"):
        prices.load_fact(
            lake,
            lake.gold_prices.read(),
            make_df(spark, "dim_ticker", [make_instrument(2, "BBB")]),
        )
    assert collect_tuples(lake.price_fact.read(), "date_sk") == [(20250115,)]


def test_load_overwrites_stale_fact_row_even_with_nulls(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    feeds.deliver("price_bars", OLDER_FETCH)
    prices.load_price_fact(spark, feeds.dir, lake.root)
    feeds.deliver(
        "price_bars",
        make_price_fetch(
            2, "AAA", "2025-01-17", {"2025-01-14": 1.0, "2025-01-15": None}
        ),
    )
    prices.build_gold_prices(spark, feeds.dir, lake.root)
    fact_df = prices.load_price_dates(
        spark, feeds.dir, lake.root, trade_date=day("2025-01-15")
    )
    assert collect_closes_and_returns(fact_df) == [
        (14, 102, None),
        (15, None, None),
        (16, 104, Decimal("0.02927038")),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_incremental_silver_matches_full_rebuild_regardless_of_batch_order(
    spark, feeds, lake, order
):
    rerun_fetch = make_price_fetch(
        7, "AAA", "2025-01-17", {"2025-01-16": 60.0, "2025-01-17": 61.0}
    )
    batches = [
        NEWER_FETCH,
        OLDER_FETCH + rerun_fetch[1:],
        make_price_fetch(3, "BBB", "2024-12-31", {"2024-12-30": 5.0}),
        rerun_fetch[:1] + NEWER_FETCH,
    ]
    for batch_index in order:
        feeds.deliver("price_bars", batches[batch_index])
        silver_df = prices.refresh_silver_prices(
            spark, feeds.dir, lake.root, today=day("2025-03-01")
        )
    assert collect_tuples(silver_df) == collect_tuples(
        history(spark, sum(batches, [])), *silver_df.columns
    )
    assert [close for _, close, _ in collect_closes_and_returns(silver_df)] == [
        102,
        101,
        60,
        61,
        5,
    ]


def test_bar_missing_from_later_rerun_is_deleted_from_silver_gold_and_fact(
    spark, feeds, lake
):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    feeds.deliver(
        "price_bars",
        make_price_fetch(
            1, "AAA", "2025-02-16", {"2025-02-14": 999.0, "2025-02-15": 100.0}
        )
        + OLDER_FETCH[:1],
    )
    for job in (prices.refresh_silver_prices, prices.load_price_fact):
        job(spark, feeds.dir, lake.root)
    january_partition = lake.silver_prices.partitions()["year=2025/month=01"]
    feeds.deliver(
        "price_bars", make_price_fetch(2, "AAA", "2025-02-16", {"2025-02-15": 101.0})
    )
    silver_df = prices.refresh_silver_prices(spark, feeds.dir, lake.root)
    assert collect_closes_and_returns(silver_df) == [(14, 102, None), (15, 101, None)]
    assert lake.silver_prices.partitions()["year=2025/month=01"] == january_partition
    for table in (lake.gold_prices, lake.price_fact):
        assert collect_tuples(table.read(), "date_sk") == [(20250114,), (20250215,)]

    partitions_before = lake.silver_prices.partitions()
    prices.refresh_silver_prices(spark, feeds.dir, lake.root)
    assert lake.silver_prices.partitions() == partitions_before


def test_strict_ingest_raises_after_writing_successful_symbols(spark, feeds, lake):
    feeds.deliver(
        "dim_ticker",
        [
            make_instrument(key, "AAA" if key == 0 else f"T{key:02d}")
            for key in range(24)
        ],
    )
    feeds.deliver("price_bars", OLDER_FETCH)
    with pytest.raises(FailedSymbols, match="T01, .*T20 and 3 more"):
        prices.ingest_price_snapshots(spark, feeds.dir, lake.root, strict=True)
    assert lake.bronze_prices.read().count() == 1


def test_incremental_gold_run_picks_up_return_only_change_from_late_snapshot(
    spark, feeds, lake
):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    for bars, run_day in ((NEWER_FETCH, 17), (OLDER_FETCH, 20)):
        prices.merge_into_silver(
            lake, history(spark, bars), utc_timestamp(f"2025-01-{run_day} 12:00")
        )
        today = day(f"2025-01-{run_day + 1}")
        gold_df = prices.build_gold_prices(
            spark, feeds.dir, lake.root, mode="routine", today=today
        )
    assert collect_closes_and_returns(gold_df)[1] == (15, 50, RETURN_ON_15TH)


def test_incremental_gold_run_picks_up_backdated_silver_run(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    for bars, run_day in ((NEWER_FETCH, 20), (OLDER_FETCH, 16)):
        prices.merge_into_silver(
            lake, history(spark, bars), utc_timestamp(f"2025-01-{run_day} 12:00")
        )
        gold_df = prices.build_gold_prices(
            spark, feeds.dir, lake.root, mode="routine", today=day("2025-01-21")
        )
    assert collect_closes_and_returns(gold_df)[:2] == [
        (14, 102, None),
        (15, 50, RETURN_ON_15TH),
    ]
    ingest_days = collect_tuples(
        lake.silver_prices.read(), "day(trade_date)", "day(ingest_timestamp)"
    )
    assert ingest_days == [(14, 16), (15, 16), (16, 20), (17, 20)]


def test_superseded_fetch_arriving_in_later_batch_is_ignored(spark, lake, tmp_path):
    for name, bars in {
        "rerun": make_price_fetch(2, "AAA", "2025-01-16", {"2025-01-15": 7.0}),
        "replaced": OLDER_FETCH,
    }.items():
        batch_feeds = FeedDirectory(tmp_path / name)
        batch_feeds.deliver("price_bars", bars)
        silver_df = prices.refresh_silver_prices(spark, batch_feeds.dir, lake.root)
    assert collect_closes_and_returns(silver_df) == [(15, 7, None)]
