"""Check how many rows the price jobs shuffle and write on a synthetic two-month feed."""

from datetime import timedelta

import pytest

from marketwake.analysis import oil_links, price_history
from marketwake.operators import prices as operators
from marketwake.operators import sizing
from marketwake.periods import DateRange
from marketwake.plans import prices
from marketwake.plans.daily_prices import admit_new_tickers, run_price_day
from marketwake.plans.data_catalog import catalog_lake_tables
from marketwake.sources.vendor_bars import read_bars
from tests.builders import (
    day,
    make_price_fetch,
    make_instrument,
    make_oil_response,
    collect_tuples,
)
from tests.stage_figures import recorded_stages, rows_shuffled, rows_written

DAYS = list(DateRange(day("2025-01-01"), day("2025-02-28")))
SYMBOLS = [f"S{i:02d}" for i in range(40)]
BAR_COUNT = len(SYMBOLS) * len(DAYS)
BACKFILLED = day("2025-03-01")
TODAY = day("2025-04-02")


def history(fetch_id, symbol):
    return make_price_fetch(
        fetch_id,
        symbol,
        str(BACKFILLED),
        {str(trade_date): 100.0 + trade_date.day for trade_date in DAYS},
    )


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(autouse=True)
def backfill(feeds):
    feeds.deliver(
        "dim_ticker",
        [make_instrument(key, symbol) for key, symbol in enumerate(SYMBOLS, 1)],
    )
    feeds.deliver(
        "price_bars",
        [
            bar
            for fetch_id, symbol in enumerate(SYMBOLS)
            for bar in history(fetch_id, symbol)
        ],
    )


@pytest.fixture
def in_small_tasks(session, feeds, monkeypatch):
    """Return a function that runs a job, checks its bars are split across 10 tasks, and collects the given columns."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", BAR_COUNT // 10)

    def run_job(job, *columns, **options):
        with recorded_stages(session) as stages:
            rows = collect_tuples(job(session, feeds.dir, **options), *columns)
        assert {
            stage.tasks for stage in stages if stage.rows_received > BAR_COUNT / 2
        } == {10}
        return rows

    return run_job


def revise_every_month(feeds):
    closes = {"2025-01-15": 1.0, "2025-02-15": 2.0, str(TODAY - timedelta(1)): 4.0}
    feeds.deliver("price_bars", make_price_fetch(99, "S00", str(TODAY), closes))


def count_full_shuffles(stages):
    return sum(stage.rows_shuffled >= BAR_COUNT for stage in stages)


def test_daily_run_revising_every_month_does_not_shuffle_or_rewrite_history(
    session, feeds, lake
):
    for job in (prices.refresh_silver_prices, prices.build_gold_prices):
        job(session, feeds.dir, lake.root, today=day("2025-03-20"))
    revise_every_month(feeds)
    with recorded_stages(session) as stages:
        run_price_day(session, feeds.dir, lake.root, today=TODAY, tickers=["S00"])
    assert (
        rows_shuffled(stages) < BAR_COUNT and 0 < rows_written(stages) < BAR_COUNT / 10
    )
    for table in (lake.silver_prices, lake.gold_prices):
        closes = collect_tuples(table.read(), "close")
        assert len(closes) == BAR_COUNT + 1 and closes[:4] == [(1,), (2,), (4,), (101,)]


@pytest.mark.parametrize("listed", [0, 5])
def test_deduplicating_skewed_symbols_first_does_not_change_results(
    spark, feeds, monkeypatch, listed
):
    feeds.deliver(
        "price_bars",
        history(50, "S00") + history(51, "S00")[5:20] * 3 + history(52, None) * 2,
    )
    feeds.deliver(
        "price_bars",
        history(53, "S01") + make_price_fetch(54, "S01", str(BACKFILLED), {"NaT": 1.0}),
    )

    def collect_results():
        transforms = (operators.snapshot_returns, operators.snapshot_envelopes)
        return [
            sorted(map(repr, transform(read_bars(spark, feeds.dir)).collect()))
            for transform in transforms
        ]

    expected = collect_results()
    monkeypatch.setattr(operators, "CROWDED_SYMBOL_ROWS", len(DAYS))
    monkeypatch.setattr(operators, "CROWDED_SYMBOL_SHARE", 1)
    monkeypatch.setattr(operators, "MAX_LISTED_SYMBOLS", listed)
    assert collect_results() == expected


def test_refetches_of_skewed_symbol_are_deduplicated_before_shuffle(
    session, feeds, monkeypatch
):
    feeds.deliver(
        "price_bars",
        [bar for fetch_id in range(100, 200) for bar in history(fetch_id, "S00")],
    )
    bars_df = read_bars(session, feeds.dir)
    monkeypatch.setattr(operators, "CROWDED_SYMBOL_ROWS", bars_df.count() - 1)
    with recorded_stages(session) as stages:
        assert len(collect_tuples(operators.snapshot_returns(bars_df))) == BAR_COUNT
    assert max(stage.rows_received for stage in stages) == BAR_COUNT


def test_cataloguing_empty_lake_shuffles_bars_once_for_bronze_and_twice_for_silver(
    session, feeds, lake
):
    with recorded_stages(session) as stages:
        catalog_df = catalog_lake_tables(session, feeds.dir, lake.root)
    assert count_full_shuffles(stages) == 3
    assert (
        collect_tuples(
            catalog_df.filter("column_name = 'close'"), "row_count", "max_value"
        )
        == [(BAR_COUNT, 131)] * 3
    )


def test_initial_gold_load_sorts_large_partitions_in_separate_tasks(
    session, feeds, lake, monkeypatch
):
    silver_rows = collect_tuples(
        prices.refresh_silver_prices(session, feeds.dir, lake.root),
        "trade_date",
        "close",
    )
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", BAR_COUNT // 10)
    with recorded_stages(session) as stages:
        gold_df = prices.build_gold_prices(session, feeds.dir, lake.root)
    assert [stage.tasks for stage in stages if stage.rows_written == BAR_COUNT] == [2]
    assert (
        count_full_shuffles(stages) == 0
        and collect_tuples(gold_df, "trade_date", "close") == silver_rows
    )


def test_read_in_small_tasks_matches_read_including_amendments(
    spark, feeds, lake, monkeypatch
):
    assert lake.silver_prices.read_in_small_tasks().isEmpty()
    prices.refresh_silver_prices(spark, feeds.dir, lake.root)
    revise_every_month(feeds)
    prices.refresh_silver_prices(spark, feeds.dir, lake.root)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    assert len(lake.silver_prices.folders()) > len(lake.silver_prices.partitions())
    assert collect_tuples(lake.silver_prices.read_in_small_tasks()) == collect_tuples(
        lake.silver_prices.read()
    )


def test_split_adjustment_limits_rows_per_task(in_small_tasks):
    assert (
        in_small_tasks(price_history.restate_for_splits, "split_factor")
        == [(1,)] * BAR_COUNT
    )


def test_ingest_aggregates_bars_and_writes_gzipped_json_in_one_stage(
    session, feeds, lake
):
    with recorded_stages(session) as stages:
        bronze_df = prices.ingest_price_snapshots(session, feeds.dir, lake.root)
    assert [
        stage.rows_written for stage in stages if stage.rows_received >= BAR_COUNT
    ] == [len(SYMBOLS)]
    assert bronze_df.count() == BAR_COUNT and all(
        path.endswith(".json.gz") for path in bronze_df.inputFiles()
    )


def test_point_in_time_join_limits_rows_per_task(in_small_tasks):
    assert (
        in_small_tasks(price_history.prices_point_in_time, "match_count")
        == [(1,)] * BAR_COUNT
    )


def test_adding_ticker_does_not_shuffle_or_rewrite_existing_rows(session, feeds, lake):
    feeds.deliver("price_bars", history(99, "NEW"))
    prices.load_price_fact(session, feeds.dir, lake.root)
    feeds.deliver("dim_ticker", [make_instrument(99, "NEW")])
    with recorded_stages(session) as stages:
        fact_df = admit_new_tickers(session, feeds.dir, lake.root)
    assert count_full_shuffles(stages) == 0 and rows_written(stages) < BAR_COUNT / 2
    assert (fact_df.count(), fact_df.filter("ticker = 'NEW'").count()) == (
        BAR_COUNT + len(DAYS),
        len(DAYS),
    )


def test_small_refresh_avoids_rewriting_partitions_and_matches_full_rebuild(
    session, feeds, lake
):
    prices.refresh_silver_prices(session, feeds.dir, lake.root)
    revise_every_month(feeds)
    with recorded_stages(session) as stages:
        silver_df = prices.refresh_silver_prices(session, feeds.dir, lake.root)
    assert (
        count_full_shuffles(stages) == 0 and 0 < rows_written(stages) < BAR_COUNT / 10
    )
    assert collect_tuples(silver_df) == collect_tuples(
        operators.build_silver_history(read_bars(session, feeds.dir)),
        *silver_df.columns,
    )


def test_rolling_oil_beta_limits_rows_per_task(feeds, in_small_tasks):
    quotes = [
        ("EPCBRENT", str(price_date), 100 + price_date.day) for price_date in DAYS
    ]
    feeds.deliver("oil_responses", [make_oil_response(1, str(BACKFILLED), quotes)])
    betas = in_small_tasks(
        oil_links.rolling_oil_beta, "round(oil_beta, 4)", bars=len(DAYS) - 1
    )
    assert betas == [(1,)] * len(SYMBOLS)


def test_replay_shuffles_existing_partitions_once_to_merge_and_once_to_write(
    session, feeds, lake
):
    original_rows = collect_tuples(
        prices.refresh_silver_prices(session, feeds.dir, lake.root)
    )
    with recorded_stages(session) as stages:
        silver_df = prices.replay_pinned_snapshot(
            session, feeds.dir, lake.root, ingest_date=BACKFILLED, tickers=SYMBOLS[::2]
        )
    assert count_full_shuffles(stages) == 2
    assert collect_tuples(silver_df) == original_rows
