from datetime import UTC, datetime

import pytest

from marketwake.cli import build_parser, main
from marketwake.plans import prices
from tests.builders import (
    utc_timestamp,
    day,
    make_instrument,
    news,
    make_price_file,
    collect_tuples,
)


def test_cli_options_match_job_signature():
    parser = build_parser()
    args = parser.parse_args(
        ["load_price_dates", "feeds", "--trade-dates", "2025-01-02", "2025-01-03"]
    )
    assert args.job is prices.load_price_dates and args.backfill is False
    assert args.trade_dates == [day("2025-01-02"), day("2025-01-03")]
    assert abs((args.today - datetime.now(UTC).date()).days) <= 1
    weekly_args = parser.parse_args(
        ["refresh_events_weekly", "feeds", "--run-time", "2025-01-06T09:00+01:00"]
    )
    assert weekly_args.run_time == utc_timestamp("2025-01-06 08:00")


def test_job_writes_to_lake_and_saves_result(spark, feeds, lake, tmp_path):
    feeds.deliver("news_events", [news(1, "2025-01-15")])
    result_path = str(tmp_path / "result")
    options = [
        "--output-dir",
        lake.root,
        "--mode",
        "routine",
        "--today",
        "2025-01-20",
        "--save",
        result_path,
    ]
    main(["build_conflict_daily", feeds.dir, *options])
    assert collect_tuples(
        spark.read.parquet(result_path), "count(*)", "sum(event_count)"
    ) == [(14, 1)]
    assert lake.gold_conflict.exists()


def test_strict_run_publishes_valid_symbols_then_exits_with_error(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA"), make_instrument(2, "BBB")])
    valid_file = make_price_file(1, "AAA", "2025-01-16", {"2025-01-15": 10.0})
    empty_file = make_price_file(2, "BBB", "2025-01-16", {})
    feeds.deliver("price_files", [valid_file, empty_file])
    with pytest.raises(SystemExit, match="failed: BBB$"):
        main(
            ["transform_price_files", feeds.dir, "--output-dir", lake.root, "--strict"]
        )
    assert collect_tuples(lake.gold_prices.read(), "ticker_sk") == [(1,)]
