"""Test the analysis jobs against hand-calculated results on a synthetic market dataset.

The benchmark and Brent have log returns of -1% on odd-indexed days and +1% on even-indexed days. AAA returns 0.1% plus
twice the benchmark return, with a -5% shock on day 80. That day is a Monday, and both it and the preceding Sunday have
a high-severity event.
"""

import math
from decimal import Decimal
from statistics import stdev

import numpy as np
import pandas as pd
import pytest

from marketwake.analysis import actors, event_studies, impact, oil_links
from tests.builders import (
    FeedDirectory,
    day,
    make_price_fetch,
    make_instrument,
    news,
    make_oil_response,
    collect_tuples,
)

DAYS = pd.bdate_range("2025-01-06", periods=115).strftime("%Y-%m-%d").tolist()
SUNDAY, MONDAY = day("2025-04-27"), day(DAYS[80])


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    def make_prices(log_returns):
        return dict(
            zip(DAYS, (1e6 * np.exp(log_returns.cumsum() - log_returns[0])).tolist())
        )

    market_returns = np.where(np.arange(len(DAYS)) % 2, -0.01, 0.01)
    stock_returns = 0.001 + 2 * market_returns - 0.05 * (np.arange(len(DAYS)) == 80)
    feeds = FeedDirectory(tmp_path_factory.mktemp("worked"))
    feeds.deliver(
        "dim_ticker",
        [
            make_instrument(1, "AAA"),
            make_instrument(2, "ZMKT", subsector="benchmark", is_benchmark=True),
        ],
    )
    feeds.deliver(
        "price_bars",
        make_price_fetch(1, "AAA", DAYS[-1], make_prices(stock_returns))
        + make_price_fetch(2, "ZMKT", DAYS[-1], make_prices(market_returns)),
    )
    feeds.deliver(
        "oil_responses",
        [
            make_oil_response(
                1,
                DAYS[-1],
                [
                    ("EPCBRENT", *date_price)
                    for date_price in make_prices(market_returns).items()
                ],
            )
        ],
    )
    events = [
        news(1, DAYS[2], 2, location="Red Sea", actors=["Navy", " navy"]),
        news(2, DAYS[3], 2),
        news(3, DAYS[4], 2),
        news(4, str(SUNDAY), 3, actors=["NAVY"]),
        news(
            5,
            str(MONDAY),
            4,
            "Strait closed",
            "military_conflict",
            actors=["Navy", None],
        ),
    ]
    feeds.deliver("news_events", events)

    def run_job(job, condition="true"):
        rows = collect_tuples(job(spark, feeds.dir).where(condition))
        return [
            [
                (
                    pytest.approx(float(value))
                    if isinstance(value, float | Decimal)
                    else value
                )
                for value in row
            ]
            for row in rows
        ]

    return run_job


def test_abnormal_return_equals_injected_shock(study):
    assert study(event_studies.abnormal_returns) == [
        [MONDAY, "AAA", 69, 0.001, 2, -0.05, -0.05]
    ]


def test_recovery_takes_30_trading_days_at_average_daily_return(study):
    assert study(event_studies.event_recovery_time) == [
        [MONDAY, "AAA", -0.029, day(DAYS[110]), 30, -0.048]
    ]


def test_sunday_event_rolls_forward_to_monday_session(study):
    expected_returns = [-0.029, -0.019, 0.021, -0.027]
    assert study(event_studies.event_study_next_session, "ticker = 'AAA'") == [
        [SUNDAY, "AAA", MONDAY, 1, 3, "sanctions", *expected_returns],
        [MONDAY, "AAA", MONDAY, 0, 4, "military_conflict", *expected_returns],
    ]


def test_post_event_volatility_includes_event_day(study):
    volatility_before = stdev([0.021, -0.019] * 5)
    volatility_after = stdev([-0.029, -0.019] + [0.021, -0.019] * 4)
    assert study(event_studies.risk_around_events, "ticker = 'AAA'") == [
        [MONDAY, "AAA", volatility_before, volatility_after, 1000, 1000, 1]
    ]


def test_consecutive_severe_days_form_one_episode_with_one_price_bar(study):
    expected = [SUNDAY, "AAA", MONDAY, 4, 2, 1, -0.029, -0.029]
    assert study(event_studies.escalation_episodes, "ticker = 'AAA'") == [expected]


def test_top_movers_exclude_benchmark(study):
    assert study(event_studies.top_movers_per_event) == [
        [MONDAY, "loser", 1, "AAA", "major", -0.029]
    ]


def test_category_total_includes_both_tickers(study):
    actual = study(
        impact.subsector_event_impact,
        "category = 'military_conflict' AND level = 'total'",
    )
    assert actual == [
        ["military_conflict", "total", "", "", 2, 2, 1, -0.95, stdev([-2.9, 1.0]), 0.5]
    ]


def test_welch_t_statistic_with_two_days_per_group(study):
    chokepoint_se_sq, other_se_sq = 0.025**2, 0.02**2
    expected = [
        "AAA",
        2,
        2,
        -0.004,
        0.001,
        -0.005 / math.sqrt(chokepoint_se_sq + other_se_sq),
        (chokepoint_se_sq + other_se_sq) ** 2 / (chokepoint_se_sq**2 + other_se_sq**2),
    ]
    assert study(impact.chokepoint_day_test, "ticker = 'AAA'") == [expected]


def test_actors_are_deduplicated_per_event_and_sunday_has_no_oil_return(study):
    assert study(actors.actor_market_impact) == [["navy", 3, 3, 4, 2, 1]]


def test_rolling_oil_beta_requires_full_window_of_60_returns(study):
    actual = study(
        oil_links.rolling_oil_beta, f"ticker = 'AAA' AND trade_date <= '{DAYS[60]}'"
    )
    assert actual == [["AAA", day(DAYS[60]), 2, 1, 0.02 * math.sqrt(60 / 59 * 252)]]


def test_january_divergence_aggregates_ten_down_days_and_nine_up_days(study):
    assert study(oil_links.stock_oil_divergence, "month(month_start) = 1") == [
        ["AAA", day("2025-01-01"), 19, 0, -0.001, -0.01, 0.009, 1],
        ["ZMKT", day("2025-01-01"), 19, 0, -0.01, -0.01, 0, 2],
    ]


def test_timeline_forward_fills_index_and_oil_price_on_saturday(study):
    actual = study(
        oil_links.market_timeline, "subsector = 'major' AND full_date = '2025-01-11'"
    )
    assert actual == [
        ["major", day("2025-01-11"), 0, 100 * math.exp(0.004), 1e6, None, None, 0]
    ]
