"""Check that sketch and sampling estimates stay within their error bounds relative to exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import rand

from marketwake.analysis.actors import approx_frequent_actors
from marketwake.analysis.coverage import approx_distinct_events
from marketwake.analysis.impact import QUANTILES, approx_return_quantiles
from marketwake.models.bootstrap import bootstrap_category_impact
from marketwake.sources.feeds import feed_path, read_feed
from tests.builders import news, collect_tuples


def test_approx_quantiles_are_within_rank_error_bound(spark, market):
    groups = market.returns.fillna({"max_severity": 0}).groupby(
        ["subsector", "max_severity"]
    )["log_return"]
    rows = approx_return_quantiles(spark, market.dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = np.sort(groups.get_group((row.subsector, row.max_severity)))
        assert row.observations == len(values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.abs(values - float(row[name])) < 1e-12) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_distinct_counts_merge_across_months(spark, feeds):
    days = ["2024-12-30", "2025-01-15", "2025-02-15"]
    events = [
        {
            **news(
                n,
                days[n % 3],
                location=f" Place {n % 1000}",
                actors=[f"a{n}", f"A{n}", "", None],
            ),
            "event_date": None,
        }
        for n in range(30_000)
    ]
    feeds.deliver("news_events", events + [news(-1, "2025-03-01")])
    actual = {
        period: counts
        for period, *counts in collect_tuples(approx_distinct_events(spark, feeds.dir))
    }
    expected = dict.fromkeys(
        ["2024", "2024-12", "2025-01", "2025-02"], [10_000, 1, 10_000, 1000]
    )
    expected |= {
        "2025-03": [1, 1, 0, 0],
        "2025": [20_001, 2, 20_000, 1000],
        "all": [30_001, 2, 30_000, 1000],
    }
    assert actual.keys() == expected.keys()
    for period, counts in expected.items():
        assert actual[period][0] == counts[0] and actual[period] == pytest.approx(
            counts, rel=0.03
        )


def test_finds_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark, feeds):
    actor_lists = [
        [f"rare {n} {i}" for i in range(8)] + [f"common {n % (2 + n // 300)}"]
        for n in range(9_000)
    ]
    feeds.deliver(
        "news_events",
        [
            news(n, "2025-01-15", actors=[*actors, actors[-1].upper()])
            for n, actors in enumerate(actor_lists)
        ],
    )
    exact_counts = Counter(actor for actors in actor_lists for actor in actors)
    total = exact_counts.total()
    estimates = {
        row.actor: row for row in approx_frequent_actors(spark, feeds.dir).collect()
    }
    assert (
        estimates.keys()
        >= {actor for actor, count in exact_counts.items() if count >= 0.005 * total}
        != set()
    )
    for actor, row in estimates.items():
        assert (
            exact_counts[actor] >= 0.004 * total
            and abs(row.mentions - exact_counts[actor]) <= 0.001 * total
        )
        assert row.total_mentions == total


def test_bootstrap_bounds_are_deterministic_and_within_reference_quantiles(
    spark, market, tmp_path
):
    categorised_returns = market.returns[
        market.returns["top_event_category"].fillna("") != ""
    ]
    groups = categorised_returns.groupby(["top_event_category", "ticker"])["log_return"]
    for name in ("price_bars", "dim_ticker", "news_events"):
        shuffled_df = (
            read_feed(spark, market.dir, name)
            .repartition(5)
            .sortWithinPartitions(rand(1))
        )
        shuffled_df.write.parquet(feed_path(str(tmp_path), name))
    rows = collect_tuples(bootstrap_category_impact(spark, market.dir))
    assert rows == collect_tuples(bootstrap_category_impact(spark, str(tmp_path)))
    assert len(rows) == (groups.size() >= 20).sum() > 0

    rng = np.random.default_rng(4)
    out_of_range_count = 0
    for category, ticker, observations, mean, lower, upper in rows:
        values = groups.get_group((category, ticker)).to_numpy() * 100
        assert (observations, mean) == (len(values), pytest.approx(values.mean()))
        quantiles = np.quantile(
            rng.choice(values, (5_000, len(values))).mean(axis=1),
            [0.01, 0.05, 0.95, 0.99],
        )
        out_of_range_count += (not quantiles[0] <= lower <= quantiles[1]) + (
            not quantiles[2] <= upper <= quantiles[3]
        )
    assert out_of_range_count <= 0.01 * 2 * len(rows)
