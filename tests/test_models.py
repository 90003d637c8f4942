"""Evaluate models on held-out data, against brute-force results, or on synthetic data with known ground truth."""

import subprocess
import sys
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from marketwake import config
from marketwake.models import (
    anomalies,
    bootstrap,
    clusters,
    event_text,
    factors,
    garch,
    large_moves,
    peers,
    regimes,
)
from marketwake.models.registry import load_model
from marketwake.models.return_matrix import get_benchmark_dates, align_series_to_grid
from tests.builders import (
    day,
    make_price_fetch,
    make_df,
    make_instrument,
    news,
    collect_tuples,
)

WEEKDAYS = [timestamp.date() for timestamp in pd.bdate_range("2025-01-06", periods=80)]
CONFLICT_DAYS_SCHEMA = "event_date date, max_severity tinyint"


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def close_pairs(matrix):
    correlations = (
        matrix[matrix.nunique(axis=1) > 1].T.corr().rename_axis(index=None).stack()
    )
    return {
        pair: correlation
        for pair, correlation in correlations.items()
        if pair[0] < pair[1] and correlation >= 0.9
    }


def build_return_matrix(market):
    pivoted = market.returns.pivot(
        index="ticker", columns="trade_date", values="log_return"
    )
    aligned = pivoted.loc[:, pivoted.loc[config.MARKET_BENCHMARK].notna()]
    return aligned[aligned.count(axis=1) >= 60].fillna(0)


def test_executor_functions_unpickle_without_package_installed():
    helpers = [
        bootstrap._bootstrap_interval,
        garch.fit_garch,
        peers._normalize_and_hash,
        regimes._label_regimes,
    ]
    worker_script = "import pickle, sys; sys.modules['marketwake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(helpers),
        check=True,
        timeout=120,
    )


def test_category_classifier_beats_majority_baseline_and_saved_model_scores_new_events(
    spark, market, lake
):
    scored = event_text.event_category_classifier(
        spark, market.dir, lake.root
    ).toPandas()
    labelled = scored.dropna(subset="label")
    accuracy = (labelled["label"] == labelled["predicted_category"]).mean()
    assert accuracy >= labelled["label"].value_counts(normalize=True).max() + 0.25
    assert scored["predicted_category"].isin(config.EVENT_CATEGORIES).all()
    assert scored["confidence"].between(0.2, 1).all()
    assert lake.last_report("models/event_category")["accuracy"] == pytest.approx(
        accuracy
    )

    texts = ["Exports BANNED", "exports banned", None]
    new_events_df = make_df(
        spark,
        "news_events",
        [news(i, "2026-08-01", summary=text) for i, text in enumerate(texts)],
    )
    upper_row, lower_row, null_row = collect_tuples(
        event_text.score_categories(load_model(lake, "event_category"), new_events_df)
    )
    assert upper_row[1:] == lower_row[1:] and null_row[2] in config.EVENT_CATEGORIES


def test_severity_model_halves_mse_of_mean_baseline(spark, market, lake):
    scored = event_text.event_severity_model(spark, market.dir, lake.root).toPandas()
    mse = ((scored["label"] - scored["predicted_severity"]) ** 2).mean()
    assert (
        scored["predicted_severity"].between(1, 5).all()
        and mse <= scored["label"].var(ddof=0) / 2
    )
    assert lake.last_report("models/event_severity")["squared_error"] == pytest.approx(
        mse
    )
    assert lake.last_report("models/event_severity")["converged"]
    rescored = event_text.event_severity_model(
        spark, market.dir, lake.root, retrain=False
    ).toPandas()
    assert (
        rescored.set_index("event_id")
        .sort_index()
        .equals(scored.set_index("event_id").sort_index())
    )


def test_large_move_auc_is_comparable_to_recent_volatility_baseline(
    spark, market, lake
):
    bars = market.returns.sort_values("trade_date")
    recent_volatility = (
        bars["log_return"]
        .abs()
        .groupby(bars["ticker"])
        .transform(lambda abs_returns: abs_returns.rolling(20).mean().shift())
    )
    held_out = bars.assign(recent=recent_volatility).query(
        "trade_date >= '2026-03-01' and recent == recent"
    )
    held_out = held_out.sort_values(["ticker", "trade_date"], ignore_index=True)
    scored = (
        large_moves.large_move_forecast(spark, market.dir, lake.root)
        .orderBy("ticker", "trade_date")
        .toPandas()
    )
    labels = held_out["log_return"].abs() >= 0.03
    assert (
        scored["large_move"].equals(labels)
        and scored["probability"].between(0, 1).all()
    )
    assert (
        compute_roc_auc(scored["probability"], labels)
        >= compute_roc_auc(held_out["recent"], labels) - 0.02
    )


def test_move_features_do_not_leak_same_day_data(spark):
    def build_last_bar_features(last_return, last_severity):
        log_returns = [0.01] * 20 + [last_return]
        panel_df = make_df(
            spark,
            "trade_date date, log_return double",
            list(zip(WEEKDAYS, log_returns)),
        )
        conflict_df = make_df(
            spark,
            CONFLICT_DAYS_SCHEMA,
            [(WEEKDAYS[20] - timedelta(1), 3), (WEEKDAYS[20], last_severity)],
        )
        examples_df = large_moves.build_move_examples(
            panel_df.withColumn("ticker", lit("AAA")), conflict_df
        )
        return collect_tuples(examples_df, *large_moves.FEATURES)

    assert build_last_bar_features(0.0, 0) == build_last_bar_features(0.5, 5) != []


def test_approx_correlated_tickers_has_no_false_positives_and_high_recall(
    spark, market
):
    exact_pairs = close_pairs(build_return_matrix(market))
    approx_pairs = collect_tuples(peers.approx_correlated_tickers(spark, market.dir))
    assert (
        len({row[:2] for row in approx_pairs})
        == len(approx_pairs)
        >= 0.9 * len(exact_pairs)
        > 0
    )
    assert [correlation for *_, correlation in approx_pairs] == pytest.approx(
        [exact_pairs[a, b] for a, b, _ in approx_pairs]
    )


def test_skewed_bucket_is_tiled_without_missing_or_duplicate_pairs(spark):
    rng = np.random.default_rng(7)
    matrix = pd.DataFrame(
        rng.normal(size=(30, 80)), [f"T{i:02d}" for i in range(29)] + ["ZMKT"], WEEKDAYS
    )
    matrix.iloc[:12], matrix.iloc[12] = matrix.iloc[0].to_numpy(), 0.01
    bars = [(*key, value) for key, value in matrix.stack().items()]
    panel_df = make_df(spark, "ticker string, trade_date date, log_return double", bars)
    grid = get_benchmark_dates(panel_df)
    pairs_df = peers.find_correlated_pairs(
        grid, align_series_to_grid(panel_df, grid), 0.9, 0.01, tile_size=4
    )
    assert collect_tuples(pairs_df, "ticker_a", "ticker_b") == sorted(
        close_pairs(matrix)
    )


def test_factors_match_leading_singular_vectors(spark, market):
    _, singular_values, vectors = np.linalg.svd(build_return_matrix(market))
    by_factor = (
        factors.return_factors(spark, market.dir)
        .toPandas()
        .sort_values("trade_date")
        .groupby("factor")
    )
    assert list(by_factor.groups) == [1, 2, 3]
    for (_, rows), singular_value, vector in zip(by_factor, singular_values, vectors):
        np.testing.assert_allclose(
            rows["score"], vector * np.sign(vector[np.abs(vector).argmax()]), atol=1e-8
        )
        np.testing.assert_allclose(rows["singular_value"], singular_value)
        np.testing.assert_allclose(
            rows["explained_share"], singular_value**2 / (singular_values**2).sum()
        )


def test_clusters_have_low_inertia_and_assign_tickers_to_nearest_centroid(
    spark, market
):
    impact = market.twin("mart_category_impact").df()
    mean_returns = impact.pivot(
        index="ticker", columns="top_event_category", values="avg_stock_return_pct"
    )
    assignments = collect_tuples(clusters.ticker_reaction_clusters(spark, market.dir))
    tickers, profiles, labels, distances = map(np.array, zip(*assignments))
    points = profiles.astype(float)
    assert tickers.tolist() == mean_returns.index.tolist() and set(labels) == set(
        range(6)
    )
    np.testing.assert_allclose(
        points, mean_returns[list(config.EVENT_CATEGORIES)].fillna(0)
    )
    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(6)
        ]
    )
    np.testing.assert_allclose(distances, centroid_distances.min(axis=0), atol=1e-12)
    assert (distances**2).sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [("A", [1.0] * 5), ("B", [1.0] * 5), ("C", [2.0] * 5)]
    a, b, c = collect_tuples(
        clusters.cluster_profiles(
            make_df(spark, "ticker string, profile array<double>", rows), 6
        )
    )
    assert a[2:] == b[2:] and {a[2:], c[2:]} == {(0, 0.0), (1, 0.0)}


def test_fit_regimes_detects_injected_crises_and_none_in_calm_data():
    is_crisis = np.repeat([False, True, False, True, False], [100, 25, 120, 15, 60])
    stress = (
        np.random.default_rng(8).normal(size=(len(is_crisis), 3))
        + 1.5 * is_crisis[:, None]
    )
    assert (
        (regimes.fit_regimes(stress).crisis_probability > 0.5) == is_crisis
    ).mean() >= 0.97
    for calm_series in (stress[~is_crisis], np.ones((5, 3)), np.ones((1, 3))):
        assert not regimes.fit_regimes(calm_series).crisis_probability.any()
    assert (
        regimes.fit_regimes(stress).converged
        and not regimes.fit_regimes(stress, max_passes=1).converged
    )


def test_regimes_report_unclipped_means_for_large_moves(spark, feeds):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA"), make_instrument(2, "BBB")])
    for fetch_id, (symbol, log_return) in enumerate({"AAA": -0.2, "BBB": 0.1}.items()):
        closes = {"2025-01-06": 1.0, "2025-01-07": np.exp(log_return)}
        feeds.deliver(
            "price_bars", make_price_fetch(fetch_id, symbol, "2025-01-08", closes)
        )
    [means] = collect_tuples(
        regimes.market_regimes(spark, feeds.dir), "subsector_return", "mean_move"
    )
    assert means == pytest.approx((-0.05, 0.15))


def test_severity_model_reports_non_convergence(spark, made_up, lake):
    event_text.event_severity_model(spark, made_up.dir, lake.root, max_iterations=2)
    assert lake.last_report("models/event_severity")["converged"] is False


def test_crisis_days_have_higher_volatility_and_severity(spark, market):
    daily = regimes.market_regimes(spark, market.dir).toPandas()
    assert len(daily) == market.returns.groupby(["subsector", "trade_date"]).ngroups
    assert (
        daily["crisis_probability"].between(0, 1).all()
        and 0.05 < (daily["regime"] == "crisis").mean() < 0.5
    )
    subsector_max = daily.groupby("subsector")[["mean_move", "max_severity"]].transform(
        "max"
    )
    has_severe_event = subsector_max["max_severity"] >= config.SEVERE
    has_price_moves = subsector_max["mean_move"] > 0
    assert (daily[~has_severe_event]["regime"] == "calm").all()
    # A vendor error on a calm day inflates that day's unclipped mean, so take the median across days.
    aggregations = {
        "mean_move": "median",
        "median_move": "mean",
        "max_severity": "mean",
    }
    regime_stats = (
        daily[has_severe_event & has_price_moves]
        .groupby(["regime", "subsector"])
        .agg(aggregations)
    )
    assert daily["converged"].all()
    assert (regime_stats.loc["crisis"] > regime_stats.loc["calm"]).all(axis=None)


def test_score_bars_distinguishes_vendor_errors_from_event_moves(spark):
    log_returns = np.random.default_rng(9).uniform(-0.01, 0.01, 80)
    log_returns[[10, 11, 30, 50, 60]] = 2.3, -2.3, -0.12, 0.15, -0.1
    closes = 100 * np.exp(log_returns.cumsum())
    bars = [
        (
            "AAA",
            trade_date,
            close,
            close * (0.9 if i == 20 else 1.01),
            close * 0.99,
            close,
            1000,
            log_return,
            -0.08 * (i == 60),
        )
        for i, (trade_date, close, log_return) in enumerate(
            zip(WEEKDAYS, closes, log_returns)
        )
    ]
    schema = """ticker string, trade_date date, open double, high double, low double, close double, volume bigint,
                log_return double, market_return double"""
    scored_df = anomalies.score_bars(
        make_df(spark, schema, bars),
        make_df(spark, CONFLICT_DAYS_SCHEMA, [(day("2025-02-15"), 5)]),
        5,
    )
    flagged_rows = collect_tuples(
        scored_df.where("verdict != 'normal'"),
        "trade_date",
        "verdict",
        "anomaly_score >= 5",
    )
    expected_verdicts = {
        10: "vendor_error",
        20: "vendor_error",
        30: "event_move",
        50: "unexplained",
        60: "market_move",
    }
    assert flagged_rows == [
        (WEEKDAYS[i], verdict, True) for i, verdict in expected_verdicts.items()
    ]


def test_anomaly_job_detects_vendor_errors_injected_into_feeds(spark, feeds):
    log_returns = np.random.default_rng(10).uniform(-0.01, 0.01, 80)
    log_returns[50] = -0.15
    bars = make_price_fetch(
        1,
        "AAA",
        "2025-05-01",
        dict(zip(map(str, WEEKDAYS), 100 * np.exp(log_returns.cumsum()))),
    )
    bars[10]["adj_close"] *= 3
    bars[20] |= {
        column: bars[20][column] * 100
        for column in ("open", "high", "low", "close", "adj_close")
    }
    bars[30]["open"], bars[40]["volume"] = None, -5
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    feeds.deliver("price_bars", bars)
    feeds.deliver("news_events", [news(1, str(WEEKDAYS[50]), 5)])
    flagged_df = anomalies.bar_anomaly_scores(spark, feeds.dir).where(
        "verdict != 'normal'"
    )
    expected = {
        10: "jump_not_in_close",
        20: "jump_undone",
        30: "missing_price",
        40: "negative_volume",
        50: "severe_event",
    }
    assert collect_tuples(flagged_df, "trade_date", "evidence") == [
        (WEEKDAYS[i], evidence) for i, evidence in expected.items()
    ]
