"""Compare the distributed model fits with NumPy reference implementations on the same data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marketwake.models import garch, regressions
from marketwake.operators.conflict import CATEGORY_SEVERITIES
from marketwake.operators.least_squares import (
    cell,
    fit_huber_lines,
    solve_normal_equations,
    upper_triangle,
)
from marketwake.operators.series import with_rolling_moments
from tests.builders import make_df, collect_tuples


def huber_loss(x, y, intercept, slope, threshold=0.02):
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).mean()


def min_huber_loss(x, y, threshold=0.02):
    weights = np.ones(len(x))
    for _ in range(500):
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = threshold / np.maximum(np.abs(y - intercept - slope * x), threshold)
    return huber_loss(x, y, intercept, slope)


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + value**2 / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_solve_normal_equations_detects_collinear_and_all_zero_regressors(spark):
    a, b, y = np.random.default_rng(5).normal(size=(3, 50))
    designs = [np.array([a, b, y]), np.array([a, 3 * a, y]), np.array([a, 0 * a, y])]
    schema = ", ".join(
        ["id int", *(f"{cell(i, j)} double" for i, j in upper_triangle(3))]
    )
    moments = [
        (n, *((design @ design.T)[pair] for pair in upper_triangle(3)))
        for n, design in enumerate(designs)
    ]
    solved_df = solve_normal_equations(
        make_df(spark, schema, moments), [col(cell(0, 0)), col(cell(1, 1))]
    )
    rows = collect_tuples(solved_df, "id", "full_rank", cell(0, 2), cell(1, 2))
    assert [row[1] for row in rows] == [True, False, False]
    assert rows[0][2:] == pytest.approx(np.linalg.lstsq(designs[0][:2].T, y)[0])


def test_rolling_variance_is_exactly_zero_for_constant_window_after_outlier(spark):
    df = make_df(
        spark,
        "trade_date int, x double",
        list(enumerate([700.12345678, 0.1, 0.1, 0.1, 0.1])),
    )
    moments_df = with_rolling_moments(
        df.withColumns({"ticker": lit("AAA"), "y": col("x")}), "x", "y", first=2, last=0
    )
    assert (
        collect_tuples(moments_df.filter("trade_date >= 3"), "n", "sxx", "sxy")
        == [(3, 0.0, 0.0)] * 2
    )


def test_signal_regression_matches_ordinary_least_squares(spark, market):
    by_ticker = (
        market.returns.query("not is_benchmark")
        .dropna(subset=["market_return", "brent_return"])
        .groupby("ticker")
    )
    rows = collect_tuples(regressions.signal_regression(spark, market.dir))
    assert len(rows) == (by_ticker.size() >= 60).sum()
    for ticker, observations, *estimates in rows:
        bars = by_ticker.get_group(ticker)
        if bars["log_return"].nunique() == 1:
            assert estimates == [None] * 7
            continue
        x = np.column_stack(
            [
                np.ones(len(bars)),
                bars[list(regressions.SIGNALS)].astype(float).fillna(0),
            ]
        )
        coefficients, [rss], *_ = np.linalg.lstsq(x, bars["log_return"])
        std_error = np.sqrt(rss / (len(bars) - 5) * np.linalg.inv(x.T @ x)[1, 1])
        r_squared = 1 - rss / bars["log_return"].var(ddof=0) / len(bars)
        assert [observations, *estimates] == pytest.approx(
            [len(bars), *coefficients, r_squared, std_error], rel=1e-7
        )


def test_panel_regression_uses_fixed_effects_and_date_clustered_standard_errors(
    spark, market
):
    bars = market.returns.dropna(subset="max_severity")
    values = bars[[*CATEGORY_SEVERITIES, "log_return"]].astype(float)
    demeaned = values - values.groupby(bars["ticker"]).transform("mean")
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(regressions.panel_event_regression(spark, market.dir))
    }
    for subsector, rows in demeaned.groupby(bars["subsector"]):
        if len(rows) < 60:
            continue
        x = rows[CATEGORY_SEVERITIES]
        y = rows["log_return"]
        xtx_inv = np.linalg.inv(x.T @ x)
        coefficients = xtx_inv @ (x.T @ y)
        scores = (
            x.mul(y - x @ coefficients, axis=0)
            .groupby(bars["trade_date"])
            .sum()
            .to_numpy()
        )
        std_errors = np.sqrt(np.diag(xtx_inv @ scores.T @ scores @ xtx_inv))
        for term, *estimates in zip(CATEGORY_SEVERITIES, coefficients, std_errors):
            assert actual.pop((subsector, term)) == pytest.approx(
                (len(rows), *estimates), rel=1e-7
            )
    assert not actual


def test_robust_oil_beta_minimizes_huber_loss(spark, market):
    by_subsector = market.returns.dropna(subset="brent_return").groupby("subsector")
    rows = collect_tuples(regressions.robust_oil_beta(spark, market.dir))
    assert len(rows) == (by_subsector.size() >= 60).sum()
    for subsector, observations, intercept, slope, loss in rows:
        x, y = (
            by_subsector.get_group(subsector)[["brent_return", "log_return"]]
            .to_numpy()
            .T
        )
        assert observations == len(x)
        assert [
            huber_loss(x, y, intercept, slope),
            min_huber_loss(x, y),
        ] == pytest.approx([loss] * 2, rel=1e-9)


@pytest.mark.parametrize("broadcast_groups", [3, 2])
def test_huber_fit_converges_when_all_points_start_as_outliers(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(
        "marketwake.operators.least_squares.BROADCAST_GROUPS", broadcast_groups
    )
    rng = np.random.default_rng(6)
    x = rng.normal(0, 0.02, 80)
    y_by_group = {
        "far": 3 - 40 * x + rng.standard_cauchy(80) * 0.05,
        "exact": 0.5 * x,
        "flat": 0 * x,
    }
    points_df = make_df(
        spark,
        "name string, x double, y double",
        [(group, *xy) for group, y in y_by_group.items() for xy in zip(x, y)],
    )
    for name, loss in collect_tuples(
        fit_huber_lines(points_df, points_df.select("name").distinct(), "name", 0.02),
        "name",
        "loss",
    ):
        assert loss <= min_huber_loss(x, y_by_group[name]) * (1 + 1e-9) + 1e-20


def test_garch_log_likelihood_is_near_grid_search_optimum(spark, market):
    returns_by_ticker = market.returns.sort_values("trade_date").groupby("ticker")[
        "log_return"
    ]
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 50), [0, *np.geomspace(0.001, 1, 50)]
    )
    rows = garch.garch_volatility(spark, market.dir).collect()
    assert (
        len(rows) == ((returns_by_ticker.size() >= 120) & returns_by_ticker.any()).sum()
    )
    for row in rows:
        returns = returns_by_ticker.get_group(row.ticker).to_numpy()
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.999
        expected = reference_garch(returns, row.alpha, row.beta)
        assert (row.log_likelihood, row.next_volatility) == pytest.approx(expected)
        log_likelihoods, _ = reference_garch(
            returns, persistence * alpha_share, persistence * (1 - alpha_share)
        )
        assert row.log_likelihood >= max(
            log_likelihoods.max() - 0.25, reference_garch(returns, 0, 0)[0] - 1e-9
        )
