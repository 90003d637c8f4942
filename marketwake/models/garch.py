"""GARCH(1,1) volatility with variance targeting."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from marketwake.warehouse import open_warehouse

MIN_RETURNS = 120
MAX_PERSISTENCE = 0.999
COARSE_POINTS, FINE_POINTS, REFINEMENTS = 21, 7, 3
FIT_FIELDS = ["long_run_variance", "alpha", "beta", "log_likelihood", "next_volatility"]


def garch_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit GARCH(1,1) by maximum likelihood for each ticker with enough returns and forecast next-day volatility."""

    @pandas_udf(", ".join(f"{name} double" for name in FIT_FIELDS))
    def fit_garch_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_garch(returns) for returns in series], columns=FIT_FIELDS
        )

    bar = struct("trade_date", col("log_return").cast("double").alias("value"))
    return (
        open_warehouse(spark, input_dir)
        .panel()
        .dropna(subset="log_return")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            bool_or(col("log_return") != 0).alias("moves"),
            sort_array(collect_list(bar))["value"].alias("returns"),
        )
        .where(col("moves") & (col("observations") >= MIN_RETURNS))
        .select("ticker", "observations", fit_garch_udf("returns").alias("fit"))
        .select("ticker", "observations", "fit.*")
    )


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float, float]:
    """Fit one return series and return the values listed in `FIT_FIELDS`.

    Bad bars make the likelihood multimodal, so a grid search covers all admissible parameters and is then refined
    around the best point. The grid is denser near the boundaries, where the likelihood is steep.
    """
    squared_returns = returns * returns
    target_var = squared_returns.mean()
    centre, radius, num_points = np.array([0.5, 0.5]), 0.5, COARSE_POINTS
    for _ in range(REFINEMENTS + 1):
        beta_axis, alpha_axis = (
            np.clip(np.linspace(mid - radius, mid + radius, num_points), 0, 1)
            for mid in centre
        )
        betas = np.minimum(1 - (1 - MAX_PERSISTENCE) ** (beta_axis**2), MAX_PERSISTENCE)
        alpha_fractions = alpha_axis**2 / (alpha_axis**2 + (1 - alpha_axis) ** 2)
        alphas = np.outer(MAX_PERSISTENCE - betas, alpha_fractions) * (1 - 1e-12)
        shock_sums = _discounted_sums(squared_returns - target_var, betas)
        log_liks = np.array(
            [
                _log_likelihoods(squared_returns, target_var + np.outer(a, s[:-1]))
                for a, s in zip(alphas, shock_sums)
            ]
        )
        i, j = np.unravel_index(log_liks.argmax(), log_liks.shape)
        centre, radius, num_points = (
            np.array([beta_axis[i], alpha_axis[j]]),
            3 * radius / (num_points - 1),
            FINE_POINTS,
        )
    return (
        target_var,
        alphas[i, j],
        betas[i],
        log_liks[i, j],
        np.sqrt(target_var + alphas[i, j] * shock_sums[i, -1]),
    )


def _log_likelihoods(squared_returns: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return -0.5 * (np.log(2 * np.pi * variances) + squared_returns / variances).sum(
        axis=1
    )


def _discounted_sums(shocks: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Return the sum over k of beta**k * shocks[t - 1 - k] for each beta and each step t, up to one past the end."""
    sums = np.tile(np.concatenate(([0.0], shocks)), (len(betas), 1))
    span = 1
    while span < sums.shape[1]:
        sums[:, span:] += betas[:, None] ** span * sums[:, :-span]
        span *= 2
    return sums
