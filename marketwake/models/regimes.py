"""Calm and crisis regime detection with a two-state hidden Markov model (HMM)."""

from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, lit, percentile_approx

from marketwake import config
from marketwake.operators.conflict import select_by_trade_date
from marketwake.warehouse import open_warehouse

REGIME_SCHEMA = """
    subsector string, trade_date date, tickers bigint, subsector_return double, mean_move double, median_move double,
    brent_return double, max_severity tinyint, crisis_probability double, converged boolean"""

MOVE_FLOOR = 0.002
# Minimum within-state share of a signal's variance, so the few discrete severity levels cannot define a state alone.
VARIANCE_FLOOR = 0.5
# Pseudocounts added to the observed daily transitions, reflecting the prior that regimes are persistent.
TRANSITION_PRIOR = np.array([[19.0, 1.0], [2.0, 8.0]])
MAX_PASSES, TOLERANCE = 500, 1e-4


def market_regimes(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Label each subsector's days 'calm' or 'crisis' from its absolute returns, those of Brent, and event severity.

    Spark aggregates the bars to one row per subsector and day, then fits an HMM to each subsector's short series.
    The fit uses the median absolute return, so one bad bar cannot trigger a crisis. `converged` reports convergence.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    log_return = col("log_return").cast("double")
    return (
        warehouse.panel(brent=True)
        .dropna(subset="log_return")
        .groupBy("subsector", "trade_date")
        .agg(
            count("*").alias("tickers"),
            avg(log_return).alias("subsector_return"),
            avg(F.abs(log_return)).alias("mean_move"),
            percentile_approx(F.abs(log_return), 0.5).alias("median_move"),
            F.max("brent_return").cast("double").alias("brent_return"),
        )
        .join(
            select_by_trade_date(warehouse.conflict_days(), "max_severity"),
            "trade_date",
            "left",
        )
        .fillna({"max_severity": 0})
        .withColumn("severity", least("max_severity", lit(config.EXTREME)))
        .groupBy("subsector")
        .applyInPandas(_label_regimes, REGIME_SCHEMA)
        .withColumn("regime", expr("if(crisis_probability > 0.5, 'crisis', 'calm')"))
    )


class RegimeFit(NamedTuple):
    crisis_probability: np.ndarray
    converged: bool


def fit_regimes(stress_signals: np.ndarray, max_passes: int = MAX_PASSES) -> RegimeFit:
    """Fit a two-state Gaussian HMM to a day-by-signal matrix with Baum-Welch; higher signal values indicate crisis.

    Two states can split any series, so all days are labelled calm unless the fit beats a one-state model on BIC.
    """
    signals = stress_signals[:, np.ptp(stress_signals, axis=0) > 1e-9]
    num_days, num_signals = signals.shape
    if not num_signals:
        return RegimeFit(np.zeros(num_days), True)
    signals = (signals - signals.mean(axis=0)) / signals.std(axis=0)
    stress_level = signals.mean(axis=1)
    initial_crisis_prob = np.where(
        stress_level > np.quantile(stress_level, 0.8), 0.9, 0.1
    )
    posteriors = np.column_stack([1 - initial_crisis_prob, initial_crisis_prob])
    transitions = np.zeros((2, 2))
    for _ in range(max_passes):
        means = posteriors.T @ signals / (posteriors.sum(axis=0)[:, None] + 1e-9)
        squared_diffs = (signals[:, None, :] - means) ** 2
        variances = np.maximum(
            (posteriors[:, :, None] * squared_diffs).sum(axis=1).mean(axis=0),
            VARIANCE_FLOOR,
        )
        counts = transitions + TRANSITION_PRIOR
        previous_posteriors = posteriors
        posteriors, transitions, log_likelihood = _forward_backward(
            -0.5 * (squared_diffs / variances + np.log(variances)).sum(axis=2),
            counts / counts.sum(axis=1, keepdims=True),
        )
        if converged := bool(
            np.abs(posteriors - previous_posteriors).max() < TOLERANCE
        ):
            break
    one_state_log_likelihood = -0.5 * signals.size
    num_extra_params = num_signals + 2
    if log_likelihood - one_state_log_likelihood <= num_extra_params / 2 * np.log(
        num_days
    ):
        return RegimeFit(np.zeros(num_days), converged)
    return RegimeFit(posteriors[:, means.sum(axis=1).argmax()], converged)


def _label_regimes(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("trade_date")
    abs_brent_return = days["brent_return"].abs()
    stress_signals = [
        np.log(days["median_move"] + MOVE_FLOOR),
        np.sqrt(abs_brent_return.fillna(abs_brent_return.mean()).fillna(0.0)),
        days["severity"],
    ]
    return days.drop(columns="severity").assign(
        **fit_regimes(np.column_stack(stress_signals))._asdict()
    )


def _forward_backward(
    log_densities: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each day's posterior state probabilities, the expected transition counts, and the log likelihood."""
    max_log_densities = log_densities.max(axis=1, keepdims=True)
    densities = np.exp(log_densities - max_log_densities)
    forward = np.empty_like(densities)
    backward = np.ones_like(densities)
    scales = np.empty(len(densities))
    state_probs = np.full(2, 0.5)
    for day, density in enumerate(densities):
        state_probs = state_probs @ transition_matrix * density
        scales[day] = state_probs.sum()
        forward[day] = state_probs = state_probs / scales[day]
    scaled_densities = densities / scales[:, None]
    for day in range(len(densities) - 2, -1, -1):
        backward[day] = transition_matrix @ (
            scaled_densities[day + 1] * backward[day + 1]
        )
    transition_counts = transition_matrix * (
        forward[:-1].T @ (scaled_densities * backward)[1:]
    )
    return (
        (forward * backward).clip(0, 1),
        transition_counts,
        np.log(scales).sum() + max_log_densities.sum(),
    )
