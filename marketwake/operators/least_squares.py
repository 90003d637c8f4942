"""Grouped linear regression. Spark aggregates each group's moments into one row, then solves each row independently."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from marketwake.workspace import materialize

DEPENDENCE_TOLERANCE = 1e-11
HUBER_TOLERANCE = 1e-12
BROADCAST_GROUPS = 100_000
NUM_SALTS = 64
HUBER_MAX_PASSES = 200


def cell(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of a symmetric matrix."""
    return f"m{min(i, j)}_{max(i, j)}"


def upper_triangle(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def solve_normal_equations(moments: DataFrame, scales: Sequence[Column]) -> DataFrame:
    """Solve each row's normal equations with the sweep operator (Goodnight, 1979).

    The `cell` columns hold the cross products of k regressors and, at index k, the response. In the result, cell(i, k)
    is a coefficient, cell(k, k) is the residual sum of squares, and the others are the negated inverse of X'X.
    `full_rank` is false if a regressor is nearly collinear with earlier ones, meaning that its pivot is negligible
    relative to its sum of squares in `scales`.
    """
    cells = upper_triangle(len(scales) + 1)
    swept = moments.withColumns({"_scales": array(*scales), "full_rank": lit(True)})
    for k in range(len(scales)):
        pivot = cell(k, k)
        updates = {
            "full_rank": f"full_rank AND {pivot} > {DEPENDENCE_TOLERANCE} * _scales[{k}]"
        }
        for i, j in cells:
            if i == j == k:
                updates[pivot] = f"try_divide(-1d, {pivot})"
            elif k in (i, j):
                updates[cell(i, j)] = f"try_divide({cell(i, j)}, {pivot})"
            else:
                updates[cell(i, j)] = (
                    f"{cell(i, j)} - try_divide({cell(i, k)} * {cell(k, j)}, {pivot})"
                )
        swept = swept.withColumns(
            {name: expr(formula) for name, formula in updates.items()}
        )
    return swept.drop("_scales")


def fit_huber_lines(
    points: DataFrame, groups: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Fit a Huber regression of `y` on `x` per group, adding `intercept`, `slope` and mean `loss` to `groups`.

    Each iteration runs one aggregation over the points of the unconverged groups, then takes a Newton step in which
    the reweighted curvature of outliers is scaled by `damping`. At damping 1 the step cannot increase the loss.
    Damping decreases after an accepted step and increases after a rejected one.
    """
    residual = col("y") - col("intercept") - col("slope") * col("x")
    clipped_residual = greatest(least(residual, lit(threshold)), lit(-threshold))
    is_inlier = F.abs(residual) <= threshold
    curvature = {
        "near": is_inlier.cast("double"),
        "far": when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)),
    }
    powers = [lit(1.0), col("x"), col("x") * col("x")]
    trial_stats = struct(
        avg(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
        *(F.max(name).alias(name) for name in ("intercept", "slope")),
        *(avg(clipped_residual * powers[n]).alias(f"pull{n}") for n in range(2)),
        *(
            avg(weight * powers[n]).alias(f"{name}{n}")
            for name, weight in curvature.items()
            for n in range(3)
        ),
    )

    initial_state = {
        "intercept": lit(0.0),
        "slope": lit(0.0),
        "damping": lit(1.0),
        "done": lit(False),
    }
    fits = materialize(groups.withColumns(initial_state)).withColumn("best", lit(None))
    # The points are heavily skewed towards a few groups, so broadcast or salt instead of shuffling on the key alone.
    can_broadcast = fits.count() <= BROADCAST_GROUPS
    salted = points.withColumn("_salt", pmod(F.hash("x", "y"), lit(NUM_SALTS)))
    for iteration in range(HUBER_MAX_PASSES):
        unconverged = fits.filter("NOT done").select(key, "intercept", "slope")
        replicated = unconverged.withColumn(
            "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        )
        joined = (
            points.join(broadcast(unconverged), key)
            if can_broadcast
            else salted.join(replicated, [key, "_salt"])
        )
        trials = joined.groupBy(key).agg(trial_stats.alias("trial"))
        improved = expr("trial.loss < best.loss") if iteration else lit(True)
        fits = materialize(
            _next_huber_iterate(
                fits.join(trials, key, "left").withColumn("improved", improved)
            )
        )
        if fits.filter("NOT done").isEmpty():
            return fits.select(
                *groups.columns, "best.intercept", "best.slope", "best.loss"
            )
    raise RuntimeError(f"the robust fit did not converge in {HUBER_MAX_PASSES} passes")


def _next_huber_iterate(fits: DataFrame) -> DataFrame:
    steps = [
        {
            "best": "if(improved, trial, best)",
            "done": "done OR (NOT improved AND damping = 1)",
            "damping": "if(improved, damping / 20, least(damping * 8, 1))",
        },
        {f"h{n}": f"best.near{n} + damping * best.far{n}" for n in range(3)},
        {
            "step0": "try_divide(h2 * best.pull0 - h1 * best.pull1, h0 * h2 - h1 * h1)",
            "step1": "try_divide(h0 * best.pull1 - h1 * best.pull0, h0 * h2 - h1 * h1)",
        },
        {
            "intercept": "best.intercept + step0",
            "slope": "best.slope + step1",
            "done": f"done OR coalesce(step0 * best.pull0 + step1 * best.pull1 <= {HUBER_TOLERANCE} * best.loss, true)",
        },
    ]
    output_columns = fits.drop("trial", "improved").columns
    for step in steps:
        fits = fits.withColumns({name: expr(formula) for name, formula in step.items()})
    return fits.select(*output_columns)
