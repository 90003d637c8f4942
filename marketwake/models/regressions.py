"""Regressions of daily returns on event signals, oil and the market."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    struct,
    var_pop,
    when,
)

from marketwake import config
from marketwake.operators.conflict import CATEGORY_SEVERITIES, select_by_trade_date
from marketwake.operators.least_squares import (
    cell,
    fit_huber_lines,
    solve_normal_equations,
    upper_triangle,
)
from marketwake.warehouse import open_warehouse
from marketwake.workspace import materialize

MIN_OBSERVATIONS = 60

# Maps each regressor in the signal regression to the output column for its coefficient.
SIGNALS = {
    "max_severity": "severity_effect",
    "hormuz_flag": "hormuz_effect",
    "brent_return": "oil_beta",
    "market_return": "market_beta",
}


def signal_regression(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Regress each stock's return on the day's severity, Hormuz flag, Brent return and market return.

    The estimates are null when the regressors are linearly dependent or the return is constant.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    variables = [*SIGNALS, "log_return"]
    y = len(SIGNALS)
    moments = (
        warehouse.panel(market=True, brent=True)
        .filter("NOT is_benchmark")
        .dropna(subset=["log_return", "market_return", "brent_return"])
        .join(
            select_by_trade_date(
                warehouse.conflict_days(), "max_severity", "hormuz_flag"
            ),
            "trade_date",
            "left",
        )
        .select("ticker", *(col(name).cast("double") for name in variables))
        .fillna(0.0)
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            when(
                F.min("log_return") < F.max("log_return"), var_pop("log_return")
            ).alias("variance"),
            *(avg(name).alias(f"mean{i}") for i, name in enumerate(variables)),
            *(
                covar_pop(variables[i], variables[j]).alias(cell(i, j))
                for i, j in upper_triangle(y + 1)
            ),
        )
        .filter(col("observations") >= MIN_OBSERVATIONS)
    )
    residual_variance = f"greatest({cell(y, y)}, 0)"
    estimates = {
        "intercept": " - ".join(
            [f"mean{y}", *(f"{cell(i, y)} * mean{i}" for i in range(y))]
        ),
        **{name: cell(i, y) for i, name in enumerate(SIGNALS.values())},
        "r_squared": f"1 - {residual_variance} / variance",
        "severity_std_error": f"sqrt(-{cell(0, 0)} * {residual_variance} / (observations - {y + 1}))",
    }
    return solve_normal_equations(
        moments, [expr(f"{cell(i, i)} + mean{i} * mean{i}") for i in range(y)]
    ).selectExpr(
        "ticker",
        "observations",
        *(
            f"if(full_rank AND variance > 0, {formula}, NULL) AS {name}"
            for name, formula in estimates.items()
        ),
    )


def panel_event_regression(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Estimate each category's severity effect per subsector, with ticker fixed effects and day-clustered errors.

    The bars are aggregated once into cross products per subsector and day. These yield both the coefficients and each
    day's score, so no second pass over the bars is needed to compute residuals.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    variables = [*CATEGORY_SEVERITIES, "log_return"]
    y = len(CATEGORY_SEVERITIES)
    terms, cells = range(y), upper_triangle(y + 1)
    by_ticker = Window.partitionBy("ticker")
    by_subsector = Window.partitionBy("subsector")
    daily_cross_products = (
        warehouse.panel()
        .dropna(subset="log_return")
        .join(
            select_by_trade_date(warehouse.conflict_days(), *CATEGORY_SEVERITIES),
            "trade_date",
        )
        .withColumn("log_return", col("log_return").cast("double"))
        .withColumns(
            {name: col(name) - avg(name).over(by_ticker) for name in variables}
        )
        .groupBy("subsector", "trade_date")
        .agg(
            count("*").alias("bars"),
            *(
                expr(f"sum({variables[i]} * {variables[j]}) AS day_{cell(i, j)}")
                for i, j in cells
            ),
        )
        .withColumns(
            {
                cell(i, j): F.sum(f"day_{cell(i, j)}").over(by_subsector)
                for i, j in cells
            }
        )
    )
    scores = {
        f"score{i}": expr(
            " - ".join(
                [
                    f"day_{cell(i, y)}",
                    *(f"day_{cell(i, j)} * {cell(j, y)}" for j in terms),
                ]
            )
        )
        for i in terms
    }
    estimates = [
        struct(
            lit(CATEGORY_SEVERITIES[i]).alias("term"),
            expr(f"max(if(full_rank, {cell(i, y)}, NULL))").alias("coefficient"),
            expr(f"sqrt(sum(if(full_rank, shift{i} * shift{i}, NULL)))").alias(
                "std_error"
            ),
        )
        for i in terms
    ]
    return (
        solve_normal_equations(daily_cross_products, [col(cell(i, i)) for i in terms])
        .withColumns(scores)
        .withColumns(
            {
                f"shift{i}": expr(" + ".join(f"{cell(i, j)} * score{j}" for j in terms))
                for i in terms
            }
        )
        .groupBy("subsector")
        .agg(F.sum("bars").alias("observations"), array(*estimates).alias("estimates"))
        .filter(col("observations") >= MIN_OBSERVATIONS)
        .select("subsector", "observations", inline("estimates"))
        .select("subsector", "term", "observations", "coefficient", "std_error")
    )


def robust_oil_beta(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.02
) -> DataFrame:
    """Estimate each subsector's beta to Brent with Huber loss, so extreme days and bad bars do not dominate."""
    paired_returns = open_warehouse(spark, input_dir).returns_with_brent()
    points = materialize(
        paired_returns.selectExpr(
            "subsector", "double(brent_return) AS x", "double(log_return) AS y"
        )
    )
    eligible_subsectors = (
        points.groupBy("subsector")
        .agg(
            count("*").alias("observations"),
            (F.min("x") < F.max("x")).alias("oil_varies"),
        )
        .filter(col("oil_varies") & (col("observations") >= MIN_OBSERVATIONS))
    )
    return fit_huber_lines(
        points, eligible_subsectors, "subsector", threshold
    ).selectExpr(
        "subsector",
        "observations",
        "intercept",
        "slope AS oil_beta",
        "loss AS mean_loss",
    )
