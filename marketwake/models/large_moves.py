"""Logistic regression for the probability that a ticker's next bar is a large move."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    lag,
    lit,
    log,
    row_number,
    try_divide,
)

from marketwake import config
from marketwake.models.registry import DEFAULT_HOLDOUT_START, load_model, save_model
from marketwake.operators.conflict import recent_severity
from marketwake.operators.series import ticker_window
from marketwake.storage.lake import Lake
from marketwake.warehouse import open_warehouse
from marketwake.workspace import materialize

LARGE_MOVE_THRESHOLD = 0.03
MIN_HISTORY = 20
# Absolute returns are compressed logarithmically above roughly this scale, so one bad bar cannot dominate the means.
SIZE_SCALE = 0.03
SIZE_FLOOR = 0.001
FEATURES = ["week_size", "month_size", "usual_size", "recent_severity"]


def large_move_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = DEFAULT_HOLDOUT_START,
    retrain: bool = True,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Score bars from `holdout_start` on, using a model trained on earlier bars or the one saved in the lake."""
    lake = Lake(spark, output_dir)
    warehouse = open_warehouse(spark, input_dir, today)
    examples = materialize(
        build_move_examples(warehouse.panel(), warehouse.conflict_days())
    )
    is_holdout = col("trade_date") >= holdout_start
    if not retrain:
        return score_moves(load_model(lake, "large_move"), examples.filter(is_holdout))

    model = fit_move_model(examples.filter(~is_holdout))
    predictions = score_moves(model, examples.filter(is_holdout))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        _with_label(predictions)
    )
    save_model(lake, "large_move", model, area_under_roc=roc_auc)
    return predictions


def build_move_examples(panel: DataFrame, conflict_days: DataFrame) -> DataFrame:
    """Build the `large_move` label and features for each bar with enough history. Features use only prior days."""
    window = ticker_window()
    move_size = SIZE_SCALE * asinh(F.abs("log_return").cast("double") / SIZE_SCALE)
    running_total = F.sum(move_size).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trailing_means = {
        "week_size": (col("total") - lag("total", 5).over(window)) / 5,
        "month_size": (col("total") - lag("total", MIN_HISTORY).over(window))
        / MIN_HISTORY,
        "usual_size": try_divide("total", "history"),
    }
    return (
        panel.dropna(subset="log_return")
        .withColumns(
            {
                "total": coalesce(running_total, lit(0.0)),
                "history": row_number().over(window) - 1,
            }
        )
        .withColumns(
            {name: log(mean + SIZE_FLOOR) for name, mean in trailing_means.items()}
        )
        .filter(col("history") >= MIN_HISTORY)
        .join(recent_severity(conflict_days, first=3, last=1), "trade_date", "left")
        .fillna({"recent_severity": 0})
        .select(
            "ticker",
            "trade_date",
            (F.abs("log_return") >= LARGE_MOVE_THRESHOLD).alias("large_move"),
            *FEATURES,
        )
    )


def fit_move_model(examples: DataFrame) -> PipelineModel:
    # Add-one smoothing keeps the coefficients finite when the training data has only one class or is empty.
    smoothing_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", *[f"ln({LARGE_MOVE_THRESHOLD})"] * 3, "0"
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=1e-4, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        _with_label(examples).select("label", *FEATURES).union(smoothing_rows)
    )


def score_moves(model: PipelineModel, examples: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(examples).select(
        "ticker", "trade_date", "large_move", probability
    )


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", col("large_move").cast("double"))
