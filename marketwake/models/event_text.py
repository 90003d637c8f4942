"""Text models that cross-check the category and severity labels assigned to events by the research model."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from marketwake import config
from marketwake.functions.events import (
    category_key,
    is_known_category,
    is_known_severity,
)
from marketwake.models.registry import DEFAULT_HOLDOUT_START, load_model, save_model
from marketwake.sources.feeds import read_feed
from marketwake.storage.lake import Lake
from marketwake.workspace import cached, materialize

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**16
MAX_ITERATIONS = 200


def event_category_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = DEFAULT_HOLDOUT_START,
    retrain: bool = True,
) -> DataFrame:
    """Train a category classifier on events before `holdout_start` and score the holdout events.

    Holdout events are scored even if their label is invalid. If `retrain` is false, use the model saved in the lake.
    """
    lake = Lake(spark, output_dir)
    train_df, holdout_df = _train_holdout_split(spark, input_dir, holdout_start)
    if not retrain:
        return score_categories(load_model(lake, "event_category"), holdout_df)

    model = fit_category_model(train_df)
    predictions = materialize(score_categories(model, holdout_df))
    metrics = predictions.selectExpr(
        "count(label) AS held_out", "avg(int(label = predicted_category)) AS accuracy"
    )
    save_model(lake, "event_category", model, **metrics.first().asDict())
    return predictions


def fit_category_model(events: DataFrame) -> PipelineModel:
    indexed = events.withColumn(
        "category_index", category_key(col("event_category")) - 1
    )
    labelled = indexed.dropna(subset="category_index").select(
        "category_index", _tokenize_event_text().alias("words")
    )
    train_df = labelled.union(
        _build_smoothing_rows(events.sparkSession, range(len(config.EVENT_CATEGORIES)))
    )
    return Pipeline(
        stages=[_build_hashing_tf(), NaiveBayes(labelCol="category_index")]
    ).fit(train_df)


def score_categories(model: PipelineModel, events: DataFrame) -> DataFrame:
    category = col("event_category")
    return model.transform(events.withColumn("words", _tokenize_event_text())).select(
        "event_id",
        when(is_known_category(category), category).alias("label"),
        lit(list(config.EVENT_CATEGORIES))[col("prediction").cast("int")].alias(
            "predicted_category"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def event_severity_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = DEFAULT_HOLDOUT_START,
    retrain: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a severity model on events before `holdout_start` and score the rest to find over- or underrated events.

    If `retrain` is false, use the model saved in the lake. The model's report records whether the fit `converged`.
    """
    lake = Lake(spark, output_dir)
    train_df, holdout_df = _train_holdout_split(spark, input_dir, holdout_start)
    if not retrain:
        return score_severities(load_model(lake, "event_severity"), holdout_df)

    model = fit_severity_model(train_df, max_iterations)
    converged = model.stages[-1].summary.totalIterations < max_iterations
    if not converged:
        log.warning(
            "the severity model did not converge in %d iterations", max_iterations
        )
    predictions = materialize(score_severities(model, holdout_df))
    metrics = predictions.selectExpr(
        "count(label) AS held_out",
        "avg(pow(label - predicted_severity, 2)) AS squared_error",
    )
    save_model(
        lake, "event_severity", model, converged=converged, **metrics.first().asDict()
    )
    return predictions


def fit_severity_model(
    events: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    labelled = events.filter(is_known_severity(col("severity"))).select(
        "severity", _severity_tokens().alias("words")
    )
    ridge = LinearRegression(
        labelCol="severity",
        regParam=0.002,
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iterations,
        tol=1e-4,
    )
    with cached(
        labelled.union(
            _build_smoothing_rows(
                events.sparkSession, range(config.ROUTINE, config.EXTREME + 1)
            )
        )
    ) as train_df:
        return Pipeline(stages=[_build_hashing_tf(), ridge]).fit(train_df)


def score_severities(model: PipelineModel, events: DataFrame) -> DataFrame:
    severity = col("severity")
    return model.transform(events.withColumn("words", _severity_tokens())).select(
        "event_id",
        when(is_known_severity(severity), severity).alias("label"),
        least(greatest("prediction", lit(config.ROUTINE)), lit(config.EXTREME)).alias(
            "predicted_severity"
        ),
    )


def _train_holdout_split(
    spark: SparkSession, input_dir: str, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    events = read_feed(spark, input_dir, "news_events")
    return events.filter(col("file_date") < holdout_start), events.filter(
        col("file_date") >= holdout_start
    )


def _build_smoothing_rows(spark: SparkSession, labels: range) -> DataFrame:
    """Build one token-free row per label (add-one smoothing), so a model fits even if some or all labels are absent."""
    return spark.range(labels.start, labels.stop, numPartitions=1).select(
        "id", array().cast("array<string>")
    )


def _tokenize_event_text() -> Column:
    """Split the full summary and description into lowercase alphanumeric tokens."""
    text = lower(concat_ws(" ", "event_summary", "description"))
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _severity_tokens() -> Column:
    tags = [
        concat(lit(f"{name}="), coalesce(name, lit("")))
        for name in ("event_category", "date_confidence")
    ]
    return concat(_tokenize_event_text(), array(*tags))


def _build_hashing_tf() -> HashingTF:
    """Build the feature hashing stage. It needs no vocabulary, so model size is independent of feed size."""
    return HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
