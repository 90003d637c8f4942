"""K-means clustering of tickers by their reaction to the five event categories."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    sqrt,
    when,
    zip_with,
)

from marketwake import config
from marketwake.operators.marts import as_percent, build_category_returns
from marketwake.operators.ranking import add_row_numbers
from marketwake.warehouse import open_warehouse
from marketwake.workspace import run_concurrently, materialize

NUM_INITS = 3
MAX_INITS = 21


def ticker_reaction_clusters(
    spark: SparkSession,
    input_dir: str,
    *,
    clusters: int = 6,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Cluster tickers by their `profile`: the mean return, in percent, per top event category."""
    warehouse = open_warehouse(spark, input_dir, today)
    category_means = [
        coalesce(
            as_percent(
                avg(when(col("top_event_category") == category, col("log_return")))
            ),
            lit(0),
        )
        for category in config.EVENT_CATEGORIES
    ]
    returns_by_ticker = build_category_returns(
        warehouse.bars(), warehouse.conflict_fact()
    ).groupBy("ticker")
    return cluster_profiles(
        returns_by_ticker.agg(array(*category_means).alias("profile")), clusters
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add each ticker's k-means `cluster` and its Euclidean `distance` to the cluster centroid."""
    points = materialize(profiles).withColumn(
        "point", col("profile").cast("array<double>")
    )
    distinct_profiles = points.select("profile").distinct()
    if distinct_profiles.limit(clusters + 1).count() <= clusters:
        assignments = points.join(
            add_row_numbers(distinct_profiles, ["profile"], "cluster", start=0),
            "profile",
        )
    else:
        assignments = _fit_best_k_means(
            points.withColumn("features", array_to_vector("point")), clusters
        )

    centroid = array(
        *(avg(col("point")[axis]) for axis in range(len(config.EVENT_CATEGORIES)))
    )
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = zip_with("point", "centre", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "cluster").select(
        "ticker", "profile", col("cluster").cast("int"), distance.alias("distance")
    )


def _fit_best_k_means(points: DataFrame, clusters: int) -> DataFrame:
    """Fit k-means with several seeds and assign points using the lowest-cost model that has no empty cluster."""
    for first_seed in range(0, MAX_INITS, NUM_INITS):
        fit_tasks = [
            partial(
                KMeans(
                    k=clusters,
                    seed=seed,
                    maxIter=300,
                    tol=1e-3,
                    predictionCol="cluster",
                ).fit,
                points,
            )
            for seed in range(first_seed, first_seed + NUM_INITS)
        ]
        valid_models = [
            model
            for model in run_concurrently(points.sparkSession, *fit_tasks)
            if all(model.summary.clusterSizes)
        ]
        if valid_models:
            return min(
                valid_models, key=lambda model: model.summary.trainingCost
            ).transform(points)
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_INITS} starts")
