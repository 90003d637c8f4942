"""Actor analyses: mention frequency, co-occurrence and oil returns on event days."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, count, explode, inline, lit

from marketwake.functions.events import (
    distinct_actors,
    is_known_category,
    is_significant,
)
from marketwake.operators import cooccurrence
from marketwake.operators.calendar import broadcast_daily
from marketwake.operators.oil import compute_brent_log_returns
from marketwake.sources.feeds import read_feed
from marketwake.warehouse import open_warehouse

# A frequent-items sketch of this size has a count error below 0.03% of the total items processed.
TRACKED_ACTORS = 12_000
SKETCH_ERROR = 0.0003


def actor_market_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize Brent returns on the days of each actor's significant events."""
    brent_returns = compute_brent_log_returns(
        open_warehouse(spark, input_dir).oil_prices()
    )
    return (
        read_feed(spark, input_dir, "news_events")
        .filter(is_significant())
        .select(
            explode(distinct_actors()).alias("actor"),
            col("file_date").alias("trade_date"),
            "severity",
        )
        .groupBy("actor", "trade_date")
        .agg(count("*").alias("events"), F.max("severity").alias("severity"))
        .join(broadcast_daily(brent_returns), "trade_date", "left")
        .groupBy("actor")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("event_days"),
            F.max("severity").alias("max_severity"),
            count("brent_return").alias("priced_days"),
            (avg("brent_return") * 100).alias("mean_move_pct"),
        )
    )


def actor_blocs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group actors into blocs, the connected components of the event co-occurrence graph."""
    memberships = cooccurrence.build_group_memberships(
        read_feed(spark, input_dir, "news_events")
    )
    return (
        cooccurrence.count_partners(memberships)
        .join(cooccurrence.find_blocs(memberships), "actor", "left")
        .selectExpr(
            "actor",
            "coalesce(bloc, actor) AS bloc",
            "coalesce(bloc_size, 1) AS bloc_size",
            "partners",
        )
    )


def actor_influence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the event co-occurrence graph."""
    return cooccurrence.page_rank(
        cooccurrence.build_group_memberships(read_feed(spark, input_dir, "news_events"))
    )


def approx_frequent_actors(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the actors that account for at least `min_share` of a category's mentions.

    The result may include actors just below the threshold. Each task keeps one fixed-size sketch per category, so
    individual actor rows are never shuffled.
    """
    cutoff = min_share - SKETCH_ERROR
    if cutoff < SKETCH_ERROR:
        raise ValueError(f"min_share must be at least {2 * SKETCH_ERROR}")
    top_actors = call_function(
        "approx_top_k", col("actor"), lit(math.ceil(2 / cutoff)), lit(TRACKED_ACTORS)
    )
    return (
        read_feed(spark, input_dir, "news_events")
        .filter(is_known_category(col("event_category")))
        .select("event_category", explode(distinct_actors()).alias("actor"))
        .groupBy("event_category")
        .agg(top_actors.alias("leaders"), count("*").alias("total_mentions"))
        .select(
            "event_category",
            inline("leaders").alias("actor", "mentions"),
            "total_mentions",
        )
        .filter(col("mentions") >= cutoff * col("total_mentions"))
    )
