"""Event feed coverage after deduplicating reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    struct,
    substring,
    trunc,
    when,
)

from marketwake.functions.dates import week_start, month_label
from marketwake.functions.events import fingerprint_text, normal_name
from marketwake.operators.ranking import first_per_key, top_n_per_group
from marketwake.sources.feeds import read_feed

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def top_events_per_week(
    spark: SparkSession, input_dir: str, *, count: int = 15
) -> DataFrame:
    """Return the most severe distinct events per week. Events below severity 4 must have an exact date."""
    order_by = [-col("severity"), col("file_date"), col("event_id")]
    output_cols = [
        "event_id",
        "file_date",
        "severity",
        "event_category",
        "event_summary",
    ]
    dedup_key = struct(
        *(
            coalesce(name, lit("")).alias(name)
            for name in ("event_date", "event_summary")
        )
    )
    eligible = (
        read_feed(spark, input_dir, "news_events")
        .filter(
            "severity IN (4, 5) OR (severity BETWEEN 1 AND 3 AND date_confidence = 'exact')"
        )
        .select(
            week_start("file_date").alias("week_start"),
            dedup_key.alias("identity"),
            *output_cols,
        )
    )
    deduped = first_per_key(eligible, ["week_start", "identity"], order_by)
    return top_n_per_group(deduped, ["week_start"], order_by, count, "place").select(
        "week_start", "place", *output_cols
    )


def approx_distinct_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct event, actor and location counts per month, per year and overall.

    A single scan builds monthly HyperLogLog sketches, which are then merged for the longer periods.
    """
    is_first_row = coalesce("seat", lit(0)) == 0
    sketch_inputs = {
        "distinct_events": when(
            is_first_row, fingerprint_text(col("event_date"), col("event_summary"))
        ),
        "distinct_actors": normal_name(col("actor")),
        "distinct_locations": when(is_first_row, normal_name(col("location"))),
    }
    month = month_label("month_start")
    return (
        read_feed(spark, input_dir, "news_events")
        .select("*", posexplode_outer("actors").alias("seat", "actor"))
        .groupBy(trunc("file_date", "month").alias("month_start"))
        .agg(
            count_if(is_first_row).alias("report_count"),
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
        .withColumn("period", explode(array(month, substring(month, 1, 4), lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("report_count").alias("report_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
