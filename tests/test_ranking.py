"""Check that the ranking operators for large groups match standard window functions."""

import random

from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lag, rank

from marketwake.operators import ranking
from tests.builders import make_df, collect_tuples


def test_rank_by_size_matches_window_rank(spark):
    rng = random.Random(1)
    sizes = [
        0.0,
        0.0,
        1e-8,
        5.0,
        5.0001,
        *(rng.lognormvariate(0, 0.05) for _ in range(60)),
    ]
    df = make_df(
        spark,
        "id int, team int, size double",
        [(i, i % 3, rng.choice(sizes)) for i in range(600)],
    )
    expected_df = df.withColumn(
        "rank", rank().over(Window.partitionBy("team").orderBy(desc("size")))
    )
    actual_df = ranking.rank_by_size(df, ["team"], col("size"), "rank")
    assert collect_tuples(actual_df, "id", "rank") == collect_tuples(
        expected_df, "id", "rank"
    )


def test_with_lag_matches_window_lag_across_blocks_and_nulls(spark):
    rng = random.Random(2)
    rows = [
        (position, position % 2, rng.choice([None, 1, 2]))
        for position in rng.sample(range(-400, 400), 300)
    ]
    df = make_df(spark, "position bigint, team int, value int", rows)
    expected_df = df.withColumn(
        "before", lag("value").over(Window.partitionBy("team").orderBy("position"))
    )
    for block_widths in ([10], [4, 7]):
        actual_df = ranking.with_lag(
            df, ["team"], col("position"), block_widths, "value", "before"
        )
        assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        collect_tuples(
            ranking.add_row_numbers(
                spark.range(9000, numPartitions=n), ["id"], "key", 50
            )
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert sorted(key for _, key in single_partition_rows) == list(range(50, 9050))


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark,
        "team int, version int, value string",
        [(1, 1, None), (1, 2, "b"), (1, 3, None), (1, 3, None)],
    )
    assert collect_tuples(ranking.last_per_key(df, ["team"], ["version"])) == [
        (1, 3, None)
    ]
    assert collect_tuples(ranking.first_per_key(df, ["team"], ["version"])) == [
        (1, 1, None)
    ]
