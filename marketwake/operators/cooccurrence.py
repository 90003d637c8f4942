"""Analyse the actor co-occurrence graph without enumerating the pairs in large groups.

A group (`cast` in column names) is the set of actors in an event. A group of k actors produces k*(k-1) directed
edges, so these operators work on its k membership rows instead.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from marketwake.functions.events import distinct_actors
from marketwake.operators.graph import connected_components
from marketwake.operators.sizing import estimate_task_count
from marketwake.workspace import cached, materialize

BITS_PER_WORD = 64
MEMBERSHIPS_PER_SHARD = 200_000
# Every broadcast is first collected on the driver, so this caps the total rank rows broadcast across all iterations.
MAX_BROADCAST_RANKS = 1_000_000
MAX_PAIRWISE_GROUP_SIZE = 8
STEPS_PER_CHECK = 4


def build_group_memberships(events: DataFrame) -> DataFrame:
    """Return one row per distinct group and `actor`.

    Each row has the group's `size`, its number of `events` and the actor's index within the group (`seat`).
    """
    groups = events.groupBy(sort_array(distinct_actors()).alias("actors")).agg(
        F.min("event_id").alias("cast_id"), count("*").alias("events")
    )
    return materialize(
        groups.select(
            "cast_id",
            "events",
            size("actors").alias("size"),
            get("actors", 0).alias("first_actor"),
            posexplode("actors").alias("seat", "actor"),
        )
    )


def find_blocs(memberships: DataFrame) -> DataFrame:
    """Return each non-isolated actor's connected component (`bloc`, labelled by its minimum actor) and `bloc_size`."""
    components = materialize(
        connected_components(
            memberships.selectExpr("actor AS source", "first_actor AS target")
        )
    )
    blocs = components.groupBy("component").agg(
        F.min("node").alias("bloc"), count("*").alias("bloc_size")
    )
    return components.join(blocs, "component").select(
        col("node").alias("actor"), "bloc", "bloc_size"
    )


def count_partners(memberships: DataFrame) -> DataFrame:
    """Compute each actor's exact number of distinct co-occurring actors (`partners`) using bitmaps.

    An actor's bit position is their index in their largest group, so a large group packs into few 64-bit words. The
    count comes from the union of the bitmaps of an actor's groups; an actor in a single group needs only its size.
    """
    largest_groups = memberships.groupBy("actor").agg(
        F.max(struct("size", "cast_id", "seat")).alias("home"),
        count("*").alias("casts"),
    )
    indexed_memberships = memberships.join(largest_groups, "actor")
    word_key = struct(
        col("home.cast_id"), floor(col("home.seat") / BITS_PER_WORD).alias("row")
    )
    bit_mask = expr(f"shiftleft(1L, home.seat % {BITS_PER_WORD})")
    bitmaps = indexed_memberships.groupBy("cast_id", word_key.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    union_counts = (
        indexed_memberships.filter("casts > 1")
        .join(bitmaps, "cast_id")
        .groupBy("actor", "word")
        .agg(bit_count(bit_or("bits")).alias("actors"))
        .groupBy("actor")
        .agg((F.sum("actors") - 1).alias("partners"))
    )
    return union_counts.unionByName(
        largest_groups.filter("casts = 1").selectExpr(
            "actor", "home.size - 1 AS partners"
        )
    )


def page_rank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each non-isolated actor's weighted degree (`strength`) and weighted PageRank (`influence`, mean 1).

    Small groups are aggregated into weighted edges. An actor's inflow from a large group is the group total minus the
    actor's own contribution. Both link tables stay partitioned by actor, and each iteration joins the ranks to them.
    """
    shared_memberships = memberships.filter("size > 1")
    actors = materialize(
        shared_memberships.groupBy("actor")
        .agg(
            F.sum(col("events") * (col("size") - 1)).alias("strength"),
            ceil(count("*") / MEMBERSHIPS_PER_SHARD).alias("shards"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = materialize(
        shared_memberships.join(actors, "actor").select(
            "node", "shards", "cast_id", "size", "events"
        )
    )
    small = links.filter(col("size") <= MAX_PAIRWISE_GROUP_SIZE)
    large = links.filter(col("size") > MAX_PAIRWISE_GROUP_SIZE)
    weighted_edges = (
        small.join(small.selectExpr("cast_id", "node AS partner"), "cast_id")
        .filter("node != partner")
        .groupBy("node", "shards", "partner")
        .agg(F.sum("events").alias("events"))
    )
    num_partitions = estimate_task_count(links.sparkSession, links.count())
    num_nodes = actors.count()
    ranks_sent = 0
    ranks = actors.selectExpr(
        "node", "strength", "shards", "1d AS influence", "1d AS previous"
    )
    weights = _chebyshev_weights(damping)
    with cached(
        _partition_by_node(weighted_edges, "partner", num_partitions)
    ) as pair_links, cached(
        _partition_by_node(large, "cast_id", num_partitions)
    ) as group_links:
        # Populate the caches so that the planner knows their partitioning.
        pair_links.count()
        group_links.count()
        while True:
            for weight in islice(weights, STEPS_PER_CHECK):
                ranks_sent += num_nodes
                join_ranks = (
                    _broadcast_join_ranks
                    if ranks_sent <= MAX_BROADCAST_RANKS
                    else _shuffle_join_ranks
                )
                shares = ranks.selectExpr(
                    "node", "shards", "influence / strength AS share"
                )
                ranks = materialize(
                    _propagate_ranks(
                        ranks,
                        join_ranks(pair_links, shares),
                        join_ranks(group_links, shares),
                        damping,
                        weight,
                    )
                )
            # The remaining error is about half the change in the last iteration.
            if ranks.filter(
                f"abs(influence - previous) > {2 * tolerance} * influence"
            ).isEmpty():
                return actors.join(ranks.drop("strength"), "node").select(
                    "actor", "strength", "influence"
                )


def _partition_by_node(
    links: DataFrame, target_col: str, num_partitions: int
) -> DataFrame:
    sharded = links.select(
        "node",
        pmod(xxhash64(target_col), "shards").alias("shard"),
        target_col,
        "events",
    )
    return sharded.repartition(num_partitions, "node", "shard").sortWithinPartitions(
        "node", "shard"
    )


def _broadcast_join_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    return links.join(broadcast(ranks), "node")


def _shuffle_join_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join ranks to links with a salted join, replicating a high-degree actor's rank to each of its shards.

    The merge hint stops Spark from broadcasting ranks that look small in any single iteration.
    """
    replicated_ranks = ranks.withColumn(
        "shard", expr("explode(sequence(0, shards - 1))")
    )
    return links.join(replicated_ranks.hint("merge"), ["node", "shard"])


def _propagate_ranks(
    ranks: DataFrame,
    pair_links: DataFrame,
    group_links: DataFrame,
    damping: float,
    weight: float,
) -> DataFrame:
    """Run one PageRank iteration over pairwise and large-group links, each joined to the `share` of its `node`."""
    pair_inflows = pair_links.selectExpr("partner AS node", "events * share AS inflow")
    group_inflows = group_links.selectExpr(
        "node", "events * (sum(share) OVER (PARTITION BY cast_id) - share) AS inflow"
    )
    inflows = (
        pair_inflows.unionByName(group_inflows)
        .groupBy("node")
        .agg(F.sum("inflow").alias("inflow"))
    )
    return ranks.join(inflows.hint("merge"), "node").selectExpr(
        *("node", "strength", "shards"),
        f"{weight}d * (1 - {damping}d + {damping}d * inflow) + (1 - {weight}d) * previous AS influence",
        "influence AS previous",
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev over-relaxation weights for an undirected graph.

    At damping 0.85, the error shrinks by a factor of 0.56 per iteration instead of 0.85.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
