"""Graph analysis of encounter episodes between vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.times import HOUR_S, buckets_covering, add_seconds
from crosswake.operators.graphs import with_node_id, page_rank, with_component
from crosswake.operators.pairing import (
    PAIR_KEY,
    explode_pair_vessels,
    other_vessel_mmsi,
)
from crosswake.sources.scratch import materialize

# Maximum gap between two episodes of the same vessel for them to be linked.
LINK_TOLERANCE_S = 120


def _links(episodes: DataFrame, max_gap_s: int) -> DataFrame:
    """Build enough edges to connect all overlapping episodes without enumerating every pair.

    An episode that overlaps any earlier episode of the same vessel also overlaps the one that ends last.
    Overlapping intervals share an hour bucket, so a busy vessel's episodes can be partitioned by hour.
    """
    intervals = (
        explode_pair_vessels(episodes)
        .withColumn("open_until", add_seconds("ended_at", max_gap_s))
        .withColumn(
            "hour", F.explode(buckets_covering("started_at", "open_until", HOUR_S))
        )
    )
    preceding_window = (
        Window.partitionBy("mmsi", "hour")
        .orderBy("node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "longest", F.max(F.struct("open_until", "node")).over(preceding_window)
        )
        .filter(F.col("started_at") <= F.col("longest.open_until"))
        .select("node", F.col("longest.node").alias("earlier_node"))
    )


def find_multi_vessel_situations(
    episodes: DataFrame, max_gap_s: int = LINK_TOLERANCE_S, min_vessels: int = 3
) -> DataFrame:
    """Group episodes that share a vessel and are close in time into situations, keyed by their first episode."""
    nodes = with_node_id(
        episodes.select("started_at", *PAIR_KEY, "ended_at", "min_dist_km"),
        "started_at",
        *PAIR_KEY,
    )
    return (
        explode_pair_vessels(with_component(nodes, _links(nodes, max_gap_s)))
        .groupBy("component")
        .agg(
            F.min(F.struct("started_at", *PAIR_KEY)).alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.count_if(F.col("mmsi") == F.col("mmsi1")).alias("n_episodes"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.min("min_dist_km").alias("min_dist_km"),
        )
        .filter(F.col("n_vessels") >= min_vessels)
        .select("first.*", "ended_at", "n_episodes", "n_vessels", "min_dist_km")
    )


def centrality(episodes: DataFrame) -> DataFrame:
    """Compute each vessel's PageRank in the encounter graph, with edges weighted by episode count."""
    pair_weights = materialize(
        episodes.groupBy(*PAIR_KEY).agg(F.count("*").alias("weight"))
    )
    edges = explode_pair_vessels(pair_weights).select(
        F.col("mmsi").alias("node"), other_vessel_mmsi().alias("neighbour"), "weight"
    )
    return page_rank(edges).toDF("mmsi", "n_episodes", "centrality")
