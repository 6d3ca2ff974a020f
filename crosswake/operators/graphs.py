"""Connected components and PageRank on edge tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.functions.kernels import least_connected
from crosswake.sources.scratch import materialize

EDGES_PER_TASK = 250_000

# Number of PageRank iterations between convergence checks.
_CONVERGENCE_CHECK_INTERVAL = 6


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column integer edge table with its ``component``, the lowest reachable node ID.

    Each task computes local components for a bounded range of edges. Nodes shared between partitions link those
    components into a smaller graph, which is solved recursively. The closer the IDs of adjacent nodes (e.g. when
    assigned by time or location), the more the first pass shrinks the graph, regardless of path length.
    """
    edges = materialize(
        edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
    )
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    partitioned_edges = (
        edges.repartitionByRange(n_tasks, "high", "low")
        if n_tasks > 1
        else edges.coalesce(1)
    )
    local_components = materialize(
        partitioned_edges.mapInPandas(least_connected, "node bigint, component bigint")
    )
    if n_tasks == 1:
        return local_components

    parents = local_components.groupBy("node").agg(F.min("component").alias("parent"))
    component_edges = (
        local_components.join(parents, "node")
        .filter(F.col("component") != F.col("parent"))
        .drop("node")
        .distinct()
    )
    merged = connected_components(component_edges, edges_per_task).withColumnRenamed(
        "node", "parent"
    )
    return parents.join(merged, "parent", "left").select(
        "node", F.coalesce("component", "parent").alias("component")
    )


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def with_node_id(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a unique ``node`` ID increasing in sort order, materialized so that it is stable after executor loss."""
    return materialize(
        df.orderBy(*order_by).withColumn("node", F.monotonically_increasing_id())
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _rank_step(
    ranks: DataFrame, transitions: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Compute ``rank`` by one power iteration from ``last``, then extrapolate the next ``estimate`` by ``weight``."""
    is_self_loop = F.col("node") == F.col("neighbour")
    before_last = F.col("before_last")
    return (
        transitions.join(ranks, "node")
        .groupBy(F.col("neighbour").alias("node"))
        .agg(
            (F.sum(F.col("estimate") * F.col("share")) * damping + (1 - damping)).alias(
                "rank"
            ),
            F.max(F.when(is_self_loop, F.col("estimate"))).alias("last"),
            F.max(F.when(is_self_loop, F.col("last"))).alias("before_last"),
        )
        .withColumn("estimate", before_last + (F.col("rank") - before_last) * weight)
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` with its total ``weight`` and its ``rank`` (mean 1), accurate to a relative tolerance.

    ``edges`` must have ``node``, ``neighbour`` and ``weight``, with every edge in both directions. This symmetry
    allows Chebyshev acceleration, which needs about a third as many steps as power iteration. The error bound is
    guaranteed: if one more step changes no rank by more than ``tolerance * (1 - damping)``, the relative error of
    every rank is at most ``tolerance``.
    """
    totals = materialize(
        edges.groupBy("node").agg(
            F.sum("weight").alias("total"), F.count("*").alias("degree")
        )
    )
    # AQE can split a high-degree node's edges across tasks only when joining to materialized ranks.
    steps_per_check = (
        _CONVERGENCE_CHECK_INTERVAL
        if totals.filter(F.col("degree") > edges_per_task).isEmpty()
        else 1
    )
    transitions = edges.join(totals, "node").select(
        "node", "neighbour", (F.col("weight") / F.col("total")).alias("share")
    )
    # Zero-weight self-loops carry each node's last two estimates forward, which saves a join per iteration.
    self_loops = totals.select(
        "node", F.col("node").alias("neighbour"), F.lit(0.0).alias("share")
    )
    transitions = materialize(transitions.unionByName(self_loops))

    ranks = totals.select(
        "node", F.lit(1.0).alias("estimate"), F.lit(1.0).alias("last")
    )
    weights = _chebyshev_weights(damping)
    while True:
        for weight in islice(weights, steps_per_check):
            ranks = _rank_step(ranks, transitions, damping, weight)
        ranks = materialize(ranks)
        max_delta = (
            ranks.agg(F.max(F.abs(F.col("rank") - F.col("last")))).first()[0] or 0.0
        )
        if max_delta <= tolerance * (1 - damping):
            return totals.join(ranks, "node").select(
                "node", F.col("total").alias("weight"), "rank"
            )
