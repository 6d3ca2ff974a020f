"""Skew-tolerant joins: size-checked broadcasts and temporal joins on key and time slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.columns import timestamped_value
from crosswake.functions.times import (
    HOUR_S,
    buckets_covering,
    add_seconds,
    seconds_between,
    time_bucket,
)
from crosswake.sources.scratch import materialize

# Assumes rows of a few numeric columns, which keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``max_rows``; otherwise return ``df`` as is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare an aggregate for joining back to its source rows, which may have skewed keys.

    A small aggregate is broadcast. Materializing a large one gives it its own shuffle, which adaptive query
    execution (AQE) needs in order to split a skewed partition.
    """
    return broadcast_if_small(materialize(df))


def explode_time_slices(time_col: str, window_s: int) -> Column:
    """Generate one row per time slice of length ``window_s`` that overlaps ``time_col`` +/- ``window_s``."""
    period = add_seconds(time_col, -window_s), add_seconds(time_col, window_s)
    return F.explode(buckets_covering(*period, window_s))


def join_reports_in_window(
    anchors: DataFrame, reports: DataFrame, time_col: str, window_s: int
) -> DataFrame:
    """Join each anchor to its vessel's reports within ``window_s`` whole seconds of ``time_col``.

    Adds ``offset_s``, the report time minus the anchor time.
    """
    return (
        anchors.withColumn("slice", explode_time_slices(time_col, window_s))
        .join(
            reports.withColumn("slice", time_bucket("reported_at", window_s)),
            ["mmsi", "slice"],
        )
        .withColumn("offset_s", seconds_between(time_col, "reported_at"))
        .filter(F.abs("offset_s") <= window_s)
        .drop("slice")
    )


def prefilter_by_anchors(
    reports: DataFrame, anchors: DataFrame, time_col: str, window_s: int
) -> DataFrame:
    """Prune reports to the whole time slices that ``join_reports_in_window`` could match, before costlier steps."""
    anchor_slices = broadcast_if_small(
        anchors.select("mmsi", explode_time_slices(time_col, window_s).alias("slice"))
    )
    sliced_reports = reports.withColumn("slice", time_bucket("reported_at", window_s))
    return sliced_reports.join(anchor_slices, ["mmsi", "slice"], "left_semi").drop(
        "slice"
    )


def join_as_of(
    anchors: DataFrame,
    facts: DataFrame,
    anchor_time_col: str,
    fact_time_col: str,
    **values: Column,
) -> DataFrame:
    """Join each anchor to its vessel's facts as of ``anchor_time_col``, with unlimited lookback.

    Each entry in ``values`` maps an output column name to an expression on ``facts``. The column holds the latest
    non-null value at or before the anchor time, or null if there is none. Ties resolve to the greatest value.
    """
    fact_rows = (
        facts.dropna(subset=["mmsi", fact_time_col])
        .groupBy("mmsi", F.col(fact_time_col).alias("at"))
        .agg(
            *(
                F.max(timestamped_value(value, fact_time_col)).alias(name)
                for name, value in values.items()
            )
        )
    )
    anchor_rows = anchors.select(
        "mmsi",
        F.col(anchor_time_col).alias("at"),
        F.struct(*anchors.columns).alias("anchor"),
    )
    timeline = fact_rows.unionByName(anchor_rows, allowMissingColumns=True).withColumn(
        "slice", time_bucket("at", HOUR_S)
    )

    running_window = Window.partitionBy("mmsi", "slice").orderBy("at")
    prior_slices_window = (
        Window.partitionBy("mmsi")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = timeline.groupBy("mmsi", "slice").agg(
        *(
            F.max(F.max(name)).over(prior_slices_window).alias(f"carried_{name}")
            for name in values
        )
    )
    return (
        timeline.withColumns(
            {name: F.max(name).over(running_window) for name in values}
        )
        .filter(F.isnotnull("anchor"))
        .join(carried_values, ["mmsi", "slice"], "left")
        .select(
            "anchor.*",
            *(
                F.coalesce(name, f"carried_{name}")["value"].alias(name)
                for name in values
            ),
        )
    )
