"""Detection of area visits, port calls and trips between ports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.functions.times import DAY_S, seconds_between
from crosswake.operators.cleaning import extract_position_fixes
from crosswake.operators.proximity import join_circles
from crosswake.operators.sequences import split_runs, with_previous, within_gap
from crosswake.sources.scratch import materialize

# A reporting gap longer than this ends an area visit or port call.
STAY_GAP_S = 1800
MIN_CALL_S = 600
AT_REST_BELOW_KNOTS = 1.0


def area_visits(
    reports: DataFrame, areas: DataFrame, max_gap_s: int = STAY_GAP_S
) -> DataFrame:
    """Return one row per vessel visit to an area. A visit ends at a long reporting gap or any fix outside the area."""
    area_fixes = join_circles(
        with_previous(extract_position_fixes(reports), ["mmsi"]), areas, "area_id"
    ).select(
        "area_id",
        "mmsi",
        "reported_at",
        F.col("previous.reported_at").alias("fix_before"),
    )

    def is_same_visit(previous: Column, current: Column) -> Column:
        return (current["fix_before"] == previous["reported_at"]) & within_gap(
            max_gap_s
        )(previous, current)

    return (
        split_runs(
            materialize(area_fixes), ["area_id", "mmsi"], is_same_visit, ["fix_before"]
        )
        .groupBy("area_id", "mmsi", F.col("run_start").alias("entered_at"))
        .agg(
            F.max("reported_at").alias("last_inside_at"), F.count("*").alias("n_fixes")
        )
    )


def detect_port_calls(
    reports: DataFrame,
    ports: DataFrame,
    max_gap_s: int = STAY_GAP_S,
    min_call_s: int = MIN_CALL_S,
) -> DataFrame:
    """Return one row per period a vessel is stationary in a port, using the nearest port where ports overlap."""
    stationary_fixes = extract_position_fixes(
        reports.filter((F.col("sog") >= 0) & (F.col("sog") < AT_REST_BELOW_KNOTS))
    )
    port_fixes = (
        join_circles(stationary_fixes, ports, "port_id")
        .groupBy("mmsi", "reported_at")
        .agg(F.min(F.struct("centre_km", "port_id"))["port_id"].alias("port_id"))
    )

    def is_same_call(previous: Column, current: Column) -> Column:
        return (current["port_id"] == previous["port_id"]) & within_gap(max_gap_s)(
            previous, current
        )

    return (
        split_runs(materialize(port_fixes), ["mmsi"], is_same_call, ["port_id"])
        .groupBy("mmsi", F.col("run_start").alias("arrived_at"))
        .agg(
            F.max("reported_at").alias("departed_at"),
            F.min("port_id").alias("port_id"),
            F.count("*").alias("n_fixes"),
        )
        .filter(seconds_between("arrived_at", "departed_at") >= min_call_s)
    )


def build_trips(port_calls: DataFrame, max_trip_s: int = DAY_S) -> DataFrame:
    """Return one row per trip of at most ``max_trip_s`` between a vessel's consecutive calls at different ports."""
    return (
        with_previous(
            port_calls,
            ["mmsi"],
            ["departed_at", "port_id"],
            time="arrived_at",
            slice_s=30 * DAY_S,
        )
        .select(
            "mmsi",
            F.col("previous.port_id").alias("from_port_id"),
            F.col("port_id").alias("to_port_id"),
            "previous.departed_at",
            "arrived_at",
        )
        .filter(F.col("from_port_id") != F.col("to_port_id"))
        .filter(seconds_between("departed_at", "arrived_at") <= max_trip_s)
    )
