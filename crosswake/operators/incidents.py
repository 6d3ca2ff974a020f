"""Analysis of filed incidents: vessel trajectories, witnesses, and reconciliation with detected events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.functions.columns import is_false_or_null, extract_struct_fields
from crosswake.functions.geo import NAUTICAL_MILE_KM, on_earth
from crosswake.functions.times import (
    MINUTE_S,
    epoch_s,
    exact_seconds_between,
    time_bucket,
)
from crosswake.operators.cleaning import extract_position_fixes
from crosswake.operators.events import TRAJECTORY_WINDOW_S, phase
from crosswake.operators.filters import has_valid_position
from crosswake.operators.joins import (
    prepare_lookup_table,
    prefilter_by_anchors,
    join_reports_in_window,
    explode_time_slices,
)
from crosswake.operators.pairing import PAIR_KEY, as_pair_side
from crosswake.operators.proximity import ProximityBounds, join_nearby, prefilter_nearby
from crosswake.sources.scratch import materialize


def explode_incident_vessels(incidents: DataFrame) -> DataFrame:
    """Return one row per incident and distinct ``mmsi`` involved, dropping incidents without a timestamp."""
    vessels = F.array_distinct(F.array_compact(F.array("own_mmsi", "other_mmsi")))
    return incidents.dropna(subset="occurred_at").select(
        "incident_id", "occurred_at", F.explode(vessels).alias("mmsi")
    )


def get_incident_trajectories(
    incidents: DataFrame, reports: DataFrame, window_s: int = TRAJECTORY_WINDOW_S
) -> DataFrame:
    """Return the involved vessels' fixes around each incident, including position jumps and stopped vessels."""
    vessels = explode_incident_vessels(incidents)
    candidate_fixes = extract_position_fixes(
        prefilter_by_anchors(reports, vessels, "occurred_at", window_s)
    )
    return join_reports_in_window(
        vessels, candidate_fixes, "occurred_at", window_s
    ).select(
        "incident_id",
        "mmsi",
        "reported_at",
        "latitude",
        "longitude",
        "offset_s",
        phase(F.col("offset_s") <= 0).alias("phase"),
    )


def _as_witness_side(reports: DataFrame) -> DataFrame:
    return as_pair_side(reports, 2).withColumn("clock2", epoch_s("time2"))


def _prefilter_nearby_reports(
    reports: DataFrame, incident_locations: DataFrame, bounds: ProximityBounds
) -> DataFrame:
    """Keep whole vessel-minutes with a report near an incident, as a distant report may be the fix for its second."""
    valid_reports = reports.filter(has_valid_position()).withColumn(
        "minute", time_bucket("reported_at", MINUTE_S)
    )
    vessel_minutes = (
        prefilter_nearby(incident_locations, _as_witness_side(valid_reports), bounds)
        .select("mmsi2", "minute2")
        .distinct()
    )
    return valid_reports.join(
        prepare_lookup_table(vessel_minutes.toDF("mmsi", "minute")),
        ["mmsi", "minute"],
        "left_semi",
    )


def find_witnesses(
    incidents: DataFrame,
    reports: DataFrame,
    range_km: float = NAUTICAL_MILE_KM,
    window_s: int = TRAJECTORY_WINDOW_S,
) -> DataFrame:
    """Find uninvolved vessels with a fix within ``range_km`` and ``window_s`` of each incident."""
    incident_locations = incidents.filter(
        F.isnotnull("occurred_at") & on_earth()
    ).select(
        "incident_id",
        "own_mmsi",
        "other_mmsi",
        F.col("latitude").alias("lat1"),
        F.col("longitude").alias("lon1"),
        epoch_s("occurred_at").alias("clock1"),
    )
    bounds = ProximityBounds(range_km, window_s)
    candidate_fixes = _as_witness_side(
        materialize(
            extract_position_fixes(
                _prefilter_nearby_reports(reports, incident_locations, bounds)
            )
        )
    )
    is_uninvolved = is_false_or_null(
        F.col("mmsi2").isin(F.col("own_mmsi"), F.col("other_mmsi"))
    )
    nearest = F.min(F.struct("dist_km", "time2"))
    return (
        join_nearby(incident_locations, candidate_fixes, bounds, is_uninvolved)
        .groupBy("incident_id", F.col("mmsi2").alias("mmsi"))
        .agg(
            F.count("*").alias("n_fixes"),
            nearest["dist_km"].alias("min_dist_km"),
            nearest["time2"].alias("nearest_at"),
        )
    )


def reconcile_incidents(
    incidents: DataFrame, events: DataFrame, tolerance_s: int = 600
) -> DataFrame:
    """Label incidents 'found' (with the event closest in time) or 'missed'; append unmatched events as 'unfiled'.

    ``events`` is read several times, so materialize it first.
    """
    event_cols = (*PAIR_KEY, "collision_time", "collision_score")
    incident_pairs = incidents.dropna(
        subset=["own_mmsi", "other_mmsi", "occurred_at"]
    ).select(
        "incident_id",
        "occurred_at",
        F.least("own_mmsi", "other_mmsi").alias("mmsi1"),
        F.greatest("own_mmsi", "other_mmsi").alias("mmsi2"),
        time_bucket("occurred_at", tolerance_s).alias("slice"),
    )
    matches = (
        events.select(
            *event_cols,
            explode_time_slices("collision_time", tolerance_s).alias("slice"),
        )
        .join(incident_pairs, [*PAIR_KEY, "slice"])
        .withColumn(
            "apart_s", F.abs(exact_seconds_between("occurred_at", "collision_time"))
        )
        .filter(F.col("apart_s") <= tolerance_s)
    )
    nearest_events = matches.groupBy("incident_id").agg(
        F.min(F.struct("apart_s", *event_cols)).alias("event")
    )
    verdict = F.when(F.isnull("event"), "missed").otherwise("found")
    labelled_incidents = incidents.join(nearest_events, "incident_id", "left").select(
        "incident_id",
        "outcome",
        verdict.alias("verdict"),
        *extract_struct_fields("event", *event_cols),
    )
    unmatched_events = events.join(matches, [*PAIR_KEY, "collision_time"], "left_anti")
    unfiled_events = unmatched_events.select(
        *event_cols, F.lit("unfiled").alias("verdict")
    )
    return labelled_incidents.unionByName(unfiled_events, allowMissingColumns=True)
