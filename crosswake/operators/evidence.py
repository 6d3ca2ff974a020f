"""Enrich collision events with vessel manoeuvres and reported vessel details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import extract_struct_fields, nulls_last_key
from crosswake.functions.motion import course_difference, is_course_known
from crosswake.functions.times import exact_seconds_between
from crosswake.operators.events import EVENT_KEY, TRAJECTORY_WINDOW_S
from crosswake.operators.joins import (
    join_as_of,
    prefilter_by_anchors,
    join_reports_in_window,
)
from crosswake.operators.pairing import explode_pair_vessels


def summarise_manoeuvres(
    events: DataFrame,
    reports: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    window_s: int = TRAJECTORY_WINDOW_S,
) -> DataFrame:
    """Compute each vessel's speed before and after each event, and its largest course change.

    Uses raw reports because they include stopped vessels. ``events`` is read several times, so materialize it first.
    """
    keys = [*EVENT_KEY, "mmsi"]
    event_vessels = explode_pair_vessels(events).select(*keys)
    valid_reports = reports.filter(F.col("sog").between(0, config.rules.max_knots))
    deduplicated_reports = (
        prefilter_by_anchors(valid_reports, event_vessels, "collision_time", window_s)
        .groupBy("mmsi", "reported_at")
        .agg(F.min(nulls_last_key("sog", "cog")).alias("least"))
        .select("mmsi", "reported_at", *extract_struct_fields("least", "sog", "cog"))
    )
    course = F.when(
        (F.col("sog") >= config.rules.min_knots) & is_course_known("cog"), F.col("cog")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("reported_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_event = F.col("reported_at") > F.col("collision_time")
    sog = F.col("sog")
    manoeuvre_stats = (
        join_reports_in_window(
            event_vessels, deduplicated_reports, "collision_time", window_s
        )
        .filter(
            F.abs(exact_seconds_between("collision_time", "reported_at")) <= window_s
        )
        .withColumn(
            "turn",
            course_difference(
                course, F.last(course, ignorenulls=True).over(preceding_window)
            ),
        )
        .groupBy(*keys)
        .agg(
            F.avg(F.when(~is_after_event, sog)).alias("knots_before"),
            F.avg(F.when(is_after_event, sog)).alias("knots_after"),
            F.min(F.when(is_after_event, sog)).alias("least_knots_after"),
            F.max("turn").alias("max_turn_deg"),
        )
    )
    return event_vessels.join(manoeuvre_stats, keys, "left")


def get_vessel_details_at_event(events: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each vessel's latest notice as of each event.

    All fields come from the same notice. Materialize ``events`` first.
    """
    detail_cols = ("ship_type", "length_m", "draught_m", "destination")
    event_vessels = explode_pair_vessels(events).select(
        "mmsi1", "mmsi2", "mmsi", "collision_time"
    )
    latest_notices = join_as_of(
        event_vessels,
        notices,
        "collision_time",
        "sent_at",
        notice=F.struct("sent_at", "received_at", *detail_cols),
    )
    return latest_notices.select(
        *event_vessels.columns,
        *extract_struct_fields("notice", "sent_at", *detail_cols),
    )
