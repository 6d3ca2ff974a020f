"""Streaming monitoring: proximity alerts, silence alerts and traffic per area."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.times import (
    MINUTE_S,
    bucket_start,
    epoch_s,
    exact_seconds_between,
    seconds_between,
)
from crosswake.operators.cleaning import POSITION_COLUMNS
from crosswake.operators.filters import has_valid_position, is_moving
from crosswake.operators.pairing import PAIR_KEY, as_pair_side
from crosswake.operators.proximity import ProximityBounds, join_circles, join_nearby
from crosswake.operators.sequences import with_next
from crosswake.sources.scratch import materialize
from crosswake.sources.store import LoadTransaction, Table
from crosswake.streaming.feed import on_time, window_start
from crosswake.streaming.sinks import Writers, append_to_table, load_finalized_batches

# Maximum time difference between two reports that can raise a proximity alert.
ALERT_TOLERANCE_S = 30

# A moving vessel that does not report for longer than this raises a silence alert.
SILENCE_THRESHOLD_S = 600

PROXIMITY_ALERTS = Table(
    "proximity_alerts",
    "mmsi1 bigint, mmsi2 bigint, minute_start timestamp, first_at timestamp, min_dist_km double",
    day_of="minute_start",
)
# Reports from the last minute or two. ``is_paired`` marks those already processed as the left side of the join.
RECENT_PINGS = Table(
    "recent_pings",
    "mmsi bigint, reported_at timestamp, latitude double, longitude double, is_paired boolean",
)
AREA_TRAFFIC = Table(
    "area_traffic",
    "area_id bigint, window_start timestamp, n_reports bigint, n_vessels bigint, mean_sog double",
)
SILENCE_ALERTS = Table(
    "silence_alerts",
    "mmsi bigint, last_heard_at timestamp, heard_again_at timestamp, silence_s bigint",
    key=("mmsi", "last_heard_at"),
    day_of="last_heard_at",
)
# Vessels that were moving as of their latest report. ``is_reported`` marks those that already have an open alert.
LAST_HEARD = Table(
    "last_heard", "mmsi bigint, last_heard_at timestamp, is_reported boolean"
)


def _raise_proximity_alerts(
    load: LoadTransaction, settled: DataFrame, last_s: int, config: SearchConfig
) -> None:
    """Emit alerts for minutes whose candidate matches have all arrived, and retain the reports later minutes need."""
    open_from_s = (last_s - ALERT_TOLERANCE_S) // MINUTE_S * MINUTE_S
    new_pings = settled.filter(F.isnotnull("mmsi")).withColumn(
        "is_paired", F.lit(False)
    )
    pings = new_pings.unionByName(load.read(RECENT_PINGS)).withColumn(
        "clock", epoch_s("reported_at")
    )
    is_ready = F.col("clock") < open_from_s

    left = as_pair_side(pings.filter(is_ready & ~F.col("is_paired")), 1)
    right = as_pair_side(pings, 2)
    within_tolerance = (
        F.abs(exact_seconds_between("time1", "time2")) <= ALERT_TOLERANCE_S
    )
    bounds = ProximityBounds(config.pair_radius_km, ALERT_TOLERANCE_S)
    alerts = (
        join_nearby(
            left, right, bounds, (F.col("mmsi1") < F.col("mmsi2")) & within_tolerance
        )
        .groupBy(*PAIR_KEY, bucket_start("time1", MINUTE_S).alias("minute_start"))
        .agg(F.min("time1").alias("first_at"), F.min("dist_km").alias("min_dist_km"))
    )
    load.append(PROXIMITY_ALERTS, alerts)
    recent_pings = pings.filter(F.col("clock") >= open_from_s - ALERT_TOLERANCE_S)
    load.replace(RECENT_PINGS, recent_pings.withColumn("is_paired", is_ready))


def alert_proximity(
    reports: DataFrame, output_dir: str, config: SearchConfig = DEFAULT_CONFIG
) -> Writers:
    """Append an alert to ``PROXIMITY_ALERTS`` for each minute in which two moving vessels are within the pair radius.

    A watermarked aggregation deduplicates reports and emits them in event-time order. Joining per micro-batch
    instead of using a stream-stream join lets the proximity join adapt to traffic density and split hotspots.
    """
    is_monitored = (
        has_valid_position()
        & is_moving(config.rules)
        & F.col("type_of_mobile").isin(*config.rules.mobile_types)
    )
    pings = (
        on_time(reports)
        .filter(is_monitored | F.isnull("mmsi"))
        .groupBy("event_time", "mmsi", *POSITION_COLUMNS)
        .agg(F.count("*"))
        .select("mmsi", *POSITION_COLUMNS)
    )
    return [
        load_finalized_batches(
            pings,
            output_dir,
            "reported_at",
            partial(_raise_proximity_alerts, config=config),
        )
    ]


def monitor_areas(
    reports: DataFrame,
    output_dir: str,
    areas: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
) -> Writers:
    """Append each area's moving traffic to ``AREA_TRAFFIC``, using one-hour windows that slide every 15 minutes.

    Aggregating per vessel first gives an exact distinct vessel count without keeping sets in the state store.
    """
    moving_reports = on_time(reports).filter(
        has_valid_position() & is_moving(config.rules)
    )
    traffic = (
        join_circles(moving_reports, areas, "area_id")
        .groupBy("area_id", "mmsi", F.window("event_time", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("n_reports"), F.sum("sog").alias("sog_sum"))
        .groupBy("area_id", "window")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.count("*").alias("n_vessels"),
            (F.sum("sog_sum") / F.sum("n_reports")).alias("mean_sog"),
        )
        .select(
            "area_id",
            window_start().alias("window_start"),
            "n_reports",
            "n_vessels",
            "mean_sog",
        )
    )
    return [append_to_table(traffic, output_dir, AREA_TRAFFIC)]


def _aggregate_finalized_minutes(reports: DataFrame, config: SearchConfig) -> DataFrame:
    """Aggregate reports per vessel and minute, emitting finalized minutes in event-time order.

    Each row has the first and last second with a report, and whether the vessel was moving in the last one.
    """
    reported_s = epoch_s("reported_at")
    return (
        on_time(reports)
        .filter(F.isnotnull("mmsi"))
        .groupBy("mmsi", F.window("event_time", "1 minute"))
        .agg(
            F.timestamp_seconds(F.min(reported_s)).alias("first_heard_at"),
            F.timestamp_seconds(F.max(reported_s)).alias("last_heard_at"),
            F.max(F.when(is_moving(config.rules), reported_s))
            .eqNullSafe(F.max(reported_s))
            .alias("was_moving"),
        )
        .drop("window")
    )


def _update_silences(load: LoadTransaction, minutes: DataFrame, now_s: int) -> None:
    previous_state = load.read(LAST_HEARD).withColumns(
        {"first_heard_at": F.col("last_heard_at"), "was_moving": F.lit(True)}
    )
    timeline = minutes.withColumn("is_reported", F.lit(False)).unionByName(
        previous_state
    )

    heard_again_at = F.col("next.first_heard_at")
    still_silent = F.isnull("heard_again_at")
    exceeds_threshold = (
        F.coalesce("silence_s", now_s - epoch_s("last_heard_at")) > SILENCE_THRESHOLD_S
    )
    silences = materialize(
        with_next(timeline, ["mmsi"], time="first_heard_at")
        .withColumns(
            {
                "heard_again_at": heard_again_at,
                "silence_s": seconds_between("last_heard_at", heard_again_at),
            }
        )
        .filter(F.col("was_moving") & (still_silent | exceeds_threshold))
    )
    alert_updates = silences.filter(
        exceeds_threshold & ~(still_silent & F.col("is_reported"))
    )
    load.apply_changes(
        SILENCE_ALERTS, alert_updates.withColumn("is_removed", F.lit(False))
    )
    load.replace(
        LAST_HEARD,
        silences.filter(still_silent).withColumn("is_reported", exceeds_threshold),
    )


def alert_silence(
    reports: DataFrame, output_dir: str, config: SearchConfig = DEFAULT_CONFIG
) -> Writers:
    """Insert an alert into ``SILENCE_ALERTS`` when a moving vessel stops reporting, and update it when reports resume.

    The current time comes from other vessels' reports, not heartbeats, so no alerts fire during a full feed outage.
    """
    return [
        load_finalized_batches(
            _aggregate_finalized_minutes(reports, config),
            output_dir,
            "last_heard_at",
            _update_silences,
        )
    ]
