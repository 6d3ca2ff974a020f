"""Vessel stop detection and passing traffic metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import extract_struct_fields
from crosswake.functions.geo import NAUTICAL_MILE_KM
from crosswake.functions.times import (
    buckets_covering,
    seconds_between,
    time_bucket,
    truncate_to_second,
)
from crosswake.operators.cleaning import extract_position_fixes
from crosswake.operators.filters import is_pairable, in_area
from crosswake.operators.proximity import ProximityBounds, join_nearby
from crosswake.operators.sequences import split_runs, within_gap
from crosswake.operators.visits import AT_REST_BELOW_KNOTS
from crosswake.sources.scratch import materialize

STOP_KEY = ("mmsi", "started_at")

# Maximum reporting gap within a stop, and minimum stop duration.
STOP_GAP_S = 600
MIN_STOP_S = 600

# Time slice length for the traffic join, so that a weeks-long stop is distributed like many short ones.
_SLICE_S = 1800


def detect_stops(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per vessel stop in the search area, located at the lower median of each coordinate."""

    def is_stationary(fix: Column) -> Column:
        return fix["sog"] < AT_REST_BELOW_KNOTS

    def is_same_stop(previous: Column, current: Column) -> Column:
        return (
            is_stationary(previous)
            & is_stationary(current)
            & within_gap(STOP_GAP_S)(previous, current)
        )

    def lower_median(name: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name})").alias(
            name
        )

    fixes = materialize(
        extract_position_fixes(
            reports.filter(F.col("sog").between(0, config.rules.max_knots)), ["sog"]
        )
    )
    return (
        split_runs(fixes, ["mmsi"], is_same_stop, ["sog"])
        .filter(is_stationary(F.struct("sog")))
        .groupBy("mmsi", F.col("run_start").alias("started_at"))
        .agg(
            F.max("reported_at").alias("ended_at"),
            lower_median("latitude"),
            lower_median("longitude"),
        )
        .filter(
            (seconds_between("started_at", "ended_at") >= MIN_STOP_S)
            & in_area(config.area)
        )
        .withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    )


def with_passing_traffic(
    stops: DataFrame,
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    range_km: float = NAUTICAL_MILE_KM,
) -> DataFrame:
    """Add each stop's closest pass and its counts of other vessels within ``range_km`` and within the pair radius.

    Pilot boats and tugs are excluded. Ties are broken by earliest pass, then lowest MMSI.
    """
    stops = materialize(stops)
    slices = F.explode(buckets_covering("started_at", "ended_at", _SLICE_S)).alias(
        "clock1"
    )
    stop_slices = stops.withColumnsRenamed({"lat": "lat1", "lon": "lon1"}).select(
        "*", slices
    )
    passing_reports = tracks.filter(is_pairable(config.rules)).select(
        F.col("mmsi").alias("other_mmsi"),
        truncate_to_second("reported_at").alias("closest_at"),
        F.col("sog").alias("other_sog"),
        F.col("latitude").alias("lat2"),
        F.col("longitude").alias("lon2"),
        time_bucket("reported_at", _SLICE_S).alias("clock2"),
    )
    is_during_stop = F.col("closest_at").between(F.col("started_at"), F.col("ended_at"))
    pass_details = F.struct(
        F.col("dist_km").alias("min_dist_km"), "closest_at", "other_mmsi", "other_sog"
    )
    traffic = (
        join_nearby(
            stop_slices,
            passing_reports,
            ProximityBounds(range_km),
            is_during_stop & (F.col("mmsi") != F.col("other_mmsi")),
        )
        .groupBy(*STOP_KEY, "other_mmsi")
        .agg(F.min(pass_details).alias("nearest"))
        .groupBy(*STOP_KEY)
        .agg(
            F.count("*").alias("n_vessels"),
            F.count_if(F.col("nearest.min_dist_km") <= config.pair_radius_km).alias(
                "n_close_vessels"
            ),
            F.min("nearest").alias("nearest"),
        )
    )
    return (
        stops.join(traffic, list(STOP_KEY), "left")
        .fillna(0, ["n_vessels", "n_close_vessels"])
        .select(
            "*",
            *extract_struct_fields(
                "nearest", "other_mmsi", "closest_at", "other_sog", "min_dist_km"
            ),
        )
        .drop("nearest")
    )
