"""Detection of close encounters between reports by interpolating tracks per second, including across reporting gaps.

Track segments are split into time buckets and paired by a distance join on their mid-bucket positions. A linear
motion prefilter prunes most pairs, and only the remainder are compared second by second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import is_false_or_null
from crosswake.functions.geo import Vector, haversine_km, offset_km
from crosswake.functions.motion import projected_distance, seconds_to_cpa
from crosswake.functions.times import epoch_s
from crosswake.operators.cleaning import is_reachable
from crosswake.operators.episodes import EPISODE_GAP_S
from crosswake.operators.fences import fenced
from crosswake.operators.filters import is_pairable
from crosswake.operators.interpolation import (
    explode_range,
    build_track_segments,
    interpolate_at,
)
from crosswake.operators.pairing import PAIR_KEY, self_join_nearby
from crosswake.operators.proximity import ProximityBounds
from crosswake.sources.scratch import materialize

# A vessel's position is treated as unknown during reporting gaps longer than this.
MAX_INTERPOLATION_GAP_S = 1800

_SLOT_S = 30
# Safety factor that covers the difference between planar and spherical distances within one time bucket.
_MARGIN = 1.1
_AXES = ("latitude", "longitude")


def _pieces(tracks: DataFrame, config: SearchConfig) -> DataFrame:
    """Explode each segment into one row per time bucket it overlaps, with its velocity and mid-bucket position."""
    pairable = tracks.filter(is_pairable(config.rules))
    segments = build_track_segments(
        pairable,
        ["mmsi"],
        _AXES,
        MAX_INTERPOLATION_GAP_S,
        is_reachable(config.max_km_per_s),
    )
    segment = F.col("segment")
    time_buckets = explode_range(
        F.floor(segment["from_s"] / _SLOT_S), F.floor(segment["to_s"] / _SLOT_S)
    )

    def interpolate_position(offset_s: float) -> list:
        second = F.when(segment["from_s"] == segment["to_s"], segment["to_s"])
        return [
            interpolate_at(
                segment,
                axis,
                second.otherwise(F.col("time_bucket") * _SLOT_S + offset_s),
            )
            for axis in _AXES
        ]

    midpoint = interpolate_position(_SLOT_S / 2)
    velocity = offset_km(*_AXES, "onward_latitude", "onward_longitude").as_struct()
    return (
        materialize(segments)
        .withColumn("time_bucket", time_buckets)
        .withColumns(
            dict(
                zip(
                    [*_AXES, "onward_latitude", "onward_longitude"],
                    midpoint + interpolate_position(_SLOT_S / 2 + 1),
                )
            )
        )
        .select("mmsi", "segment", "time_bucket", *_AXES, velocity.alias("velocity"))
        .transform(fenced)
    )


def find_close_seconds(
    tracks: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every ``second`` at which two vessels are within the pair radius, excluding pilot boats and tugs."""
    bounds = ProximityBounds(
        (config.pair_radius_km + _SLOT_S * config.max_km_per_s) * _MARGIN
    )
    offset = offset_km("lat1", "lon1", "lat2", "lon2")
    relative_velocity = Vector.of("velocity2").minus(Vector.of("velocity1"))
    clamped_cpa_s = F.least(
        F.greatest(seconds_to_cpa(offset, relative_velocity), F.lit(-_SLOT_S / 2)),
        F.lit(_SLOT_S / 2),
    )

    bucket_start_s = F.col("clock1") * _SLOT_S
    overlap_start_s = F.greatest("segment1.from_s", "segment2.from_s", bucket_start_s)
    overlap_end_s = F.least(
        "segment1.to_s", "segment2.to_s", bucket_start_s + (_SLOT_S - 1)
    )
    positions = [
        interpolate_at(F.col(f"segment{side}"), axis, F.col("second"))
        for side in (1, 2)
        for axis in _AXES
    ]
    return (
        fenced(
            self_join_nearby(_pieces(tracks, config), bounds).filter(
                overlap_start_s <= overlap_end_s
            )
        )
        .filter(
            projected_distance(offset, relative_velocity, clamped_cpa_s)
            <= config.pair_radius_km * _MARGIN
        )
        .withColumn("second", explode_range(overlap_start_s, overlap_end_s))
        .select(*PAIR_KEY, "second", *positions)
        .toDF(*PAIR_KEY, "second", "lat", "lon", "other_lat", "other_lon")
        .select(
            *PAIR_KEY,
            "second",
            "lat",
            "lon",
            haversine_km("lat", "lon", "other_lat", "other_lon").alias("dist_km"),
        )
        .transform(fenced)
        .filter(F.col("dist_km") <= config.pair_radius_km)
    )


def find_interpolated_encounters(
    tracks: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sessionise ``find_close_seconds`` into one row per encounter, with the time and position of closest approach."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("first_s")
    is_new_encounter = is_false_or_null(
        F.col("first_s") - F.lag("last_s").over(pair_window) <= EPISODE_GAP_S
    )
    closest = F.min("closest")
    return (
        find_close_seconds(tracks, config)
        # Pre-aggregate before the shuffle. This is safe because a gap that ends an encounter cannot fit in one slice.
        .groupBy(*PAIR_KEY, F.floor(F.col("second") / EPISODE_GAP_S))
        .agg(
            F.min("second").alias("first_s"),
            F.max("second").alias("last_s"),
            F.min(F.struct("dist_km", "second", "lat", "lon")).alias("closest"),
        )
        .withColumn("opening_s", F.when(is_new_encounter, F.col("first_s")))
        .withColumn(
            "started_at", F.timestamp_seconds(F.max("opening_s").over(pair_window))
        )
        .groupBy(*PAIR_KEY, "started_at")
        .agg(
            F.timestamp_seconds(F.max("last_s")).alias("ended_at"),
            closest["dist_km"].alias("min_dist_km"),
            F.timestamp_seconds(closest["second"]).alias("closest_at"),
            closest["lat"].alias("lat"),
            closest["lon"].alias("lon"),
        )
    )


def find_undetected_encounters(
    tracks: DataFrame, episodes: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the interpolated encounters with no episode for the same vessel pair within ``EPISODE_GAP_S``."""
    detected = episodes.select(
        *PAIR_KEY,
        epoch_s("started_at") - EPISODE_GAP_S,
        epoch_s("ended_at") + EPISODE_GAP_S,
    )
    detected = detected.toDF("seen1", "seen2", "from_s", "to_s")
    same_pair = (F.col("mmsi1") == F.col("seen1")) & (F.col("mmsi2") == F.col("seen2"))
    overlaps = (epoch_s("started_at") <= F.col("to_s")) & (
        epoch_s("ended_at") >= F.col("from_s")
    )
    return find_interpolated_encounters(tracks, config).join(
        detected, same_pair & overlaps, "left_anti"
    )
