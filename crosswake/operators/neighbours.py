"""Vessel proximity queries: nearest neighbours, collision courses and worldwide close pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import NAUTICAL_MILE_KM, Vector, offset_km
from crosswake.functions.motion import (
    is_course_known,
    projected_distance,
    seconds_to_cpa,
    velocity_km_per_s,
)
from crosswake.functions.times import time_bucket, utc_day
from crosswake.operators.cleaning import POSITION_COLUMNS
from crosswake.operators.fences import fenced
from crosswake.operators.filters import has_valid_position, is_moving
from crosswake.operators.pairing import PAIR_KEY, as_pair_side, self_join_nearby
from crosswake.operators.proximity import (
    ProximityBounds,
    join_nearby,
    estimate_mean_neighbours,
)
from crosswake.sources.scratch import materialize

WARNING_RANGE_KM = 2 * NAUTICAL_MILE_KM

# Above this mean neighbour count per report, the nearest-neighbour search starts with a smaller radius.
MAX_MEAN_NEIGHBOURS = 24
_MIN_SEARCH_RADIUS_KM = 0.005


def find_collision_courses(
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    range_km: float = WARNING_RANGE_KM,
) -> DataFrame:
    """Find in-range vessel pairs on a collision course in each time bucket, including pilot boats and tugs."""
    tracks_with_velocity = tracks.filter(is_course_known("cog")).select(
        "mmsi",
        "time_bucket",
        "latitude",
        "longitude",
        velocity_km_per_s("sog", "cog").as_struct().alias("velocity"),
    )
    relative_motion = {
        "offset": offset_km("lat1", "lon1", "lat2", "lon2").as_struct(),
        "velocity": Vector.of("velocity2").minus(Vector.of("velocity1")).as_struct(),
    }
    offset, velocity = map(Vector.of, relative_motion)
    return (
        self_join_nearby(tracks_with_velocity, ProximityBounds(range_km))
        .withColumns(relative_motion)
        .withColumn("t_cpa_s", seconds_to_cpa(offset, velocity))
        .withColumn("cpa_dist_km", projected_distance(offset, velocity, "t_cpa_s"))
        .select(
            *PAIR_KEY,
            F.col("clock1").alias("time_bucket"),
            "dist_km",
            "t_cpa_s",
            "cpa_dist_km",
        )
        .transform(fenced)
        .filter(
            F.col("t_cpa_s").between(0, config.cpa_horizon_s)
            & (F.col("cpa_dist_km") <= config.collision_km)
        )
    )


def find_nearest_vessels(
    tracks: DataFrame,
    k: int = 3,
    range_km: float = WARNING_RANGE_KM,
    max_company: float = MAX_MEAN_NEIGHBOURS,
) -> DataFrame:
    """For each track row, find the ``k`` nearest other vessels within range in the same time bucket.

    If the mean neighbour count exceeds ``max_company``, the search starts with a small radius and expands only
    for rows with fewer than ``k`` neighbours. Cost then scales with output size, not quadratically with density.
    """
    points = tracks.select("mmsi", "time_bucket", "latitude", "longitude")
    queries = as_pair_side(points, 1)
    candidates = as_pair_side(points, 2)
    radii_km = [range_km]
    while (
        radii_km[0] > _MIN_SEARCH_RADIUS_KM
        and estimate_mean_neighbours(candidates, ProximityBounds(radii_km[0]))
        > max_company
    ):
        radii_km.insert(0, radii_km[0] / 4)
    if len(radii_km) > 1:
        # Ties are broken by MMSI, so only the lowest MMSIs at an identical position can be nearest neighbours.
        rank_at_position = F.row_number().over(
            Window.partitionBy("clock2", "lat2", "lon2").orderBy("mmsi2")
        )
        candidates = materialize(
            candidates.withColumn("rank", rank_at_position)
            .filter(F.col("rank") <= k + 1)
            .drop("rank")
        )

    query_key = ["mmsi1", "clock1"]
    distance_rank = F.row_number().over(
        Window.partitionBy(*query_key).orderBy("dist_km", "mmsi2")
    )
    results = []
    for radius_km in radii_km:
        matches = join_nearby(
            queries,
            candidates,
            ProximityBounds(radius_km),
            F.col("mmsi1") != F.col("mmsi2"),
        )
        matches = matches.select(
            *query_key, distance_rank.alias("place"), "mmsi2", "dist_km"
        ).filter(F.col("place") <= k)
        if radius_km < range_km:
            matches = materialize(matches)
            resolved = matches.filter(F.col("place") == k).select(*query_key)
            matches = matches.join(resolved, query_key, "left_semi")
            queries = queries.join(resolved, query_key, "left_anti")
        results.append(matches)
    return reduce(DataFrame.unionByName, results).toDF(
        "mmsi", "time_bucket", "place", "other_mmsi", "dist_km"
    )


def find_close_pairs_worldwide(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate worldwide matches of moving vessels within the pair radius by vessel pair and UTC day."""
    pings = (
        reports.filter(has_valid_position() & is_moving(config.rules))
        .groupBy(
            "mmsi", time_bucket("reported_at", config.bucket_s).alias("time_bucket")
        )
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("first"))
        .select("mmsi", "time_bucket", "first.*")
    )
    return (
        self_join_nearby(
            materialize(pings), ProximityBounds(config.pair_radius_km, ticks=1)
        )
        .groupBy(*PAIR_KEY, utc_day("time1").alias("report_day"))
        .agg(
            F.count("*").alias("n_matches"),
            F.min("dist_km").alias("min_dist_km"),
            F.min("time1").alias("first_at"),
            F.max("time1").alias("last_at"),
        )
    )
