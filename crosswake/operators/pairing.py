"""Pairing the reports of different vessels that are near each other at nearly the same time.

A pair row names its two sides by suffix: ``mmsi1``, ``time1``, ``lat1`` and so on belong to the vessel with
the lower identifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import is_false_or_null, holds
from crosswake.functions.geo import grid_cell, grid_cells
from crosswake.functions.motion import (
    is_course_known,
    course_or_zero,
    velocity_km_per_s,
)
from crosswake.functions.times import time_bucket
from crosswake.operators.cleaning import TRACK_VALUE_COLUMNS
from crosswake.operators.filters import is_pairable
from crosswake.operators.proximity import ProximityBounds, join_nearby

PAIR_KEY = ("mmsi1", "mmsi2")
PING_PAIR_COLUMNS = (
    *PAIR_KEY,
    "time1",
    "time2",
    "lat1",
    "lon1",
    "lat2",
    "lon2",
    "sog1",
    "sog2",
    "cog1",
    "cog2",
    "name1",
    "name2",
    "dist_km",
)

_SHORT_NAMES = {
    "reported_at": "time",
    "latitude": "lat",
    "longitude": "lon",
    "vessel_name": "name",
    "time_bucket": "clock",
}


def pair_id() -> Column:
    """A vessel pair as one text, such as ``219000001_230000002``."""
    return F.concat_ws("_", *PAIR_KEY)


def explode_pair_vessels(pairs: DataFrame) -> DataFrame:
    """Two copies of each pair row, with ``mmsi`` naming one vessel and then the other."""
    return pairs.withColumn("mmsi", F.explode(F.array(*PAIR_KEY)))


def other_vessel_mmsi() -> Column:
    """In a row of ``each_vessel``, the vessel that ``mmsi`` does not name."""
    return F.when(F.col("mmsi") == F.col("mmsi1"), F.col("mmsi2")).otherwise(
        F.col("mmsi1")
    )


def as_pair_side(reports: DataFrame, side: int, scope: Sequence[str] = ()) -> DataFrame:
    """Rename the columns of reports, other than ``scope``, for side 1 or 2 of a pair."""
    return reports.toDF(
        *(
            c if c in scope else f"{_SHORT_NAMES.get(c, c)}{side}"
            for c in reports.columns
        )
    )


def self_join_nearby(
    reports: DataFrame, reach: ProximityBounds, scope: Sequence[str] = ()
) -> DataFrame:
    """Every two reports of different vessels within reach, once. Their ``time_bucket`` is the clock."""
    in_order = F.col("mmsi1") < F.col("mmsi2")
    return join_nearby(
        as_pair_side(reports, 1, scope),
        as_pair_side(reports, 2, scope),
        reach,
        in_order,
        scope=scope,
    )


def compute_motion_vectors(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The reports that can be paired, with course, velocity (``vx`` east, ``vy`` north), cell and bucket."""
    course = course_or_zero("cog")
    velocity = velocity_km_per_s("sog", course)
    return reports.filter(is_pairable(config.rules)).select(
        "mmsi",
        "reported_at",
        "latitude",
        "longitude",
        is_course_known("cog").alias("cog_known"),
        course.alias("course"),
        velocity.east.alias("vx"),
        velocity.north.alias("vy"),
        *grid_cells(config.cell_deg),
        time_bucket("reported_at", config.bucket_s).alias("time_bucket"),
    )


def match_tracks(
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    *,
    across_cells: bool,
    scope: Sequence[str] = (),
) -> DataFrame:
    """All matches of track rows within the pair radius and one time bucket, pilot boats and tugs excepted.

    Unless ``across_cells`` is set, both rows must also lie in one grid cell.
    """
    pings = tracks.filter(is_pairable(config.rules)).select(
        *scope, "mmsi", "time_bucket", *TRACK_VALUE_COLUMNS
    )
    matches = self_join_nearby(
        pings, ProximityBounds(config.pair_radius_km, ticks=1), scope
    )
    if not across_cells:
        cell = partial(grid_cell, cell_deg=config.cell_deg)
        # As bare equalities these would become join keys, and slow the join's sort.
        matches = matches.filter(
            holds((cell("lat1") == cell("lat2")) & (cell("lon1") == cell("lon2")))
        )
    return matches.select(*scope, *PING_PAIR_COLUMNS)


def keep_nearest_match(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per report of the first vessel and other vessel, keep the nearest match, the earliest on ties.

    This shuffles by vessel pair, and all later steps on pairs reuse that. A pair cannot become a hot key:
    tracks are thinned, so it has one row per time bucket spent together, however much is transmitted.
    """
    in_pair = Window.partitionBy(*scope, *PAIR_KEY).orderBy("time1", "dist_km", "time2")
    is_nearest = is_false_or_null(F.lag("time1").over(in_pair) == F.col("time1"))
    return (
        matches.withColumn("is_nearest", is_nearest)
        .filter("is_nearest")
        .drop("is_nearest")
    )


def ping_pairs(
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    *,
    across_cells: bool = False,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Each track row with its nearest match from every other vessel close by."""
    return keep_nearest_match(
        match_tracks(tracks, config, across_cells=across_cells, scope=scope), scope
    )
