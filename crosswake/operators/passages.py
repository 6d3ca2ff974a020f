"""Passages (track segments without a long reporting gap) and legs between consecutive positions."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchArea, SearchConfig
from crosswake.functions.columns import holds
from crosswake.functions.geo import (
    KM_PER_DEGREE,
    haversine_km,
    distance_from_km,
    normalize_angle,
)
from crosswake.functions.kernels import douglas_peucker, kalman_filter
from crosswake.functions.motion import KM_PER_S_PER_KNOT
from crosswake.functions.times import epoch_s, seconds_between
from crosswake.operators.cleaning import POSITION_COLUMNS
from crosswake.operators.sequences import split_runs, with_previous, within_gap

PASSAGE_KEY = ("mmsi", "started_at")
PASSAGE_GAP_S = 600

_TIMESTAMP_COLUMNS = ("started_at", "reported_at")
_METRES_PER_DEGREE = KM_PER_DEGREE * 1000


def with_leg_metrics(
    fixes: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the elapsed time, distance and implied speed since the vessel's previous fix, and flag position jumps."""
    km_per_s = F.col("leg_km") / F.col("elapsed_s")
    return (
        with_previous(fixes, ["mmsi"], ["latitude", "longitude"])
        .withColumn("elapsed_s", seconds_between("previous.reported_at", "reported_at"))
        .withColumn("leg_km", distance_from_km("previous"))
        .withColumns(
            {
                "implied_knots": km_per_s / KM_PER_S_PER_KNOT,
                "is_jump": holds(km_per_s > config.max_km_per_s),
            }
        )
        .drop("previous")
    )


def with_passage(tracks: DataFrame, max_gap_s: int = PASSAGE_GAP_S) -> DataFrame:
    """Add the passage's ``started_at`` and the vessel's ``previous`` position to each track row."""
    runs = split_runs(
        tracks, ["mmsi"], within_gap(max_gap_s), ["latitude", "longitude"]
    )
    return runs.withColumnRenamed("run_start", "started_at")


def summarise_passages(passage_rows: DataFrame) -> DataFrame:
    """Return one row per passage with its distance, speed, preceding gap, and ``first`` and ``last`` positions."""
    is_passage_start = F.col("reported_at") == F.col("started_at")
    first = F.min(F.struct(*POSITION_COLUMNS))
    last = F.max(F.struct(*POSITION_COLUMNS))
    return passage_rows.groupBy(*PASSAGE_KEY).agg(
        F.max("reported_at").alias("ended_at"),
        F.count("*").alias("n_points"),
        F.sum(
            F.when(is_passage_start, 0.0).otherwise(distance_from_km("previous"))
        ).alias("sailed_km"),
        haversine_km(
            first["latitude"], first["longitude"], last["latitude"], last["longitude"]
        ).alias("direct_km"),
        F.avg("sog").alias("mean_sog"),
        F.max(
            F.when(
                is_passage_start, seconds_between("previous.reported_at", "reported_at")
            )
        ).alias("silence_before_s"),
        first.alias("first"),
        last.alias("last"),
    )


def _apply_per_passage(
    df: DataFrame, kernel: partial, added_schema: str = ""
) -> DataFrame:
    """Apply a pandas kernel to passages in time order. Downsampling limits a passage to one row per time bucket.

    Timestamps are passed as epoch microseconds because pandas would read them in the session time zone.
    """
    sorted_df = (
        df.withColumns({name: F.unix_micros(name) for name in _TIMESTAMP_COLUMNS})
        .repartition(*PASSAGE_KEY)
        .sortWithinPartitions(*PASSAGE_KEY, "reported_at")
    )
    result = sorted_df.mapInPandas(
        kernel, ", ".join(filter(None, [sorted_df.schema.toDDL(), added_schema]))
    )
    return result.withColumns(
        {name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
    )


def simplify_passages(
    passage_rows: DataFrame,
    area: SearchArea = DEFAULT_CONFIG.area,
    tolerance_km: float = 0.025,
) -> DataFrame:
    """Simplify passages with Douglas-Peucker, dropping points that time interpolation recovers within tolerance."""
    longitude = F.col("longitude")
    points = passage_rows.select(
        *PASSAGE_KEY,
        "reported_at",
        "latitude",
        longitude.alias("reported_longitude"),
        # Unwrap longitudes around the area's centre to avoid a discontinuity at the antimeridian.
        (longitude - F.rint((longitude - area.longitude) / 360) * 360).alias(
            "longitude"
        ),
        epoch_s("reported_at").alias("second"),
        (F.col("reported_at") == F.col("started_at")).alias("opens"),
    )
    simplified = _apply_per_passage(
        points, partial(douglas_peucker, tolerance_km=tolerance_km)
    )
    return simplified.select(
        "mmsi",
        "reported_at",
        "started_at",
        "latitude",
        F.col("reported_longitude").alias("longitude"),
    )


def smooth_passages(
    passage_rows: DataFrame,
    area: SearchArea = DEFAULT_CONFIG.area,
    variance_m2: float = 100.0,
    process_noise: float = 0.05,
) -> DataFrame:
    """Estimate position and speed along each passage with a forward Kalman filter using only positions.

    The filter works in metres on the local tangent plane at the area's centre.
    """
    metres_per_lon = _METRES_PER_DEGREE * math.cos(math.radians(area.latitude))
    is_passage_start = F.col("reported_at") == F.col("started_at")
    points = passage_rows.select(
        *PASSAGE_KEY,
        "reported_at",
        F.when(is_passage_start, 0)
        .otherwise(seconds_between("previous.reported_at", "reported_at"))
        .alias("elapsed_s"),
        (normalize_angle(F.col("longitude") - area.longitude) * metres_per_lon).alias(
            "x"
        ),
        ((F.col("latitude") - area.latitude) * _METRES_PER_DEGREE).alias("y"),
    )
    kernel = partial(kalman_filter, variance=variance_m2, process_noise=process_noise)
    return _apply_per_passage(points, kernel, "speed double").select(
        "mmsi",
        "reported_at",
        (F.col("y") / _METRES_PER_DEGREE + area.latitude).alias("smooth_latitude"),
        normalize_angle(F.col("x") / metres_per_lon + area.longitude).alias(
            "smooth_longitude"
        ),
        (F.col("speed") / 1000 / KM_PER_S_PER_KNOT).alias("smooth_knots"),
    )
