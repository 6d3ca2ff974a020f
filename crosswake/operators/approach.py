"""Relative motion features for each pair of reports from two vessels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import holds
from crosswake.functions.geo import Vector, offset_km
from crosswake.functions.motion import (
    course_difference,
    is_course_known,
    course_or_zero,
    projected_distance,
    seconds_to_cpa,
    velocity_km_per_s,
)
from crosswake.functions.times import seconds_between
from crosswake.operators.pairing import PAIR_KEY


def both_courses_known() -> Column:
    """Return whether both vessels in a report pair have a known course."""
    return is_course_known("cog1") & is_course_known("cog2")


def with_predicted_approach(
    pairs: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the closest point of approach (CPA), assuming constant velocities and simultaneous reports.

    Adds ``t_cpa_s``; ``cpa_dist_km``, which falls back to the current distance unless the CPA is within the
    horizon; ``cpa_valid``, true if a collision is predicted within the horizon; ``cog_diff``; and ``cog_differs``.
    """
    course1 = course_or_zero("cog1")
    course2 = course_or_zero("cog2")
    courses_known = both_courses_known()
    relative_motion = pairs.withColumns(
        {
            "cog_diff": course_difference(course1, course2),
            "offset": offset_km("lat1", "lon1", "lat2", "lon2").as_struct(),
            "velocity": velocity_km_per_s("sog2", course2)
            .minus(velocity_km_per_s("sog1", course1))
            .as_struct(),
        }
    )
    offset = Vector.of("offset")
    velocity = Vector.of("velocity")
    t_cpa = seconds_to_cpa(offset, velocity)
    is_within_horizon = holds(F.col("t_cpa_s").between(0, config.cpa_horizon_s))
    return (
        relative_motion.withColumns(
            {
                "cog_differs": courses_known
                & (F.col("cog_diff") > config.parallel_deg),
                "t_cpa_s": (
                    F.when(courses_known, t_cpa) if config.cpa_needs_courses else t_cpa
                ),
            }
        )
        .withColumn(
            "cpa_dist_km",
            F.when(
                is_within_horizon, projected_distance(offset, velocity, "t_cpa_s")
            ).otherwise(F.col("dist_km")),
        )
        .withColumn(
            "cpa_valid",
            is_within_horizon & (F.col("cpa_dist_km") <= config.collision_km),
        )
        .drop("offset", "velocity")
    )


def with_approach_signals(
    pairs: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Flag approaches, departures and local distance minima within each encounter, identified by ``keys``.

    Adds ``closing_speed`` in km/s (0 on the first row), ``is_approach`` (closer than the previous row),
    ``is_departure`` (closer than the next row) and ``is_local_min`` (both).
    """
    encounter_window = Window.partitionBy(*keys).orderBy("time1")
    distance = F.col("dist_km")
    prev_distance = F.col("km_before")
    next_distance = F.col("km_after")
    is_approach = holds(distance < prev_distance)
    is_departure = holds(distance < next_distance)
    closing_speed = F.try_divide(
        prev_distance - distance, seconds_between("time_before", "time1")
    )
    return pairs.withColumns(
        {
            "km_before": F.lag(distance).over(encounter_window),
            "km_after": F.lead(distance).over(encounter_window),
            "time_before": F.lag("time1").over(encounter_window),
        }
    ).select(
        *pairs.columns,
        F.coalesce(closing_speed, F.lit(0.0)).alias("closing_speed"),
        is_approach.alias("is_approach"),
        is_departure.alias("is_departure"),
        (is_approach & is_departure).alias("is_local_min"),
    )
