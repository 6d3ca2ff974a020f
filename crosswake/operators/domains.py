"""Empirical ship domains: observed passing distances by vessel length and relative bearing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import timestamped_value
from crosswake.functions.geo import NAUTICAL_MILE_KM, Vector, normalize_angle
from crosswake.functions.times import DAY_S, epoch_s, seconds_between
from crosswake.operators.filters import is_pairable
from crosswake.operators.interpolation import resample
from crosswake.operators.joins import prepare_lookup_table
from crosswake.operators.pairing import as_pair_side
from crosswake.operators.proximity import ProximityBounds, join_nearby
from crosswake.operators.sequences import with_next
from crosswake.sources.scratch import materialize

N_SECTORS = 12
LENGTH_CLASS_M = 50
UNKNOWN_CLASS = -1

_TICK_S = 30
_BIN_KM = 0.0001


def compute_passing_distances(
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    range_km: float = NAUTICAL_MILE_KM,
) -> DataFrame:
    """Compute the minimum distance from each vessel ``mmsi1`` to each nearby vessel, per UTC day and ``sector``.

    Sectors are numbered clockwise from the first vessel's direction of travel.
    """
    resampled = resample(tracks.filter(is_pairable(config.rules)), _TICK_S)
    resampled = materialize(
        resampled.select(
            "mmsi",
            "tick_at",
            "latitude",
            "longitude",
            epoch_s("tick_at").alias("clock"),
        )
    )

    def offset_to(lat_col: str, lon_col: str) -> Vector:
        east = normalize_angle(F.col(lon_col) - F.col("lon1")) * F.cos(
            F.radians("lat1")
        )
        return Vector(east, F.col(lat_col) - F.col("lat1"))

    has_moved = (F.col("next.latitude") != F.col("latitude")) | (
        F.col("next.longitude") != F.col("longitude")
    )
    own_ship = with_next(resampled, ["mmsi"], ["latitude", "longitude"], time="tick_at")
    own_ship = own_ship.filter(
        (seconds_between("tick_at", "next.tick_at") == _TICK_S) & has_moved
    )

    course_vector = offset_to("next1.latitude", "next1.longitude")
    target_offset = offset_to("lat2", "lon2")
    bearing = F.degrees(
        F.atan2(
            target_offset.dot(course_vector.to_starboard()),
            target_offset.dot(course_vector),
        )
    )
    sector = F.pmod(F.floor(bearing / (360 / N_SECTORS)), F.lit(N_SECTORS)).cast("int")
    return (
        join_nearby(
            as_pair_side(own_ship, 1),
            as_pair_side(resampled, 2),
            ProximityBounds(range_km),
            F.col("mmsi1") != F.col("mmsi2"),
        )
        .filter((F.col("lat1") != F.col("lat2")) | (F.col("lon1") != F.col("lon2")))
        .groupBy(
            "mmsi1",
            "mmsi2",
            F.floor(F.col("clock1") / DAY_S).alias("day"),
            sector.alias("sector"),
        )
        .agg(F.min("dist_km").alias("dist_km"))
    )


def _exact_distance_quantiles(
    df: DataFrame, keys: Sequence[str], divisors: Mapping[str, int]
) -> DataFrame:
    """Compute exact ``dist_km`` quantiles per key, at rank ceil(n / divisor) for each named divisor.

    To avoid sorting a few very large groups, a histogram locates the narrow bin containing each target rank, and
    only the distinct values in those bins are ranked.
    """
    binned = df.withColumn("bin", F.floor(F.col("dist_km") / _BIN_KM))
    n_rows = F.count("*")
    group_window = Window.partitionBy(*keys)
    n_preceding = F.sum(n_rows).over(group_window.orderBy("bin")) - n_rows
    n_total = F.sum(n_rows).over(group_window)
    ranks_in_bin = [
        (F.ceil(n_total / divisor) - n_preceding).alias(name)
        for name, divisor in divisors.items()
    ]
    histogram = binned.groupBy(*keys, "bin").agg(n_rows.alias("n_rows"), *ranks_in_bin)
    target_bins = histogram.filter(
        F.exists(F.array(*divisors), lambda rank: rank.between(1, F.col("n_rows")))
    )

    n_cumulative = F.sum(n_rows).over(
        Window.partitionBy(*keys, "bin").orderBy("dist_km")
    )
    candidates = {
        name: F.when(F.col(name).between(1, F.col("n_up_to")), F.col("dist_km"))
        for name in divisors
    }
    return (
        binned.join(prepare_lookup_table(target_bins), [*keys, "bin"])
        .groupBy(*keys, "bin", *divisors, "dist_km")
        .agg(n_cumulative.alias("n_up_to"))
        .groupBy(*keys)
        .agg(*(F.min(distance).alias(name) for name, distance in candidates.items()))
    )


def compute_ship_domains(
    tracks: DataFrame, notices: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pass counts, vessel counts and 5th and 50th percentile distances per length class and sector.

    A vessel's length class is based on its latest reported length.
    """
    latest_length = F.max(timestamped_value("length_m", "sent_at"))["value"]
    length_class = F.when(
        latest_length > 0, latest_length - latest_length % LENGTH_CLASS_M
    ).alias("length_class_m")
    vessel_classes = (
        notices.dropna(subset=["mmsi", "sent_at"])
        .groupBy(F.col("mmsi").alias("mmsi1"))
        .agg(length_class)
    )

    keys = ["length_class_m", "sector"]
    passes = compute_passing_distances(tracks, config).join(
        prepare_lookup_table(vessel_classes), "mmsi1", "left"
    )
    passes = materialize(
        passes.fillna(UNKNOWN_CLASS, "length_class_m").select(*keys, "mmsi1", "dist_km")
    )
    counts = passes.groupBy(*keys).agg(
        F.count("*").alias("n_passes"), F.count_distinct("mmsi1").alias("n_vessels")
    )
    return counts.join(
        _exact_distance_quantiles(passes, keys, {"p05_km": 20, "p50_km": 2}), keys
    )
