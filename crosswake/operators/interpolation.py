"""Position interpolation: resampling tracks to a common time grid and time-aligning vessel pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.functions.geo import haversine_km, normalize_angle
from crosswake.functions.times import epoch_s
from crosswake.operators.episodes import EPISODE_KEY
from crosswake.operators.sequences import with_previous

# Positions are not interpolated across reporting gaps longer than this.
MAX_GAP_S = 180

# Time slice length for joining two vessels' segments, sized to hold only a few segments per side.
_SLICE_S = 120

_ANGLE_COLUMNS = ("longitude", "bearing")


def build_track_segments(
    tracks: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    max_gap_s: int,
    condition: Column | bool = True,
) -> DataFrame:
    """Build one ``segment`` per row, covering the seconds since the ``previous`` row, with the values at both ends.

    The two rows must be at most ``max_gap_s`` apart and satisfy ``condition``; otherwise the segment covers only
    the row's own second.
    """
    to_s = epoch_s("reported_at")
    previous_s = epoch_s("previous.reported_at")
    segment = F.struct(
        F.when((to_s - previous_s <= max_gap_s) & condition, previous_s + 1)
        .otherwise(to_s)
        .alias("from_s"),
        to_s.alias("to_s"),
        F.col("previous").alias("start"),
        F.struct(*value_cols).alias("end"),
    )
    return with_previous(tracks, keys, value_cols).select(
        *keys, segment.alias("segment")
    )


def interpolate_at(segment: Column, name: str, second: Column) -> Column:
    """Linearly interpolate a segment's value at the given second. Angles follow the shortest arc."""
    start = segment["start"][name]
    end = segment["end"][name]
    fraction = (second - segment["from_s"] + 1) / (
        segment["to_s"] - segment["from_s"] + 1
    )
    if name in _ANGLE_COLUMNS:
        interpolated = normalize_angle(start + normalize_angle(end - start) * fraction)
    else:
        interpolated = start + (end - start) * fraction
    return F.when(second == segment["to_s"], end).otherwise(interpolated)


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last < first``."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def resample(
    tracks: DataFrame, interval_s: int = 30, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Resample each vessel's position and speed at multiples of ``interval_s``, skipping gaps over ``max_gap_s``."""
    value_cols = ("latitude", "longitude", "sog")
    segment = F.col("segment")
    second = F.col("tick") * interval_s
    return (
        build_track_segments(tracks, ["mmsi"], value_cols, max_gap_s)
        .withColumn(
            "tick",
            explode_range(
                F.ceil(segment["from_s"] / interval_s),
                F.floor(segment["to_s"] / interval_s),
            ),
        )
        .select(
            "mmsi",
            F.timestamp_seconds(second).alias("tick_at"),
            *(interpolate_at(segment, name, second).alias(name) for name in value_cols),
            (second != segment["to_s"]).alias("interpolated"),
        )
    )


def interpolate_pair_positions(
    periods: DataFrame,
    tracks: DataFrame,
    join_keys: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row for each whole second of each period at which both vessels' positions are known.

    ``periods`` must have ``mmsi1``, ``mmsi2`` and the epoch seconds ``from_s`` and ``to_s``. Adds ``second``,
    ``dist_km``, and each vessel's ``latitude``, ``longitude`` and ``extra_cols``, suffixed with its side.
    ``blind_s2`` is the seconds since the last report times the seconds until the next, summed over both vessels;
    an unobserved acceleration ``a`` causes a position error of ``a * blind_s2 / 2``. Periods only use track rows
    that also match on ``join_keys``.
    """
    value_cols = ("latitude", "longitude", *extra_cols)

    def explode_slices(from_s: str, to_s: str) -> Column:
        return explode_range(
            F.floor(F.col(from_s) / _SLICE_S), F.floor(F.col(to_s) / _SLICE_S)
        )

    segments = build_track_segments(tracks, [*join_keys, "mmsi"], value_cols, MAX_GAP_S)
    segments = segments.withColumn(
        "slice", explode_slices("segment.from_s", "segment.to_s")
    )
    joined = periods.withColumn("slice", explode_slices("from_s", "to_s"))
    for side in (1, 2):
        side_segments = segments.withColumnsRenamed(
            {"mmsi": f"mmsi{side}", "segment": f"segment{side}"}
        )
        joined = joined.join(side_segments, [*join_keys, f"mmsi{side}", "slice"])

    slice_start = F.col("slice") * _SLICE_S
    overlap_start = F.greatest(
        "from_s", "segment1.from_s", "segment2.from_s", slice_start
    )
    overlap_end = F.least(
        "to_s", "segment1.to_s", "segment2.to_s", slice_start + (_SLICE_S - 1)
    )
    interpolated_cols = [
        interpolate_at(F.col(f"segment{side}"), name, F.col("second")).alias(
            f"{name}{side}"
        )
        for side in (1, 2)
        for name in value_cols
    ]
    error_factors = [
        (
            (F.col("second") - F.col(f"segment{side}.from_s") + 1)
            * (F.col(f"segment{side}.to_s") - F.col("second"))
        )
        for side in (1, 2)
    ]
    return (
        joined.withColumn("second", explode_range(overlap_start, overlap_end))
        .select(
            *periods.columns,
            "second",
            *interpolated_cols,
            (error_factors[0] + error_factors[1]).alias("blind_s2"),
        )
        .withColumn(
            "dist_km",
            haversine_km("latitude1", "longitude1", "latitude2", "longitude2"),
        )
    )


def compute_simultaneous_approach(
    episodes: DataFrame, tracks: DataFrame, margin_s: int = 60
) -> DataFrame:
    """Compute the minimum time-aligned distance between each episode's vessels. ``episodes`` is read twice."""
    periods = episodes.select(
        *EPISODE_KEY,
        (epoch_s("started_at") - margin_s).alias("from_s"),
        (epoch_s("ended_at") + margin_s).alias("to_s"),
    )
    closest = F.min(F.struct("dist_km", "second"))
    approach_metrics = (
        interpolate_pair_positions(periods, tracks)
        .groupBy(*EPISODE_KEY)
        .agg(
            F.count("*").alias("n_seconds"),
            closest["dist_km"].alias("true_dist_km"),
            F.timestamp_seconds(closest["second"]).alias("true_closest_at"),
        )
    )
    return (
        episodes.select(*EPISODE_KEY)
        .join(approach_metrics, list(EPISODE_KEY), "left")
        .fillna(0, "n_seconds")
    )
