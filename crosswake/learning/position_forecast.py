"""Forecast a vessel's position a few minutes ahead.

Dead reckoning has systematic errors, shared by all vessels, at lane bends and harbour entrances. The model is therefore
a lookup table of along-track and cross-track (starboard) corrections per grid cell and course sector, expressed as
fractions of the dead-reckoning distance. Training is an aggregation, so it scales like one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import Vector, grid_cells, apply_offset, offset_km
from crosswake.functions.motion import KM_PER_S_PER_KNOT, is_course_known
from crosswake.functions.times import (
    DAY_S,
    buckets_covering,
    epoch_s,
    add_seconds,
    seconds_between,
    time_bucket,
)
from crosswake.learning.holdout import is_held_out
from crosswake.operators.cleaning import POSITION_COLUMNS, is_reachable
from crosswake.operators.joins import prepare_lookup_table
from crosswake.sources.scratch import materialize

HORIZON_S = (300, 360)

# An unknown course is imputed from the vessel's displacement over this lookback window.
_LOOK_BACK_S = 90

# Cell size and course sector width in degrees, ordered from coarse to fine.
_GRID_RESOLUTIONS = ((0.02, 30), (0.005, 15))

# A correction based on this many vessels is weighted equally with the coarser estimate.
_SHRINKAGE_PRIOR_VESSELS = 2

# Larger corrections indicate position jumps rather than manoeuvres and are excluded from training.
_MAX_CORRECTION = 2.0

# Lower bound on the distance used to normalise corrections, since slow vessels travel very little.
_MIN_SCALE_KM = 0.3


def build_forecast_samples(
    tracks: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return track rows with a ``target`` within ``HORIZON_S``, adding ``horizon_s``, ``course`` and ``reckoned_km``.

    Windows are partitioned by vessel and day. Rows near midnight are replicated to the adjacent day as context only.
    """
    context_start = add_seconds("reported_at", -HORIZON_S[1])
    context_end = add_seconds("reported_at", _LOOK_BACK_S)
    context_days = buckets_covering(context_start, context_end, DAY_S)
    day_window = Window.partitionBy("mmsi", "day").orderBy("second")
    first_position = F.first(F.struct(*POSITION_COLUMNS))
    displacement = offset_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    should_impute_course = ~is_course_known("cog") & is_reachable(config.max_km_per_s)
    horizon_s = seconds_between("reported_at", "target.reported_at")
    return (
        tracks.withColumns(
            {"second": epoch_s("reported_at"), "day": F.explode(context_days)}
        )
        .withColumns(
            {
                "target": first_position.over(day_window.rangeBetween(*HORIZON_S)),
                "previous": first_position.over(
                    day_window.rangeBetween(-_LOOK_BACK_S, 0)
                ),
            }
        )
        .filter(
            (F.col("day") == time_bucket("reported_at", DAY_S)) & F.isnotnull("target")
        )
        .select(
            "mmsi",
            *POSITION_COLUMNS,
            "target",
            horizon_s.alias("horizon_s"),
            F.when(should_impute_course, F.degrees(F.atan2(*displacement)))
            .otherwise(F.col("cog"))
            .alias("course"),
            (F.col("sog") * KM_PER_S_PER_KNOT * horizon_s).alias("reckoned_km"),
        )
    )


def _cell_sector_key(cell_deg: float, sector_deg: int) -> Column:
    sector = F.floor(F.pmod("course", F.lit(360)) / sector_deg)
    return F.struct(*grid_cells(cell_deg), sector.alias("sector"))


def _scale_km() -> Column:
    return F.greatest("reckoned_km", F.lit(_MIN_SCALE_KM))


def fit_corrections(samples: DataFrame) -> list[DataFrame]:
    """Fit one correction table per resolution: the median of per-vessel mean residuals in each cell and sector."""
    direction = Vector.towards("course")
    displacement = offset_km(
        "latitude", "longitude", "target.latitude", "target.longitude"
    )
    residuals = samples.withColumns(
        {
            "ahead": (displacement.dot(direction) - F.col("reckoned_km")) / _scale_km(),
            "abeam": displacement.dot(direction.to_starboard()) / _scale_km(),
        }
    ).filter(F.hypot("ahead", "abeam") <= _MAX_CORRECTION)
    n_vessels_squared = F.count("*") ** 2
    return [
        residuals.groupBy(_cell_sector_key(*resolution).alias("spot"), "mmsi")
        .agg(F.avg("ahead").alias("ahead"), F.avg("abeam").alias("abeam"))
        .groupBy("spot")
        .agg(
            F.percentile_approx("ahead", 0.5, 1000).alias("usual_ahead"),
            F.percentile_approx("abeam", 0.5, 1000).alias("usual_abeam"),
            (
                n_vessels_squared / (n_vessels_squared + _SHRINKAGE_PRIOR_VESSELS**2)
            ).alias("trust"),
        )
        for resolution in _GRID_RESOLUTIONS
    ]


def apply_corrections(samples: DataFrame, corrections: list[DataFrame]) -> DataFrame:
    """Add ``forecast_latitude`` and ``forecast_longitude``, falling back to dead reckoning if no correction matches."""
    blend_exprs = {
        name: F.col(name)
        + F.coalesce(
            (F.col(f"usual_{name}") - F.col(name)) * F.col("trust"), F.lit(0.0)
        )
        for name in ("ahead", "abeam")
    }
    corrected = samples.withColumns(dict.fromkeys(blend_exprs, F.lit(0.0)))
    for resolution, table in zip(_GRID_RESOLUTIONS, corrections, strict=True):
        joined = corrected.withColumn("spot", _cell_sector_key(*resolution)).join(
            prepare_lookup_table(table), "spot", "left"
        )
        corrected = joined.withColumns(blend_exprs).drop(*table.columns)

    direction = Vector.towards("course")
    along_track = direction.times(F.col("reckoned_km") + F.col("ahead") * _scale_km())
    cross_track = direction.to_starboard().times(F.col("abeam") * _scale_km())
    latitude, longitude = apply_offset(
        "latitude", "longitude", along_track.plus(cross_track)
    )
    return corrected.select(
        *samples.columns,
        latitude.alias("forecast_latitude"),
        longitude.alias("forecast_longitude"),
    )


def forecast_positions(
    tracks: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train on vessels outside the holdout set and return the forecast and actual position for every sample."""
    samples = materialize(
        build_forecast_samples(tracks, config).withColumn(
            "held_out", is_held_out("mmsi")
        )
    )
    return apply_corrections(
        samples, fit_corrections(samples.filter(~F.col("held_out")))
    ).select(
        "mmsi",
        "reported_at",
        "held_out",
        "horizon_s",
        F.col("target.latitude").alias("true_latitude"),
        F.col("target.longitude").alias("true_longitude"),
        "forecast_latitude",
        "forecast_longitude",
    )
