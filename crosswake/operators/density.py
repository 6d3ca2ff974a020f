"""Traffic statistics by map tile and by latitude/longitude grid square."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.functions.geo import MERCATOR_MAX_LATITUDE, map_tile, on_earth
from crosswake.functions.motion import MAX_SPEED_KNOTS
from crosswake.functions.times import DAY_S, bucket_start
from crosswake.operators.filters import has_valid_position

SQUARE_KEY = ("lat_square", "lon_square")
SQUARES_PER_DEGREE = 10

# A sketch retains the 2**12 smallest hashes: counts are exact up to that many vessels, within about 1.6% beyond.
_SKETCH_BITS = 12

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _square_columns() -> list[Column]:
    return [
        F.floor(F.col(coordinate) * SQUARES_PER_DEGREE).cast("int").alias(name)
        for coordinate, name in zip(("latitude", "longitude"), SQUARE_KEY, strict=True)
    ]


def compute_density_tiles(
    fixes: DataFrame, zoom_levels: Sequence[int] = (6, 10, 14)
) -> DataFrame:
    """Count fixes and distinct vessels per web map tile. Lower zoom levels are rolled up from the highest."""
    max_zoom = max(zoom_levels)
    x, y = map_tile("latitude", "longitude", max_zoom)
    tiles = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            F.shiftright("x", max_zoom - zoom).alias("tile_x"),
            F.shiftright("y", max_zoom - zoom).alias("tile_y"),
        )
        for zoom in zoom_levels
    ]
    return (
        fixes.filter(F.abs("latitude") <= MERCATOR_MAX_LATITUDE)
        .groupBy(x.alias("x"), y.alias("y"), "mmsi")
        .agg(F.count("*").alias("n_fixes"))
        .select(F.inline(F.array(*tiles)), "mmsi", "n_fixes")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            F.count_distinct("mmsi").alias("n_vessels"),
        )
    )


def build_daily_vessel_sketches(reports: DataFrame) -> DataFrame:
    """Count reports and build a mergeable theta sketch of ``vessels`` per grid square and UTC day."""
    return (
        reports.filter(has_valid_position())
        .groupBy(
            *_square_columns(),
            bucket_start("reported_at", DAY_S).alias("day_start"),
            "mmsi",
        )
        .agg(F.count("*").alias("n_reports"))
        .groupBy(*SQUARE_KEY, "day_start")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.theta_sketch_agg("mmsi", _SKETCH_BITS).alias("vessels"),
        )
    )


def estimate_vessel_counts(sketches: DataFrame, period_name: Column) -> DataFrame:
    """Merge daily sketches into approximate distinct vessel counts per grid square and period.

    Filter the sketches first to select a date range.
    """
    return sketches.groupBy(*SQUARE_KEY, period_name.alias("period_name")).agg(
        F.sum("n_reports").alias("n_reports"),
        F.theta_sketch_estimate(F.theta_union_agg("vessels", _SKETCH_BITS)).alias(
            "approx_vessels"
        ),
    )


def estimate_speed_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of moving vessels' measured speeds per grid square, as ``sog_p<percentile>`` columns."""
    quantiles = F.percentile_approx(
        "sog", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        reports.filter(on_earth() & F.col("sog").between(1.0, MAX_SPEED_KNOTS))
        .groupBy(*_square_columns())
        .agg(
            F.count("*").alias("n_reports"),
            *(
                quantiles[index].alias(f"sog_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
