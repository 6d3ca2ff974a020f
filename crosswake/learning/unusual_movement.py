"""Score passages for anomalies relative to the typical speeds and courses in each grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.functions.geo import grid_cells
from crosswake.functions.motion import is_course_known
from crosswake.operators.cleaning import POSITION_COLUMNS
from crosswake.operators.joins import prepare_lookup_table
from crosswake.operators.passages import PASSAGE_KEY
from crosswake.sources.scratch import materialize

CELL_DEG = 0.05
SECTOR_DEG = 45

# Ratio of each speed band's upper bound to its lower bound.
SPEED_BAND_RATIO = 1.6

# Prior probability of any speed/course bin in a cell that no other vessel has visited.
_PRIOR_SHARE = 0.1

_CELL_KEY = ["lat_cell", "lon_cell"]
_MOTION_KEY = [*_CELL_KEY, "band", "sector"]


def _compute_surprisal(motion_bins: DataFrame) -> DataFrame:
    """Compute the surprisal, in bits, of each observed speed/course bin relative to other vessels in the cell.

    Uses leave-one-out counts of distinct vessels rather than report counts, so a vessel cannot lower its
    own score by repeating a behaviour.
    """
    cell_counts = motion_bins.groupBy(*_CELL_KEY).agg(
        F.count_distinct("mmsi").alias("n_at_place")
    )
    bin_counts = motion_bins.groupBy(*_MOTION_KEY).agg(
        F.count_distinct("mmsi").alias("n_alike")
    )
    probability = (F.col("n_alike") - 1 + _PRIOR_SHARE) / F.col("n_at_place")
    return bin_counts.join(cell_counts, _CELL_KEY).select(
        *_MOTION_KEY, (-F.log2(probability)).alias("surprise")
    )


def score_movement_anomalies(passage_rows: DataFrame) -> DataFrame:
    """Return one row per passage with its mean surprisal as ``unusual_score``, plus the peak and its location.

    A score of 1 means half the other vessels in the cell move similarly; 7 means fewer than one in a hundred do. Rows
    with an unknown course are not scored, and a passage with only such rows scores 0.
    """
    band = F.floor(F.log(SPEED_BAND_RATIO, F.greatest("sog", F.lit(1.0))))
    sector = F.when(is_course_known("cog"), F.floor(F.col("cog") / SECTOR_DEG))
    motion_bins = materialize(
        passage_rows.groupBy(
            *PASSAGE_KEY,
            *grid_cells(CELL_DEG),
            band.alias("band"),
            sector.alias("sector"),
        ).agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
        )
    )
    n_rows = F.col("n_rows")
    surprisal = F.col("surprise")
    mean_surprisal = F.try_divide(
        F.sum(surprisal * n_rows), F.sum(F.when(surprisal.isNotNull(), n_rows))
    )
    peak = F.max(F.struct(F.coalesce(surprisal, F.lit(0.0)).alias("surprise"), "first"))
    return (
        motion_bins.join(
            prepare_lookup_table(
                _compute_surprisal(motion_bins.dropna(subset="sector"))
            ),
            _MOTION_KEY,
            "left",
        )
        .groupBy(*PASSAGE_KEY)
        .agg(
            F.sum(n_rows).alias("n_points"),
            F.coalesce(mean_surprisal, F.lit(0.0)).alias("unusual_score"),
            peak["surprise"].alias("peak_score"),
            peak["first"]["reported_at"].alias("peak_at"),
            peak["first"]["latitude"].alias("peak_latitude"),
            peak["first"]["longitude"].alias("peak_longitude"),
        )
    )
