"""Search diagnostics: row counts per stage, filter failures and sensitivity to the pair radius."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import is_false_or_null
from crosswake.operators.events import select_top_n, score_sort_key
from crosswake.operators.filters import passes_search_filters
from crosswake.operators.pairing import PAIR_KEY, ping_pairs
from crosswake.operators.scoring import gates, qualifies, score

STAGES = ("raw", "filtered", "clean", "ping_pairs", "vessel_pairs", "qualified")
SWEEP_RADII_M = (100, 150, 200, 300, 500)

_LISTING_COLUMNS = (
    *PAIR_KEY,
    "name1",
    "name2",
    "n_points",
    "num_minima",
    "has_approach",
    "has_departure",
    "time_span_s",
    "min_dist",
    "v_depth_km",
    "dist_stddev",
    "cog_diff_frac",
    "cpa_valid_frac",
    "max_closing_spd",
    "best_cpa_km",
)
# Decimal places per column in the listing of all pairs.
_LISTING_DECIMALS = {
    "dist_stddev": 6,
    "max_closing_spd": 6,
    "cog_diff_frac": 3,
    "cpa_valid_frac": 3,
}


def _aggregate_counts(df: DataFrame, **counts: Column) -> DataFrame:
    stages = [
        F.struct(
            F.lit(STAGES.index(stage) + 1).alias("stage_no"),
            F.lit(stage).alias("stage"),
            count.alias("n_rows"),
        )
        for stage, count in counts.items()
    ]
    return df.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def count_rows_by_stage(
    reports: DataFrame,
    tracks: DataFrame,
    scored_pairs: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the output row count of each stage in ``STAGES``, including stages with no rows."""
    row_count = F.count("*")
    pair_counts = _aggregate_counts(
        scored_pairs,
        ping_pairs=F.coalesce(F.sum("n_points"), F.lit(0)),
        vessel_pairs=row_count,
        qualified=F.count_if(qualifies(config)),
    )
    report_counts = _aggregate_counts(
        reports, raw=row_count, filtered=F.count_if(passes_search_filters(config))
    )
    return report_counts.unionByName(
        _aggregate_counts(tracks, clean=row_count)
    ).unionByName(pair_counts)


def top_candidates(qualified_pairs: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` highest-scoring qualified pairs with their scoring metrics."""
    metric_cols = (
        "collision_score",
        "min_dist",
        "best_cpa_km",
        "v_depth_km",
        "cog_diff_frac",
        "cpa_valid_frac",
    )
    return select_top_n(
        qualified_pairs.select(*PAIR_KEY, *metric_cols), score_sort_key(), n
    )


def list_nearest_pairs(
    scored_pairs: DataFrame, config: SearchConfig = DEFAULT_CONFIG, n: int = 50
) -> DataFrame:
    """List the ``n`` nearest vessel pairs before (``listing`` 'all') and after ('qualified') qualification filters."""

    def build_listing(name: str, pairs: DataFrame) -> DataFrame:
        nearest = select_top_n(
            pairs.select(*_LISTING_COLUMNS), F.struct("min_dist", *PAIR_KEY), n
        )
        return nearest.select(F.lit(name).alias("listing"), "*")

    rounded_cols = {
        name: F.round(name, decimals) for name, decimals in _LISTING_DECIMALS.items()
    }
    unfiltered = build_listing("all", scored_pairs).withColumns(rounded_cols)
    return unfiltered.unionByName(
        build_listing("qualified", scored_pairs.filter(qualifies(config)))
    )


def summarise_filter_failures(
    scored_pairs: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the pairs that fail each filter and those that fail only that filter, with the latter's best score."""
    failure_flags = {
        name: is_false_or_null(predicate) for name, predicate in gates(config).items()
    }
    flagged = scored_pairs.select(
        "collision_score",
        *(failed.alias(name) for name, failed in failure_flags.items()),
    )
    has_single_failure = sum(F.col(name).cast("int") for name in failure_flags) == 1
    filter_stats = [
        F.struct(
            F.lit(name).alias("gate"),
            F.count_if(name).alias("n_failed"),
            F.count_if(F.col(name) & has_single_failure).alias("n_only"),
            F.max(
                F.when(F.col(name) & has_single_failure, F.col("collision_score"))
            ).alias("best_lost_score"),
        )
        for name in failure_flags
    ]
    return flagged.agg(F.array(*filter_stats).alias("counts")).select(
        F.inline("counts")
    )


def run_radius_sweep(
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    radii_m: Sequence[int] = SWEEP_RADII_M,
) -> DataFrame:
    """Return the pair counts and the highest-scoring qualified pair for each pair radius.

    Tracks are paired once, at the largest radius. Within a smaller radius, a report has either the same nearest
    neighbour or none, so the other radii only need a filter.
    """
    radius_col = F.explode(F.lit(sorted(set(radii_m)))).alias("radius_m")
    max_radius_pairs = ping_pairs(
        tracks, replace(config, pair_radius_km=max(radii_m) / 1000)
    )
    pairs = max_radius_pairs.select("*", radius_col).filter(
        F.col("dist_km") <= F.col("radius_m") / 1000
    )
    is_qualified = qualifies(config)
    best_pair = F.min_by(
        F.struct(*PAIR_KEY, "collision_score"), F.when(is_qualified, score_sort_key())
    )
    counts = {
        "n_ping_pairs": F.sum("n_points"),
        "n_vessel_pairs": F.count("*"),
        "n_qualified": F.count_if(is_qualified),
    }
    radius_stats = (
        score(pairs, config, [*PAIR_KEY, "radius_m"])
        .groupBy("radius_m")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            best_pair["mmsi1"].alias("best_mmsi1"),
            best_pair["mmsi2"].alias("best_mmsi2"),
            best_pair["collision_score"].alias("best_score"),
        )
    )
    radii = tracks.sparkSession.range(1, numPartitions=1).select(radius_col)
    return radii.join(radius_stats, "radius_m", "left").fillna(0, list(counts))
