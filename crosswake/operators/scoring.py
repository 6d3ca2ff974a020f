"""Encounter aggregation, collision scoring and qualification checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import all_of
from crosswake.functions.times import seconds_between
from crosswake.operators.approach import with_approach_signals, with_predicted_approach
from crosswake.operators.pairing import PAIR_KEY

# One-millimetre epsilon that avoids division by zero when a distance or its standard deviation is zero.
_FLOOR_KM = 1e-6

# Below this distance hulls may have touched.
_CONTACT_KM = 0.05


def summarise_encounters(
    pairs: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    keys: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Aggregate distance, duration, shape and predicted CPA metrics for each encounter, grouped by ``keys``.

    ``name1`` and ``name2`` come from the earliest report pair; ``closest`` holds the minimum-distance pair.
    """
    signals = with_approach_signals(pairs, keys).transform(
        with_predicted_approach, config
    )
    earliest = F.min(F.struct("time1", "name1", "name2"))
    return signals.groupBy(*keys).agg(
        earliest["name1"].alias("name1"),
        earliest["name2"].alias("name2"),
        F.count("*").alias("n_points"),
        F.count_if("is_local_min").alias("num_minima"),
        F.bool_or("is_approach").cast("int").alias("has_approach"),
        F.bool_or("is_departure").cast("int").alias("has_departure"),
        seconds_between(F.min("time1"), F.max("time1")).alias("time_span_s"),
        F.min("dist_km").alias("min_dist"),
        F.max("dist_km").alias("max_dist"),
        F.stddev_samp("dist_km").alias("dist_stddev"),
        F.max("closing_speed").alias("max_closing_spd"),
        F.count_if("cpa_valid").alias("n_cpa_valid"),
        F.count_if("cog_differs").alias("n_cog_differs"),
        F.min(F.when(F.col("cpa_valid"), F.col("cpa_dist_km"))).alias("best_cpa_km"),
        F.min(F.struct("dist_km", "time1", "lat1", "lon1", "name1", "name2")).alias(
            "closest"
        ),
    )


def with_features(summaries: DataFrame) -> DataFrame:
    """Add the derived features used by the collision score and qualification checks.

    ``cpa_valid_frac`` is a ratio of logarithms, so a few predicted collisions in a long encounter still carry
    weight. ``collision_spike`` is null for a single report pair within contact distance, because its standard
    deviation is undefined.
    """
    n_points = F.col("n_points")
    min_dist = F.col("min_dist")
    inverse_stddev = 1 / (F.col("dist_stddev") + _FLOOR_KM)
    return summaries.withColumns(
        {
            "v_depth_km": F.col("max_dist") - min_dist,
            "cpa_valid_frac": F.log1p("n_cpa_valid") / F.log1p(n_points),
            "cog_diff_frac": F.col("n_cog_differs") / n_points,
            "burst_compactness": n_points / (F.col("time_span_s") + 1),
            "collision_spike": F.when(min_dist < _CONTACT_KM, inverse_stddev).otherwise(
                0.0
            ),
        }
    )


def collision_score() -> Column:
    """Score how closely an encounter resembles a collision: close, brief and on converging courses.

    The score is a weighted sum of features, doubled for a sharp V-shaped distance profile that reaches contact
    distance, plus a fixed bonus for a brief encounter on collision courses. Null if ``collision_spike`` is null.
    """
    min_dist = F.col("min_dist")
    v_depth = F.col("v_depth_km")
    span_s = F.col("time_span_s")
    cpa_valid_frac = F.col("cpa_valid_frac")
    cog_diff_frac = F.col("cog_diff_frac")

    def to_indicator(*conditions: Column) -> Column:
        return F.when(all_of(conditions), 1).otherwise(0)

    # (weight, feature) pairs.
    weighted_features = [
        (5.0, 1 / (min_dist + _FLOOR_KM)),
        (10.0, cpa_valid_frac**3),
        (2.0, v_depth),
        (1.5, cog_diff_frac),
        (100.0, F.log1p("burst_compactness")),
        (10.0, F.log1p("collision_spike")),
        (-20.0, to_indicator(span_s > 600)),
        (20.0, to_indicator(min_dist <= 0.03, F.col("best_cpa_km") <= 0.02)),
    ]
    is_sharp_v = to_indicator(
        min_dist < _CONTACT_KM, v_depth > 0.05, cpa_valid_frac > 0.5
    )
    is_sudden = to_indicator(span_s <= 120, cog_diff_frac >= 0.8, cpa_valid_frac >= 0.8)
    return (
        sum(value * weight for weight, value in weighted_features) * (is_sharp_v + 1)
        + is_sudden * 30.0
    )


def score(
    pairs: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    keys: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Aggregate report pairs into one row per encounter with summary metrics, features and ``collision_score``."""
    return with_features(summarise_encounters(pairs, config, keys)).withColumn(
        "collision_score", collision_score()
    )


def gates(config: SearchConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Return the qualification checks for a scored encounter, keyed by name. A null result counts as a failure."""
    thresholds = config.gates
    return {
        "shape": F.greatest("has_approach", "has_departure", "num_minima") >= 1,
        "points": F.col("n_points") >= thresholds.min_points,
        "span": F.col("time_span_s") <= thresholds.max_span_s,
        "distance": F.col("min_dist") <= config.collision_km,
        "depth": F.col("v_depth_km") >= thresholds.min_depth_km,
        "closing": F.col("max_closing_spd") >= thresholds.min_closing_km_per_s,
        "course": F.col("cog_diff_frac") >= thresholds.min_course_share,
        "spread": F.col("dist_stddev") >= thresholds.min_spread_km,
        "cpa": F.col("cpa_valid_frac") >= thresholds.min_cpa_share,
    }


def qualifies(config: SearchConfig = DEFAULT_CONFIG) -> Column:
    """Return whether a scored encounter passes every qualification check."""
    return all_of(gates(config).values())
