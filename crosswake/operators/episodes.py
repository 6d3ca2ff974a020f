"""Sessionize report pairs into episodes: separate encounters between two vessels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import is_false_or_null, extract_struct_fields
from crosswake.functions.geo import Vector
from crosswake.functions.motion import course_difference, is_course_known
from crosswake.functions.times import epoch_s
from crosswake.operators.approach import both_courses_known
from crosswake.operators.events import build_events
from crosswake.operators.pairing import PAIR_KEY, self_join_nearby
from crosswake.operators.proximity import ProximityBounds
from crosswake.operators.scoring import qualifies, score

EPISODE_KEY = (*PAIR_KEY, "started_at")

# A gap longer than this between two vessels' report pairs starts a new episode.
EPISODE_GAP_S = 600

# Course difference thresholds for the COLREGs encounter situations.
HEAD_ON_DEG = 170.0
OVERTAKING_DEG = 67.5


def _with_episode_start(
    pairs: DataFrame, output_col: str, time_col: str, numeric_time: Column, max_gap: int
) -> DataFrame:
    """Add each episode's first ``time_col`` as ``output_col``, splitting at ``numeric_time`` gaps over ``max_gap``."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy(time_col)
    is_episode_start = is_false_or_null(
        numeric_time - F.lag(numeric_time).over(pair_window) <= max_gap
    )
    running_window = pair_window.rowsBetween(Window.unboundedPreceding, 0)
    return pairs.withColumn(
        output_col, F.when(is_episode_start, F.col(time_col))
    ).withColumn(output_col, F.max(output_col).over(running_window))


def with_episode(pairs: DataFrame, max_gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Add ``started_at`` to report pairs. Together with the vessel pair, it forms the episode key."""
    return _with_episode_start(
        pairs, "started_at", "time1", epoch_s("time1"), max_gap_s
    )


def summarise_episodes(episode_pairs: DataFrame) -> DataFrame:
    """Return each episode's end time and point count, and the time, position and distance of its closest approach."""
    closest = F.min(F.struct("dist_km", "time1", "lat1", "lon1"))
    return episode_pairs.groupBy(*EPISODE_KEY).agg(
        F.max("time1").alias("ended_at"),
        F.count("*").alias("n_points"),
        closest["dist_km"].alias("min_dist_km"),
        closest["time1"].alias("closest_at"),
        closest["lat1"].alias("lat"),
        closest["lon1"].alias("lon"),
    )


def episode_events(
    episode_pairs: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score each episode independently and return collision events for those that qualify."""
    return build_events(
        score(episode_pairs, config, EPISODE_KEY).filter(qualifies(config)),
        ["started_at"],
    )


def classify_situations(episode_pairs: DataFrame) -> DataFrame:
    """Classify each episode as head-on, crossing or overtaking from its first report pair with both courses known."""
    motion_cols = ("time1", "sog1", "cog1", "sog2", "cog2")
    course_diff = course_difference("cog1", "cog2")
    situation = (
        F.when(course_diff >= HEAD_ON_DEG, "head_on")
        .when(course_diff >= OVERTAKING_DEG, "crossing")
        .when(course_diff.isNotNull(), "overtaking")
        .otherwise("unknown")
    )
    relative_knots = (
        Vector.towards("cog2", "sog2").minus(Vector.towards("cog1", "sog1")).length()
    )
    return (
        episode_pairs.groupBy(*EPISODE_KEY)
        .agg(
            F.min(F.when(both_courses_known(), F.struct(*motion_cols))).alias("judged")
        )
        .select(*EPISODE_KEY, *extract_struct_fields("judged", *motion_cols))
        .select(
            *EPISODE_KEY,
            F.col("time1").alias("judged_at"),
            situation.alias("situation"),
            course_diff.alias("cog_diff"),
            relative_knots.alias("relative_knots"),
        )
    )


def find_parallel_runs(
    tracks: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    max_gap_buckets: int = 4,
    min_buckets: int = 5,
) -> DataFrame:
    """Find runs of time buckets where two nearby vessels, including pilot boats and tugs, have parallel courses."""
    tracks_with_course = tracks.filter(is_course_known("cog")).select(
        "mmsi", "time_bucket", "latitude", "longitude", "sog", "cog"
    )
    is_parallel = course_difference("cog1", "cog2") <= config.parallel_deg
    parallel_pairs = self_join_nearby(
        tracks_with_course, ProximityBounds(config.pair_radius_km)
    ).filter(is_parallel)
    return (
        _with_episode_start(
            parallel_pairs, "first_bucket", "clock1", F.col("clock1"), max_gap_buckets
        )
        .groupBy(*PAIR_KEY, "first_bucket")
        .agg(
            F.max("clock1").alias("last_bucket"),
            F.count("*").alias("n_buckets"),
            F.avg("dist_km").alias("mean_dist_km"),
            F.avg((F.col("sog1") + F.col("sog2")) / 2).alias("mean_sog"),
        )
        .filter(F.col("n_buckets") >= min_buckets)
    )
