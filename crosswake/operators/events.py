"""Build and rank collision events from qualified encounters, and extract the surrounding trajectories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.operators.joins import join_reports_in_window
from crosswake.operators.pairing import PAIR_KEY, explode_pair_vessels

EVENT_KEY = (*PAIR_KEY, "collision_time")
EVENT_COLUMNS = (
    *PAIR_KEY,
    "name1",
    "name2",
    "collision_time",
    "lat",
    "lon",
    "distance_km",
    "confidence_hits",
    "num_minima",
    "time_span_s",
)

# Seconds of track data to include before and after an event.
TRAJECTORY_WINDOW_S = 600


def build_events(encounters: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build an event from the closest report pair of each scored encounter.

    The time and position come from the first vessel's report, not a midpoint.
    """
    closest = F.col("closest")
    return encounters.select(
        *group_cols,
        *PAIR_KEY,
        closest["name1"].alias("name1"),
        closest["name2"].alias("name2"),
        closest["time1"].alias("collision_time"),
        closest["lat1"].alias("lat"),
        closest["lon1"].alias("lon"),
        closest["dist_km"].alias("distance_km"),
        F.col("n_points").alias("confidence_hits"),
        "num_minima",
        "time_span_s",
        "collision_score",
    )


def score_sort_key() -> Column:
    """Return a sort key that orders by descending ``collision_score``, breaking ties by ascending MMSIs."""
    return F.struct(-F.col("collision_score"), *PAIR_KEY)


def select_top_n(pairs: DataFrame, sort_key: Column, n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``sort_key``, with their 1-based rank in ``place``."""
    entry = F.struct(sort_key.alias("rank"), F.struct(*pairs.columns).alias("row"))
    return (
        pairs.orderBy(sort_key)
        .limit(n)
        .select(
            F.posexplode(F.sort_array(F.collect_list(entry))).alias("index", "entry")
        )
        .select((F.col("index") + 1).alias("place"), "entry.row.*")
    )


def best_event(events: DataFrame) -> DataFrame:
    """Return the highest-scoring event, or an empty DataFrame if there are no events."""
    return events.orderBy(score_sort_key()).limit(1)


def select_best_events(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the highest-scoring event per group, with the group's event count in ``n_qualified``."""
    event = F.struct(*events.drop(*group_cols).columns)
    return (
        events.groupBy(*group_cols)
        .agg(
            F.min_by(event, score_sort_key()).alias("best"),
            F.count("*").alias("n_qualified"),
        )
        .select(*group_cols, "best.*", "n_qualified")
    )


def phase(is_approach: Column) -> Column:
    """Label a trajectory point as approach (before the event) or departure (after it)."""
    return F.when(is_approach, "approach").otherwise("departure")


def trajectories(
    events: DataFrame, tracks: DataFrame, window_s: int = TRAJECTORY_WINDOW_S
) -> DataFrame:
    """Return both vessels' track rows around each event, with the event columns, ``offset_s`` and ``phase``."""
    event_tracks = join_reports_in_window(
        explode_pair_vessels(events),
        tracks.drop("time_bucket"),
        "collision_time",
        window_s,
    )
    return event_tracks.withColumn(
        "phase", phase(F.col("reported_at") <= F.col("collision_time"))
    )


def format_trajectory_listing(event_tracks: DataFrame) -> DataFrame:
    """Drop the event columns from a single event's ``trajectories`` and sort by vessel and time."""
    return event_tracks.drop(*EVENT_COLUMNS, "collision_score").orderBy(
        "mmsi", "reported_at"
    )
