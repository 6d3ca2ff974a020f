"""Queries for each stage of the collision search over the archive, plus its reports and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.jobs.collision_search import write_report
from crosswake.operators import (
    approach,
    cleaning,
    drawings,
    events,
    filters,
    pairing,
    presentation,
    scoring,
)
from crosswake.operators.diagnostics import top_candidates
from crosswake.operators.pairing import PAIR_KEY
from crosswake.plans.inputs import read_reports, search_archive
from crosswake.search import CollisionSearch
from crosswake.sources.scratch import materialize, create_scratch_folder
from crosswake.sources.tables import read_table


def moving_vessels_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from moving Class A vessels with valid MMSIs in the search area."""
    return filters.filter_moving_in_area(read_reports(spark, data_dir)).drop(
        "type_of_mobile", "received_at"
    )


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessel tracks without position jumps or duplicates, downsampled to one report per 30 seconds."""
    return cleaning.clean(filters.filter_moving_in_area(read_reports(spark, data_dir)))


def ping_motion_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reports eligible for pairing, with their velocity, grid cell and time bucket."""
    return pairing.compute_motion_vectors(read_reports(spark, data_dir))


def close_ping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair near-simultaneous reports from different vessels within 200 metres in the same grid cell."""
    return search_archive(spark, data_dir).ping_pairs.withColumn(
        "pair_id", pairing.pair_id()
    )


def close_ping_pairs_across_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair near-simultaneous reports from different vessels within 200 metres, including across grid cells."""
    return pairing.ping_pairs(search_archive(spark, data_dir).tracks, across_cells=True)


def ping_pair_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time and distance of the closest point of approach (CPA) for each close ping pair."""
    predicted = approach.with_predicted_approach(
        search_archive(spark, data_dir).ping_pairs
    )
    return predicted.select(
        *PAIR_KEY,
        "time1",
        "cog_diff",
        "cog_differs",
        "t_cpa_s",
        "cpa_dist_km",
        "cpa_valid",
    )


def ping_pair_approach_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each close ping pair as approaching, at a local minimum distance or departing."""
    signals = approach.with_approach_signals(search_archive(spark, data_dir).ping_pairs)
    return signals.select(
        *PAIR_KEY,
        "time1",
        "dist_km",
        "closing_speed",
        "is_approach",
        "is_departure",
        "is_local_min",
    )


def vessel_pair_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distances, duration, encounter shape and predicted approach of each close vessel pair."""
    return scoring.summarise_encounters(
        search_archive(spark, data_dir).ping_pairs
    ).drop("closest")


def vessel_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and collision score of each close vessel pair."""
    features = (
        "v_depth_km",
        "cpa_valid_frac",
        "cog_diff_frac",
        "burst_compactness",
        "collision_spike",
    )
    return search_archive(spark, data_dir).scored_pairs.select(
        *PAIR_KEY, *features, "collision_score"
    )


def qualified_vessel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessel pairs whose encounter looks like a collision rather than sailing side by side."""
    qualified = search_archive(spark, data_dir).qualified_pairs
    return qualified.select(
        *PAIR_KEY,
        "name1",
        "name2",
        "n_points",
        "time_span_s",
        "min_dist",
        "collision_score",
    )


def top_collision_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring qualified vessel pairs."""
    return top_candidates(search_archive(spark, data_dir).qualified_pairs)


def all_collision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and position of closest approach for each qualified vessel pair."""
    return search_archive(spark, data_dir).events


def best_collision_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely collision in the archive, or an empty DataFrame if no pair qualifies."""
    return search_archive(spark, data_dir).best_event.select(*events.EVENT_COLUMNS)


def daily_best_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely collision per UTC day, searching each day independently."""
    return CollisionSearch.per_day(read_reports(spark, data_dir)).best_event.drop(
        "n_qualified"
    )


def area_best_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely collision per search area, searching each area independently."""
    areas = read_table(spark, data_dir, "search_areas")
    return CollisionSearch.per_area(read_reports(spark, data_dir), areas).best_event


def collision_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' tracks within ten minutes of the most likely collision, by vessel and time."""
    search = search_archive(spark, data_dir)
    return events.format_trajectory_listing(
        events.trajectories(search.best_event, search.tracks)
    )


def collision_text_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report on the most likely collision to ``results.txt`` and return its lines."""
    lines = materialize(
        presentation.format_event_report(search_archive(spark, data_dir).best_event)
    )
    write_report(lines, output_dir or create_scratch_folder(spark, "report").path)
    return lines


def _get_all_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    search = search_archive(spark, data_dir)
    return events.trajectories(search.events, search.tracks)


def event_map_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's map layer: both vessels' projected tracks, with phases and endpoint markers."""
    layer = presentation.build_map_tracks(_get_all_trajectories(spark, data_dir))
    return layer.select(
        *PAIR_KEY, "mmsi", "reported_at", "phase", "marker", "x_m", "y_m"
    )


def event_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map extent and annotations for each event."""
    return presentation.build_map_frames(_get_all_trajectories(spark, data_dir)).drop(
        "collision_time"
    )


def event_map_drawings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an SVG map for each event."""
    return drawings.render_event_maps(_get_all_trajectories(spark, data_dir))
