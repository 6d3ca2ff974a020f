"""Queries on vessel encounters beyond the single most likely collision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.operators import (
    episodes,
    exposure,
    interpolation,
    neighbours,
    network,
    unseen,
)
from crosswake.plans.inputs import read_reports, search_archive
from crosswake.sources.scratch import materialize


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter between two vessels."""
    return search_archive(spark, data_dir).episodes


def episode_collision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collision events scored per encounter, so that grid cell boundaries and repeat encounters mask none."""
    return search_archive(spark, data_dir).episode_events


def encounter_situation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encounter as head-on, crossing or overtaking, and include the vessels' relative speed."""
    return episodes.classify_situations(search_archive(spark, data_dir).episode_pairs)


def simultaneous_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encounter's closest approach from time-aligned positions, not reports up to a minute apart."""
    search = search_archive(spark, data_dir)
    return interpolation.compute_simultaneous_approach(
        materialize(search.episodes), search.tracks
    )


def unseen_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close encounters with no close report pair because they occurred between reports or in a reporting gap."""
    search = search_archive(spark, data_dir)
    return unseen.find_undetected_encounters(search.tracks, search.episodes)


def resting_vessel_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how close traffic came to each stationary vessel, which the collision search does not cover."""
    stops = exposure.detect_stops(read_reports(spark, data_dir))
    return exposure.with_passing_traffic(stops, search_archive(spark, data_dir).tracks)


def side_by_side_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels sailing together, such as escorts, tows and pilot boardings."""
    return episodes.find_parallel_runs(search_archive(spark, data_dir).tracks)


def collision_course_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels on a collision course while they are still up to two nautical miles apart."""
    return neighbours.find_collision_courses(search_archive(spark, data_dir).tracks)


def nearest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest other vessels for each cleaned report."""
    return neighbours.find_nearest_vessels(search_archive(spark, data_dir).tracks)


def worldwide_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moving vessels within 200 metres of each other worldwide, aggregated by pair and day."""
    return neighbours.find_close_pairs_worldwide(read_reports(spark, data_dir))


def multi_vessel_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group encounters that share a vessel at about the same time into situations of three or more vessels."""
    return network.find_multi_vessel_situations(
        search_archive(spark, data_dir).episodes
    )


def encounter_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's centrality in the close-encounter graph."""
    return network.centrality(search_archive(spark, data_dir).episodes)
