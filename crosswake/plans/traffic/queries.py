"""Queries on traffic and risk by location, port, route and vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.functions.times import utc_day
from crosswake.jobs.sketches import VESSEL_SKETCHES, append_sketches
from crosswake.operators import density, domains, risk, visits
from crosswake.operators.cleaning import extract_position_fixes
from crosswake.plans.inputs import read_reports, create_scratch_store, search_archive
from crosswake.sources.tables import read_table


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry and last-seen times of each vessel's visits to each search area."""
    return visits.area_visits(
        read_reports(spark, data_dir), read_table(spark, data_dir, "search_areas")
    )


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port calls in which a vessel was stationary for at least ten minutes."""
    return visits.detect_port_calls(
        read_reports(spark, data_dir), read_table(spark, data_dir, "ports")
    )


def route_encounter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and their close encounters for each pair of ports."""
    return risk.compute_route_encounter_rates(
        visits.build_trips(port_calls(spark, data_dir)),
        search_archive(spark, data_dir).episodes,
    )


def vessel_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's close encounters per distance sailed."""
    search = search_archive(spark, data_dir)
    return risk.compute_vessel_encounter_rates(search.episodes, search.tracks)


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounter hotspots, by absolute count and relative to local traffic."""
    search = search_archive(spark, data_dir)
    return risk.compute_hotspots(search.episodes, search.tracks)


def danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high encounter counts into connected zones."""
    return risk.find_danger_zones(search_archive(spark, data_dir).episodes)


def ship_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed clearance ahead, abeam and astern for each vessel size class."""
    return domains.compute_ship_domains(
        search_archive(spark, data_dir).tracks,
        read_table(spark, data_dir, "vessel_notices"),
    )


def traffic_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position fixes and vessels per web map tile at three zoom levels."""
    return density.compute_density_tiles(
        extract_position_fixes(read_reports(spark, data_dir))
    )


def approx_cell_vessel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessel counts per grid cell, daily and overall, from stored daily sketches."""
    store = create_scratch_store(spark)
    append_sketches(store, "archive", read_reports(spark, data_dir))
    sketches = store.read(VESSEL_SKETCHES)
    daily_counts = density.estimate_vessel_counts(
        sketches, utc_day("day_start").cast("string")
    )
    return daily_counts.unionByName(
        density.estimate_vessel_counts(sketches, F.lit("all"))
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per grid cell."""
    return density.estimate_speed_quantiles(read_reports(spark, data_dir))
