"""Queries that gather evidence on detected events and reported incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.operators import evidence, hulls, incidents
from crosswake.plans.inputs import read_reports, search_archive
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import read_table


def _materialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(search_archive(spark, data_dir).events)


def event_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vessel slowed, stopped or swerved around the time of a suspected collision."""
    return evidence.summarise_manoeuvres(
        _materialize_events(spark, data_dir), read_reports(spark, data_dir)
    ).drop("collision_time")


def event_vessel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' latest declared type, length, draught and destination as of each event."""
    return evidence.get_vessel_details_at_event(
        _materialize_events(spark, data_dir),
        read_table(spark, data_dir, "vessel_notices"),
    )


def hull_contact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a hull contact, a miss or inconclusive."""
    notices, antennas = (
        read_table(spark, data_dir, name)
        for name in ("vessel_notices", "antenna_offsets")
    )
    return hulls.detect_hull_contacts(
        _materialize_events(spark, data_dir),
        read_reports(spark, data_dir),
        notices,
        antennas,
    )


def incident_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks of the vessels named in each reported incident, from ten minutes before to ten after."""
    incident_reports = read_table(spark, data_dir, "incident_reports")
    return incidents.get_incident_trajectories(
        incident_reports, read_reports(spark, data_dir)
    )


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the other vessels that were within one nautical mile of each reported incident."""
    return incidents.find_witnesses(
        read_table(spark, data_dir, "incident_reports"), read_reports(spark, data_dir)
    )


def incident_detection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported incidents with detected events to find matches, missed incidents and unreported events."""
    events = materialize(search_archive(spark, data_dir).episode_events)
    return incidents.reconcile_incidents(
        read_table(spark, data_dir, "incident_reports"), events
    )
