"""Queries on the tracks and identities of individual vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.operators import (
    identities,
    interpolation,
    passages,
    similarity,
    unmixing,
)
from crosswake.operators.cleaning import (
    TRACK_VALUE_COLUMNS,
    clean,
    extract_position_fixes,
)
from crosswake.operators.filters import filter_moving_in_area
from crosswake.operators.jump_filter import remove_jumps
from crosswake.plans.inputs import read_passage_rows, read_reports
from crosswake.sources.tables import read_table


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position fix with the elapsed time, distance and implied speed since the vessel's previous fix."""
    return passages.with_leg_metrics(
        extract_position_fixes(read_reports(spark, data_dir))
    )


def jump_free_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove position jumps relative to the last accepted report, so valid reports after a jump are kept."""
    return remove_jumps(filter_moving_in_area(read_reports(spark, data_dir)))


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate all cleaned tracks onto a common 30-second time grid."""
    return interpolation.resample(
        clean(filter_moving_in_area(read_reports(spark, data_dir)))
    )


def vessel_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each continuous passage in the cleaned tracks."""
    return passages.summarise_passages(read_passage_rows(spark, data_dir)).drop(
        "first", "last"
    )


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the cleaned tracks so that every dropped position can be reconstructed to within 25 metres."""
    return passages.simplify_passages(read_passage_rows(spark, data_dir))


def smoothed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth position noise in the cleaned tracks and estimate speeds from positions alone."""
    return passages.smooth_passages(read_passage_rows(spark, data_dir))


def similar_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each passage to another vessel's passage along nearly the same route."""
    return similarity.find_similar_passages(read_passage_rows(spark, data_dir))


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's names with their validity periods."""
    return identities.build_name_history(read_table(spark, data_dir, "vessel_notices"))


def shared_identifier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MMSIs shared by multiple vessels and the days on which they were shared."""
    return identities.find_shared_mmsi_days(
        extract_position_fixes(read_reports(spark, data_dir))
    )


def split_shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports of every MMSI that was ever shared, with a ``track_id`` identifying each vessel."""
    reports = read_reports(spark, data_dir).select("mmsi", *TRACK_VALUE_COLUMNS)
    return unmixing.split_identifiers(
        reports.join(unmixing.find_shared_identifiers(reports), "mmsi", "left_semi")
    )


def shared_identifier_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters of vessels with shared MMSIs, many of which the standard search drops during cleaning."""
    return unmixing.find_shared_identifier_episodes(read_reports(spark, data_dir))
