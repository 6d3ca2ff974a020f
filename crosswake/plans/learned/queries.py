"""Queries that train a model on the archive and apply it to the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.learning.collision_score import predict_collision_probabilities
from crosswake.learning.position_forecast import forecast_positions
from crosswake.learning.ship_type import predict_types
from crosswake.learning.traffic_patterns import cluster_traffic_patterns
from crosswake.learning.unusual_movement import score_movement_anomalies
from crosswake.operators.passages import summarise_passages
from crosswake.plans.inputs import read_passage_rows, read_reports, search_archive
from crosswake.sources.tables import read_table


def learned_collision_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each reported incident was a collision, using only vessel movement."""
    return predict_collision_probabilities(
        read_table(spark, data_dir, "incident_reports"), read_reports(spark, data_dir)
    )


def learned_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's type from its movement, to identify pilot boats and tugs regardless of name."""
    return predict_types(
        read_reports(spark, data_dir), read_table(spark, data_dir, "vessel_notices")
    )


def learned_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vessel's position five minutes ahead, accounting for the turns that other vessels made."""
    return forecast_positions(search_archive(spark, data_dir).tracks)


def learned_traffic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passages into 12 traffic patterns by their start and end positions."""
    return cluster_traffic_patterns(
        summarise_passages(read_passage_rows(spark, data_dir))
    )


def learned_unusual_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each passage by how far its speeds and courses deviate from the local baseline along its route."""
    return score_movement_anomalies(read_passage_rows(spark, data_dir))
