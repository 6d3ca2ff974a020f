"""Queries on data quality and the effect of the search configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.operators import diagnostics, filters, quality
from crosswake.plans.inputs import read_reports, search_archive
from crosswake.sources.scratch import materialize


def filter_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports rejected by each filter rule."""
    return filters.count_rejections(read_reports(spark, data_dir))


def vessel_day_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicates, missing values, late reports and the longest reporting gap per transponder and day."""
    return quality.compute_daily_quality(read_reports(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each search stage, to help detect empty stages."""
    search = search_archive(spark, data_dir)
    return diagnostics.count_rows_by_stage(
        read_reports(spark, data_dir), search.tracks, search.scored_pairs
    )


def nearest_pair_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 nearest vessel pairs before the qualification filters and the 50 nearest after them."""
    return diagnostics.list_nearest_pairs(
        materialize(search_archive(spark, data_dir).scored_pairs)
    )


def gate_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which qualification filters reject vessel pairs, to guide tuning."""
    return diagnostics.summarise_filter_failures(
        search_archive(spark, data_dir).scored_pairs
    )


def search_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidates and the top-ranked pair across pair radii from 100 to 500 metres."""
    return diagnostics.run_radius_sweep(search_archive(spark, data_dir).tracks)
