"""File-based jobs, run on the deliveries stored in ``report_lines``. Files and tables are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.jobs import merge
from crosswake.jobs.case_files import write_case_files
from crosswake.jobs.collision_search import search_files
from crosswake.plans.inputs import read_reports, create_scratch_store
from crosswake.sources.replay import restore_files
from crosswake.sources.scratch import create_scratch_folder
from crosswake.sources.tables import read_table


def _restore_to_scratch(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "files")
    restore_files(read_table(spark, data_dir, "report_lines"), folder)
    return folder.path


def collision_search_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the most likely collision in the delivered files, and write its report, tracks, map and listings."""
    output_dir = output_dir or create_scratch_folder(spark, "report").path
    return search_files(spark, _restore_to_scratch(spark, data_dir), output_dir).event


def event_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all source fields for every event's tracks, and write each event's report, tracks and map."""
    output_dir = output_dir or create_scratch_folder(spark, "cases").path
    return write_case_files(
        spark, _restore_to_scratch(spark, data_dir), output_dir
    ).fields
