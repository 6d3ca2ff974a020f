"""Shared inputs for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.operators.passages import with_passage
from crosswake.search import CollisionSearch
from crosswake.sources.scratch import create_scratch_folder
from crosswake.sources.store import TableStore
from crosswake.sources.tables import read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of position reports."""
    return read_table(spark, data_dir, "position_reports")


def search_archive(spark: SparkSession, data_dir: str) -> CollisionSearch:
    """Create a collision search over the full archive with the default configuration."""
    return CollisionSearch.of(read_reports(spark, data_dir))


def read_passage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's cleaned tracks with each row assigned to a passage."""
    return with_passage(search_archive(spark, data_dir).tracks)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty temporary table store that lasts until the application ends."""
    return TableStore(spark, create_scratch_folder(spark, "store").path)
