"""Incremental jobs, run on the archive split into three loads. Their tables are written to scratch space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosswake.jobs import event_updates, register, track_updates
from crosswake.plans.inputs import read_reports, create_scratch_store
from crosswake.sources.replay import loads
from crosswake.sources.store import TableStore
from crosswake.sources.tables import read_table


def _run_incremental_loads(
    source_df: DataFrame, update_fn: Callable[[TableStore, str, DataFrame], None]
) -> TableStore:
    store = create_scratch_store(source_df.sparkSession)
    for load_id, batch_df in loads(source_df).items():
        update_fn(store, load_id, batch_df)
    return store


def incremental_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks table after all loads, including late-arriving reports."""
    return _run_incremental_loads(
        read_reports(spark, data_dir), track_updates.update_tracks
    ).read(track_updates.TRACKS)


def incremental_collision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collision events table after applying the inserts, updates and retractions from all loads."""
    return _run_incremental_loads(
        read_reports(spark, data_dir), event_updates.update_events
    ).read(event_updates.EVENTS)


def vessel_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads of notices into the vessel register and return the current record for each vessel."""
    notices = read_table(spark, data_dir, "vessel_notices")
    return register.read_register(
        _run_incremental_loads(notices, register.update_register)
    )
