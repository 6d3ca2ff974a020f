"""Streaming jobs run on a replay of the archive. Their tables and checkpoints are written to scratch storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from crosswake.jobs.track_updates import TRACKS
from crosswake.plans.inputs import read_reports, create_scratch_store
from crosswake.sources.store import TableStore
from crosswake.sources.tables import read_table
from crosswake.streaming import collisions, ingest, monitoring
from crosswake.streaming.replay import StreamingJob, replay_files, replay_reports
from crosswake.streaming.sinks import read_appended


def _run_replay(spark: SparkSession, data_dir: str, job: StreamingJob) -> TableStore:
    store = create_scratch_store(spark)
    replay_reports(read_reports(spark, data_dir), job, store.root.path)
    return store


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time messages, deduplicated across receivers."""
    return _run_replay(spark, data_dir, ingest.drop_repeats).read(ingest.MESSAGES)


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position of each vessel."""
    return _run_replay(spark, data_dir, ingest.track_latest_positions).read(
        ingest.LATEST_POSITIONS
    )


def stream_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned tracks built from on-time reports."""
    return _run_replay(spark, data_dir, collisions.clean_tracks).read(TRACKS)


def stream_collision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualified encounters detected in on-time reports."""
    return _run_replay(spark, data_dir, collisions.detect_collisions).read(
        collisions.EPISODE_EVENTS
    )


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each minute in which two moving vessels were within 200 metres, worldwide."""
    return _run_replay(spark, data_dir, monitoring.alert_proximity).read(
        monitoring.PROXIMITY_ALERTS
    )


def stream_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per search area over one-hour sliding windows."""
    job = partial(
        monitoring.monitor_areas, areas=read_table(spark, data_dir, "search_areas")
    )
    return read_appended(
        spark, _run_replay(spark, data_dir, job).root.path, monitoring.AREA_TRAFFIC
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps of over ten minutes for moving vessels, with the time reporting resumed."""
    return _run_replay(spark, data_dir, monitoring.alert_silence).read(
        monitoring.SILENCE_ALERTS
    )
