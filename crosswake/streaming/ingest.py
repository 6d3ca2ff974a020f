"""Streaming ingestion: load new files, deduplicate messages and track each vessel's latest position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import extract_struct_fields, nulls_last_key
from crosswake.jobs.archive import DELIVERED
from crosswake.operators.filters import has_valid_position, filter_moving_in_area
from crosswake.sources.position_files import read_batch
from crosswake.sources.store import LoadTransaction, Table
from crosswake.streaming.feed import on_time
from crosswake.streaming.sinks import Writers, load_each_batch, write_late_reports

_MEASURES = ("latitude", "longitude", "sog", "cog")
_MESSAGE_SCHEMA = "mmsi bigint, reported_at timestamp, latitude double, longitude double, sog double, cog double"

MESSAGES = Table("messages", _MESSAGE_SCHEMA, day_of="reported_at")
LATEST_POSITIONS = Table(
    "latest_positions", f"{_MESSAGE_SCHEMA}, first_seen_at timestamp, n_reports bigint"
)


def ingest_files(
    files: DataFrame,
    output_dir: str,
    config: SearchConfig = DEFAULT_CONFIG,
    lenient_headers: bool = False,
) -> Writers:
    """Append reports from ``stream_files`` that are eligible for the search to the day-partitioned ``DELIVERED``."""

    def append_reports(load: LoadTransaction, batch: DataFrame) -> None:
        load.append(
            DELIVERED,
            filter_moving_in_area(read_batch(batch, lenient_headers).reports, config),
        )

    return [load_each_batch(files, output_dir, append_reports)]


def drop_repeats(reports: DataFrame, output_dir: str) -> Writers:
    """Deduplicate on-time messages into ``MESSAGES`` on first arrival and route late rows to a separate table.

    The state tracks the first and last batch containing each message until the watermark rules out further on-time
    duplicates. Unlike ``dropDuplicates``, an aggregation collapses bursts of duplicates before the shuffle.
    """
    messages = (
        on_time(reports)
        .filter(F.isnotnull("mmsi"))
        # In a streaming query this is the batch timestamp, which is restored from the checkpoint on restart.
        .withColumn("batch", F.current_timestamp())
        .groupBy("event_time", "mmsi", "reported_at", *_MEASURES)
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
        .filter(F.col("first_batch") == F.col("last_batch"))
    )
    writer = load_each_batch(
        messages, output_dir, lambda load, batch: load.append(MESSAGES, batch)
    )
    return [writer.outputMode("update"), write_late_reports(reports, output_dir)]


def _upsert_positions(load: LoadTransaction, batch: DataFrame) -> None:
    new_positions = batch.filter(has_valid_position()).select(
        "mmsi",
        "reported_at",
        *_MEASURES,
        F.col("reported_at").alias("first_seen_at"),
        F.lit(1).alias("n_reports"),
    )
    positions = (
        load.read(LATEST_POSITIONS)
        .unionByName(new_positions)
        .withColumn("age", -F.unix_micros("reported_at"))
        .groupBy("mmsi")
        .agg(
            F.max("reported_at").alias("reported_at"),
            F.min(nulls_last_key("age", *_MEASURES)).alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("n_reports").alias("n_reports"),
        )
    )
    load.replace(
        LATEST_POSITIONS,
        positions.select("*", *extract_struct_fields("latest", *_MEASURES)),
    )


def track_latest_positions(reports: DataFrame, output_dir: str) -> Writers:
    """Upsert each vessel's last known position into ``LATEST_POSITIONS``. Late reports are always included."""
    return [
        load_each_batch(
            reports.select("mmsi", "reported_at", *_MEASURES),
            output_dir,
            _upsert_positions,
        )
    ]
