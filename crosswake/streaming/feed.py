"""Streaming source of position reports, with event-time and watermark handling."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.functions.times import DAY_S, exact_seconds_between, add_seconds
from crosswake.sources.folders import Folder, build_file_stream_reader
from crosswake.sources.tables import SCHEMAS

# Maximum delay between ``reported_at`` and ``received_at`` for a report to count as on time.
MAX_LATENESS_S = 600

# The watermark starts at the Unix epoch and drops rows at or before it, such as reports from a station whose clock
# was reset. Shifting event time 2,000 years ahead avoids this for any valid year and preserves dates and times of day.
_EVENT_TIME_LEAD_S = 730_485 * DAY_S


def is_on_time() -> Column:
    """Return whether ``received_at`` is between 0 and ``MAX_LATENESS_S`` seconds after ``reported_at``."""
    return exact_seconds_between("reported_at", "received_at").between(
        0, MAX_LATENESS_S
    )


def on_time(reports: DataFrame) -> DataFrame:
    """Filter a stream ordered by ``received_at`` to on-time reports and add a watermark that drops none of them.

    The watermark is on the added ``event_time`` column; use ``window_start`` to get a window's unshifted start.
    Each batch's progress includes the report count in the ``on_time`` observed metric. The observation also blocks
    predicate pushdown past the watermark, so every on-time row, including heartbeats, can advance the watermark.
    """
    return (
        reports.filter(is_on_time())
        .withColumn("event_time", add_seconds("reported_at", _EVENT_TIME_LEAD_S))
        .withWatermark("event_time", f"{MAX_LATENESS_S + 1} seconds")
        .observe("on_time", F.count("*").alias("n_reports"))
    )


def window_start() -> Column:
    """Return the start of a ``window`` over ``event_time`` with the event-time offset removed."""
    return add_seconds("window.start", -_EVENT_TIME_LEAD_S)


class Feed:
    """A directory that receives position reports as Parquet deliveries, in ``received_at`` order.

    A row with timestamps but a null ``mmsi`` is a heartbeat. Heartbeats never appear in results, but they
    advance the watermark so that jobs can finalize pending state while no vessel is reporting.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path).create()

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        return (
            build_file_stream_reader(self.folder.spark)
            .schema(SCHEMAS["position_reports"])
            .parquet(self.folder.path)
        )

    def publish(self, reports: DataFrame) -> None:
        """Publish the reports as one delivery whose files become visible atomically."""
        delivery_name = uuid.uuid4().hex
        reports.write.parquet(f"{self.folder.path}/_{delivery_name}")
        self.folder.move(f"_{delivery_name}", self.folder, delivery_name)


def build_closing_heartbeats(spark: SparkSession, last_received_s: int) -> DataFrame:
    """Build two heartbeats that flush a feed: the first finalizes all earlier rows, the second finalizes the first."""
    heartbeat_at = F.timestamp_seconds(F.col("id") * DAY_S + last_received_s)
    return spark.range(1, 3, numPartitions=1).select(
        heartbeat_at.alias("reported_at"), heartbeat_at.alias("received_at")
    )
