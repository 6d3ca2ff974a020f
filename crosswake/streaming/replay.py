"""Replay archived data through streaming jobs, one delivery at a time, to backfill tables or test a change."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.functions.times import epoch_s
from crosswake.sources.folders import Folder
from crosswake.sources.position_files import stream_files
from crosswake.sources.replay import list_delivery_names, restore_files, with_delivery
from crosswake.sources.scratch import create_scratch_folder
from crosswake.streaming.feed import Feed, build_closing_heartbeats
from crosswake.streaming.sinks import Writers, running

StreamingJob = Callable[[DataFrame, str], Writers]

# The watermark only advances between batches, so the executors hold an entire delivery in state.
REPORTS_PER_DELIVERY = 8_000_000


def _replay_deliveries(
    staging_folder: Folder,
    input_folder: Folder,
    writers: Writers,
    restart_after: int | None,
) -> None:
    names = list_delivery_names(staging_folder)
    for run_deliveries in (
        [names]
        if restart_after is None
        else [names[:restart_after], names[restart_after:]]
    ):
        with running(writers) as queries:
            for name in run_deliveries:
                staging_folder.move(name, input_folder, name)
                for query in queries:
                    query.processAllAvailable()


def replay_reports(
    reports: DataFrame,
    job: StreamingJob,
    output_dir: str,
    n_deliveries: int | None = None,
    restart_after: int | None = None,
) -> None:
    """Replay archived reports through a job in ``received_at`` order, nulls last, then flush with closing heartbeats.

    Each delivery is one micro-batch. The default is two, or enough to limit each to about ``REPORTS_PER_DELIVERY`` rows.
    Set ``restart_after`` to simulate a restart after that many deliveries. Neither setting affects the result.
    """
    spark = reports.sparkSession
    n_reports, last_received_s = reports.agg(
        F.count("*"), epoch_s(F.max("received_at"))
    ).first()
    if n_deliveries is None:
        n_deliveries = max(2, math.ceil(n_reports / REPORTS_PER_DELIVERY))
    heartbeats = build_closing_heartbeats(spark, last_received_s or 0).withColumn(
        "delivery", F.lit(n_deliveries - 1)
    )
    deliveries = with_delivery(reports, n_deliveries).unionByName(
        heartbeats, allowMissingColumns=True
    )

    staging_folder = create_scratch_folder(spark, "staged")
    feed = Feed(spark, create_scratch_folder(spark, "feed").path)
    deliveries.hint("rebalance", "delivery").write.mode("append").partitionBy(
        "delivery"
    ).parquet(staging_folder.path)
    _replay_deliveries(
        staging_folder, feed.folder, job(feed.stream(), output_dir), restart_after
    )


def replay_files(
    lines: DataFrame,
    job: StreamingJob,
    output_dir: str,
    n_deliveries: int = 3,
    restart_after: int | None = None,
) -> None:
    """Restore the files in a ``report_lines`` table and replay them into a streaming job's input directory."""
    spark = lines.sparkSession
    staging_folder = create_scratch_folder(spark, "staged")
    input_folder = create_scratch_folder(spark, "watched")
    restore_files(lines, staging_folder, n_deliveries)
    _replay_deliveries(
        staging_folder,
        input_folder,
        job(stream_files(spark, input_folder.path), output_dir),
        restart_after,
    )
