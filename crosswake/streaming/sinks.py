"""Streaming sinks. Both the Parquet and ``TableStore`` sinks write each batch exactly once, even across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crosswake.functions.columns import is_false_or_null
from crosswake.functions.times import epoch_s
from crosswake.sources.scratch import materialize
from crosswake.sources.store import LoadTransaction, Table, TableStore
from crosswake.sources.tables import SCHEMAS
from crosswake.streaming.feed import is_on_time

Writers = Sequence[DataStreamWriter]

LATE_REPORTS = Table("late_reports", SCHEMAS["position_reports"])


def append_to_table(df: DataFrame, output_dir: str, table: Table) -> DataStreamWriter:
    """Append a stream to a Parquet table under the output directory."""
    paths = {
        "path": f"{output_dir}/{table.name}",
        "checkpointLocation": f"{output_dir}/_checkpoints/{table.name}",
    }
    return df.writeStream.format("parquet").options(**paths)


def read_appended(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read the committed batches of a table written by ``append_to_table``."""
    return spark.read.schema(table.schema).parquet(f"{output_dir}/{table.name}")


def write_late_reports(reports: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append reports that are not on time to ``LATE_REPORTS`` so that a batch job can process them."""
    return append_to_table(
        reports.filter(is_false_or_null(is_on_time())), output_dir, LATE_REPORTS
    )


def load_each_batch(
    df: DataFrame,
    output_dir: str,
    process_batch: Callable[[LoadTransaction, DataFrame], object],
) -> DataStreamWriter:
    """Process each micro-batch as one load transaction on the ``TableStore`` in the output directory."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark estimates batch size from the input read, not the state emitted, so millions of rows can be estimated
        # at a few bytes. Disable auto-broadcast in the stream's own session so that only counted tables are broadcast.
        batch.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        store = TableStore(batch.sparkSession, output_dir)
        if not store.load_once(
            f"batch-{batch_id}", lambda load: process_batch(load, batch)
        ):
            # The batch was committed just before the query stopped. Spark must still execute it to rebuild its state.
            batch.write.format("noop").mode("append").save()

    return df.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", f"{output_dir}/_checkpoints/store"
    )


def load_finalized_batches(
    df: DataFrame,
    output_dir: str,
    time_col: str,
    process_batch: Callable[[LoadTransaction, DataFrame, int], object],
) -> DataStreamWriter:
    """Like ``load_each_batch``, but for a watermarked stream that emits batches in ``time_col`` order.

    ``process_batch`` receives each non-empty batch, materialized, and its maximum timestamp in epoch seconds.
    Later batches never contain an earlier timestamp.
    """

    def load_batch(load: LoadTransaction, batch: DataFrame) -> None:
        finalized_batch = materialize(batch)
        last_s = finalized_batch.agg(epoch_s(F.max(time_col))).first()[0]
        if last_s is not None:
            process_batch(load, finalized_batch, last_s)

    return load_each_batch(df, output_dir, load_batch)


@contextmanager
def running(writers: Writers) -> Iterator[list[StreamingQuery]]:
    """Start a job's streaming queries and stop them all when the context exits."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        yield queries


def catch_up(writers: Writers) -> None:
    """Run a job on all currently available data, then stop."""
    with running([writer.trigger(availableNow=True) for writer in writers]) as queries:
        for query in queries:
            query.awaitTermination()
