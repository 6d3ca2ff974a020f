"""Remove position jumps by comparing each report with the last accepted one.

The filter is sequential, but the data can be skewed, with one MMSI holding a large share of the archive. Long
series are therefore split into chunks that are filtered in parallel, initially as if each started the series.
A chunk is reprocessed whenever its anchor, the last accepted report before it, differs from the one it was
filtered with. Results from different anchors usually converge, so two or three iterations are enough.
Even when they do not, each iteration finalizes at least one chunk per vessel, so the result is always exact.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.kernels import keep_reachable
from crosswake.functions.times import MICROS_PER_S, time_bucket
from crosswake.operators.joins import broadcast_if_small, prepare_lookup_table
from crosswake.sources.scratch import (
    materialize,
    create_scratch_folder,
    materialize_as_parquet,
)

CHUNK_ROWS = 250_000

# Chunk boundaries are aligned to multiples of this interval.
_SLICE_S = 600

# Maximum stale chunks to reprocess per vessel in each iteration after the second. This keeps the
# total work linear even if results from different anchors never converge.
_LOOKAHEAD_CHUNKS = 4

_CHUNK_KEY = ["mmsi", "chunk"]
_ANCHOR_FIELDS = ("place", "second", "latitude", "longitude")
_ANCHOR_TYPE = "struct<place bigint, second bigint, latitude double, longitude double>"


def _get_overflow_slices(points: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the time slices after each vessel's first chunk. A ``chunk`` ID is the number of reports before it."""
    n_reports = F.sum("copies")
    n_preceding = (
        F.sum(n_reports).over(Window.partitionBy("mmsi").orderBy("slice")) - n_reports
    )
    chunk = F.min("before").over(
        Window.partitionBy("mmsi", F.floor(F.col("before") / chunk_rows))
    )
    slices = points.groupBy("mmsi", "slice").agg(n_preceding.alias("before"))
    return slices.filter(F.col("before") >= chunk_rows).select(
        "mmsi", "slice", chunk.alias("chunk")
    )


def _filter_chunks(anchored_points: DataFrame, config: SearchConfig) -> DataFrame:
    """Filter each chunk starting from its ``anchor`` and return the accepted points."""
    sorted_points = (
        anchored_points.repartition(*_CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY, "micros", "latitude", "longitude")
        .select(
            *_CHUNK_KEY,
            "micros",
            "latitude",
            "longitude",
            "copies",
            F.floor(F.col("micros") / MICROS_PER_S).alias("second"),
            *(
                F.col(f"anchor.{name}").alias(f"anchor_{name}")
                for name in _ANCHOR_FIELDS
            ),
        )
    )
    schema = f"{sorted_points.schema.toDDL()}, place bigint, n_skipped bigint"
    return sorted_points.mapInPandas(
        partial(keep_reachable, max_km_per_s=config.max_km_per_s), schema
    )


def _get_chunk_endpoints(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy(*_CHUNK_KEY).agg(
        F.max(F.struct(*_ANCHOR_FIELDS)).alias("exit")
    )


def _filter_until_converged(
    points: DataFrame,
    chunks: DataFrame,
    first_endpoints: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Reprocess the overflow chunks until each anchor matches the last accepted point of the preceding chunks.

    Each iteration reads and writes only the chunks it processes. A small state table tracks each chunk's latest
    iteration in ``walk``.
    """
    chunk_window = Window.partitionBy("mmsi").orderBy("chunk")
    true_anchor = F.max("exit").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stale = ~F.col("anchor").eqNullSafe(F.col("true_anchor"))
    is_within_lookahead = F.count_if(is_stale).over(chunk_window) <= _LOOKAHEAD_CHUNKS

    def update_if_due(new_value: Column | int, col_name: str) -> Column:
        return (
            F.when(F.col("is_due"), new_value)
            .otherwise(F.col(col_name))
            .alias(col_name)
        )

    spark = points.sparkSession
    scratch_path = create_scratch_folder(spark, "walks").path
    chunks = chunks.withColumns(
        {"is_due": F.lit(True), "walk": F.lit(0), "exit": F.col("anchor")}
    )
    for iteration in count():
        due_chunks = chunks.filter("is_due").select(*_CHUNK_KEY, "anchor")
        min_chunk, max_chunk = due_chunks.agg(F.min("chunk"), F.max("chunk")).first()
        if min_chunk is None:
            latest_iterations = broadcast_if_small(chunks.select(*_CHUNK_KEY, "walk"))
            return (
                spark.read.parquet(scratch_path)
                .join(latest_iterations, latest_iterations.columns, "left_semi")
                .drop("walk")
            )
        accepted = _filter_chunks(
            points.filter(F.col("chunk").between(min_chunk, max_chunk)).join(
                due_chunks, _CHUNK_KEY
            ),
            config,
        )
        accepted.write.parquet(f"{scratch_path}/walk={iteration}")
        new_endpoints = _get_chunk_endpoints(
            spark.read.schema(accepted.schema).parquet(
                f"{scratch_path}/walk={iteration}"
            )
        ).toDF(*_CHUNK_KEY, "new_exit")
        updated_chunks = (
            chunks.join(new_endpoints, _CHUNK_KEY, "left")
            .select(
                *_CHUNK_KEY,
                "anchor",
                update_if_due(iteration, "walk"),
                update_if_due(F.col("new_exit"), "exit"),
            )
            .unionByName(first_endpoints, allowMissingColumns=True)
            .withColumn("true_anchor", true_anchor)
            .filter(F.col("chunk") > 0)
            .withColumn(
                "is_due", is_stale & is_within_lookahead if iteration else is_stale
            )
            .select(
                *_CHUNK_KEY,
                "is_due",
                "walk",
                "exit",
                update_if_due(F.col("true_anchor"), "anchor"),
            )
        )
        # A Parquet table has a known size, whereas a checkpoint would compound size estimates across iterations.
        chunks = materialize_as_parquet(updated_chunks, "anchors")


def remove_jumps(
    reports: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Keep each vessel's first report and every report reachable from the last accepted one, without downsampling.

    ``n_skipped`` counts the reports dropped immediately before an accepted one, including duplicates.
    """
    null_anchor = F.lit(None).cast(_ANCHOR_TYPE)
    points = materialize(
        reports.groupBy("mmsi", "reported_at", "latitude", "longitude")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "micros": F.unix_micros("reported_at"),
                "slice": time_bucket("reported_at", _SLICE_S),
            }
        )
        .drop("reported_at")
    )
    overflow_slices = prepare_lookup_table(_get_overflow_slices(points, chunk_rows))
    first_chunks = points.join(overflow_slices, ["mmsi", "slice"], "left_anti")
    accepted = _filter_chunks(
        first_chunks.withColumns(
            {"chunk": F.lit(0).cast("bigint"), "anchor": null_anchor}
        ),
        config,
    )

    if not overflow_slices.isEmpty():
        accepted = materialize(accepted)
        overflow_points = (
            points.join(overflow_slices, ["mmsi", "slice"])
            .repartition(*_CHUNK_KEY)
            .sortWithinPartitions("chunk")
        )
        chunks = (
            overflow_slices.select(*_CHUNK_KEY)
            .distinct()
            .withColumn("anchor", null_anchor)
        )
        first_endpoints = materialize(
            _get_chunk_endpoints(accepted.join(overflow_slices, "mmsi", "left_semi"))
        )
        accepted = accepted.unionByName(
            _filter_until_converged(
                materialize_as_parquet(overflow_points, "chunks"),
                chunks,
                first_endpoints,
                config,
            )
        )

    reported_at = F.timestamp_micros("micros").alias("reported_at")
    return accepted.select("mmsi", reported_at, "latitude", "longitude", "n_skipped")
