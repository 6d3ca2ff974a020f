"""Pack documents into training batches using length buckets that minimize padding and a per-batch token budget."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.llm.skew import get_shuffle_partitions
from crosswake.operators.joins import prepare_lookup_table
from crosswake.sources.scratch import materialize_as_parquet

# Use enough shards to keep hash partitions balanced, even if nearly all sequences fall into one bucket.
_SHARDS_PER_PARTITION = 4


def compute_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` bucket lengths that minimize padding for a histogram of sequence lengths.

    Each dynamic programming pass allows one more bucket. The optimal start of the last bucket is non-decreasing
    in its end, so divide and conquer completes a pass in O(m log m) for m distinct lengths.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    # costs[end] is the minimum token count, including padding, for sequences of the first ``end`` lengths.
    costs = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cum_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_costs, costs, best_starts = (
            costs,
            np.zeros_like(costs),
            np.zeros(len(costs), int),
        )
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = np.arange(min_start, min(max_start, end - 1) + 1)
                totals = (
                    prev_costs[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                costs[end], best_starts[end] = totals.min(), candidates[totals.argmin()]
                stack.append((min_end, end - 1, min_start, best_starts[end]))
                stack.append((end + 1, max_end, best_starts[end], max_start))
        backpointers.append(best_starts)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def split_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    """Split each document into sequences of at most ``max_length`` tokens.

    The input needs an integer array ``ids``, or just ``n_tokens`` to plan batches without the token IDs.
    Returns ``doc_id``, ``token_start``, ``length`` and, if provided, ``ids``.
    """
    has_ids = dict(documents.dtypes).get("ids") in (
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    )
    n_tokens = F.array_size("ids") if has_ids else F.col("n_tokens").cast("int")

    def build_sequence(start: Column) -> Column:
        ids = [F.slice("ids", start + 1, max_length).alias("ids")] if has_ids else []
        return F.struct(
            start.alias("token_start"),
            F.least(n_tokens - start, F.lit(max_length)).alias("length"),
            *ids,
        )

    starts = F.when(n_tokens > 0, F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length)))
    return documents.select("doc_id", F.inline(F.transform(starts, build_sequence)))


def _with_bucket_position(sequences: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` within each bucket in hash order, sharding by hash range to avoid skew."""
    n_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(sequences.sparkSession)
    row_hash = F.xxhash64("doc_id", "token_start", "length")
    sharded = sequences.withColumns(
        {
            "draw": row_hash,
            "shard": F.shiftright(F.shiftright(row_hash, 32) * n_shards, 32),
        }
    )

    offset_window = (
        Window.partitionBy("bucket_length")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_offset = F.coalesce(F.sum(F.count("*")).over(offset_window), F.lit(0))
    offsets = prepare_lookup_table(
        sharded.groupBy("bucket_length", "shard").agg(shard_offset.alias("n_before"))
    )

    shard_window = Window.partitionBy("shard", "bucket_length").orderBy(
        "draw", *sequences.columns
    )
    position = F.col("n_before") + F.row_number().over(shard_window) - 1
    return sharded.join(offsets, ["bucket_length", "shard"]).select(
        *sequences.columns, position.alias("position")
    )


def pack_batches(
    documents: DataFrame,
    max_length: int = 2_048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign a ``bucket_length``, ``batch_id`` and ``slot`` to each sequence from ``split_sequences``.

    Buckets are computed from the lengths of all sequences. Each batch holds as many padded sequences from one bucket
    as fit in ``batch_tokens``, in pseudo-random order; only a bucket's last batch may be partial. Batch IDs are
    contiguous from 0, and the result is independent of input partitioning.

    Long documents are split, never truncated. Documents with null or empty tokens produce no sequences, and empty
    input produces no batches. Null IDs and duplicate rows are packed as usual; extra columns are ignored.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError("need 0 < max_length <= batch_tokens, and at least one bucket")
    sequences = materialize_as_parquet(
        split_sequences(documents, max_length), "sequences"
    )
    histogram = dict(sequences.groupBy("length").count().collect())
    bounds = compute_optimal_buckets(histogram, n_buckets) or [max_length]

    counts = np.bincount(
        np.searchsorted(bounds, list(histogram)), list(histogram.values()), len(bounds)
    ).astype(int)
    n_batches = -(-counts // (batch_tokens // np.array(bounds)))
    batch_offsets = F.map_from_arrays(
        F.lit(bounds), F.lit((np.cumsum(n_batches) - n_batches).tolist())
    )

    bucket_length = F.array_min(
        F.filter(F.lit(bounds), lambda bound: bound >= F.col("length"))
    )
    position = F.col("position")
    batch_size = F.floor(batch_tokens / F.col("bucket_length"))
    return _with_bucket_position(
        sequences.withColumn("bucket_length", bucket_length)
    ).select(
        (batch_offsets[F.col("bucket_length")] + F.floor(position / batch_size)).alias(
            "batch_id"
        ),
        (position % batch_size).cast("int").alias("slot"),
        "bucket_length",
        *sequences.columns,
    )


def build_padded_batches(packed_df: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate sequences with ``ids`` into one row per batch: ``doc_ids``, ``lengths`` and padded ``input_ids``."""
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(pad_id), F.col("bucket_length") - F.col("length"))
    )
    rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "length", padded_ids.alias("ids")))
    )
    return (
        packed_df.groupBy("batch_id", "bucket_length")
        .agg(rows.alias("rows"))
        .withColumns(
            {
                "doc_ids": F.col("rows.doc_id"),
                "lengths": F.col("rows.length"),
                "input_ids": F.col("rows.ids"),
            }
        )
        .drop("rows")
    )
