"""Exact deduplication against a persistent digest index, bucketed and sorted by digest.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Only ``doc_id``
and ``text`` are read, so other columns may have any name. Empty input produces an empty result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.functions.columns import nulls_last_key
from crosswake.llm.skew import find_hot_keys, skew_join, get_shuffle_partitions
from crosswake.llm.survivors import filter_retained_documents, text_key
from crosswake.sources.folders import Folder
from crosswake.sources.scratch import create_scratch_folder, materialize_as_parquet

_BUCKETS_FILE = "_buckets"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256
        )
    )


class DigestIndex:
    """An index in a shared folder that maps each known ``digest`` to the ``keep_id`` of its canonical document.

    The index is never shuffled or rewritten: each batch's digests are repartitioned to match its buckets and
    sort-merge joined against them, and the new ones are appended. ``n_buckets`` applies only when the index is created
    and defaults to the session's shuffle partition count. Do not load batches concurrently.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        folder = Folder(spark, path)
        if not folder.has(_BUCKETS_FILE):
            folder.publish_text(
                _BUCKETS_FILE, str(n_buckets or get_shuffle_partitions(spark))
            )
        self.spark = spark
        self.n_buckets = int(folder.read_text(_BUCKETS_FILE))
        # Spark reads bucketing metadata only from its catalog, so each session registers the folder as a table.
        self.table = (
            f"digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:16]}"
        )
        location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index in the shared scratch space for one-off deduplication."""
        return cls(spark, create_scratch_folder(spark, "digest-index").path)

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, entries: DataFrame) -> None:
        """Append the entries that are not yet indexed. The input must have one row per digest."""
        repartitioned = entries.select("digest", "keep_id").repartition(
            self.n_buckets, "digest"
        )
        self.unseen(repartitioned).write.insertInto(self.table)

    def compacted(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Write and return a compacted copy at ``path`` with one sorted file per bucket, leaving this index unchanged.

        Every batch adds a file to each bucket, so compact periodically, switch to the copy, and increase ``n_buckets``
        as the index grows. Call this again to resume an interrupted compaction.
        """
        compacted_index = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        compacted_index.add(self.entries())
        return compacted_index


def mark_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and flag which of its rows to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same digest), ``kept``, ``digest`` and
    ``text_key``. Documents from earlier batches take precedence. Within a batch the longest text is kept, with ties
    broken by smallest id, nulls last; exactly one of several identical rows is kept. This is idempotent: rerunning a
    batch, for example after a failure, adds no entries and returns the same result.
    """
    digests = materialize_as_parquet(
        documents.select(
            "doc_id",
            text_digest("text").alias("digest"),
            text_key(documents).alias("text_key"),
            (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "digests",
    )
    best_row = F.min(nulls_last_key("shortness", "doc_id", "text_key", "row_id"))
    groups = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        best_row["doc_id"].alias("keep_id"),
        best_row["row_id"].alias("best_row_id"),
    )
    groups = materialize_as_parquet(groups, "copy-groups")
    index.add(groups)

    resolved_groups = groups.drop("keep_id").join(
        index.entries().hint("merge"), "digest"
    )
    is_kept = (F.col("row_id") == F.col("best_row_id")) & F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    return skew_join(digests, resolved_groups, find_hot_keys(groups, "digest")).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "text_key"
    )


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows of a batch that ``mark_exact_duplicates`` keeps, with all their columns."""
    return filter_retained_documents(documents, mark_exact_duplicates(documents, index))
