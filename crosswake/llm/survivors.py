"""Filter documents using a narrow table of keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.operators.joins import broadcast_if_small
from crosswake.sources.scratch import materialize_as_parquet


def text_key(documents: DataFrame) -> Column:
    """Hash the text to distinguish rows that share a ``doc_id`` but have different text."""
    return F.xxhash64(documents["text"])


def filter_retained_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by id and text, preserving all columns.

    ``decisions`` has one row per input row, with its ``doc_id`` and ``text_key``. Only dropped or duplicate keys are
    joined, so text is not shuffled for the join as long as those keys are few enough to broadcast.
    """
    key_stats = decisions.groupBy("doc_id", "text_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicate = materialize_as_parquet(
        key_stats.filter(~F.col("kept") | (F.col("n_rows") > 1)), "exceptions"
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
            text_key(documents) == keys["text_key"]
        )
        return documents.join(broadcast_if_small(keys), condition, how)

    retained = join_documents(dropped_or_duplicate, "left_anti")
    duplicate_keys = dropped_or_duplicate.filter("kept")
    if duplicate_keys.isEmpty():
        return retained
    return retained.unionByName(
        join_documents(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
