"""Skew-aware joins between rows and per-group data, for cases where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(groups: DataFrame, *key_columns: str) -> DataFrame:
    """Return keys whose ``group_size`` exceeds the average shuffle partition size; there are fewer than partitions."""
    n_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    return groups.filter(
        F.col("group_size") > n_rows // get_shuffle_partitions(groups.sparkSession)
    ).select(*key_columns)


def skew_join(df: DataFrame, groups: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Inner join to a table with one row per key, using a broadcast join for ``hot_keys`` to avoid shuffling them."""
    join_keys = hot_keys.columns
    hot_keys = F.broadcast(hot_keys)
    hot_joined = df.join(
        F.broadcast(groups.join(hot_keys, join_keys, "left_semi")), join_keys
    )
    return hot_joined.unionByName(
        df.join(hot_keys, join_keys, "left_anti").join(groups, join_keys)
    )
