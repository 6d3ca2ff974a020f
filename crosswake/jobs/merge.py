"""Upsert new and corrected reports into an archive keyed by vessel and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.columns import extract_struct_fields, nulls_last_key
from crosswake.operators.filters import has_valid_position
from crosswake.sources.scratch import materialize
from crosswake.sources.store import (
    LoadTransaction,
    Table,
    TableStore,
    collect_distinct_days,
)

_KEY = ("mmsi", "reported_at")
_VALUE_COLUMNS = ("latitude", "longitude", "sog", "cog")

# merge_action records the last change to the row: 'inserted', 'updated', or 'unchanged' if no merge has modified it.
MERGED = Table(
    "merged_reports",
    "mmsi bigint, reported_at timestamp, latitude double, longitude double, sog double, cog double, "
    "merge_action string",
    key=_KEY,
    day_of="reported_at",
)


def seed_archive(store: TableStore, reports: DataFrame) -> None:
    """Seed ``MERGED`` once from raw reports. Deduplicate by key, keeping the row that sorts first, nulls last."""
    deduplicated = (
        reports.filter(has_valid_position())
        .groupBy(*_KEY)
        .agg(F.min(nulls_last_key(*_VALUE_COLUMNS)).alias("least"))
        .select(
            *_KEY,
            *extract_struct_fields("least", *_VALUE_COLUMNS),
            F.lit("unchanged").alias("merge_action"),
        )
    )

    def seed(load: LoadTransaction) -> None:
        if load.folders(MERGED):
            raise ValueError(f"{store.root.path} already holds merged reports")
        load.append(MERGED, deduplicated)

    store.load_once("seed", seed)


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by key, keeping the row from the latest delivery (the file name that sorts last).

    Spark also applies the rank limit before the shuffle, so heavily duplicated reports do not cause skew.
    """
    dedup_window = Window.partitionBy(*_KEY).orderBy(
        F.desc("file_name"), *map(F.asc_nulls_last, _VALUE_COLUMNS)
    )
    ranked = reports.filter(has_valid_position()).withColumn(
        "rank", F.row_number().over(dedup_window)
    )
    return ranked.filter(F.col("rank") == 1).select(*_KEY, *_VALUE_COLUMNS)


def merge_reports(store: TableStore, load_id: str, reports: DataFrame) -> None:
    """Upsert reports into ``MERGED``, overwriting all values for matching keys and inserting new keys.

    Only the day partitions in the load are read, and only those with changes are rewritten.
    """

    def merge(load: LoadTransaction) -> None:
        source = materialize(_get_latest_reports(reports))
        target = load.read(MERGED, collect_distinct_days(source, "reported_at")).select(
            *_KEY, F.struct(*_VALUE_COLUMNS).alias("stored")
        )
        action = F.when(F.isnull("stored"), "inserted").otherwise("updated")
        changes = (
            source.join(target, list(_KEY), "left")
            .filter(~F.struct(*_VALUE_COLUMNS).eqNullSafe(F.col("stored")))
            .select(
                *_KEY,
                *_VALUE_COLUMNS,
                action.alias("merge_action"),
                F.lit(False).alias("is_removed"),
            )
        )
        load.apply_changes(MERGED, materialize(changes))

    store.load_once(load_id, merge)
