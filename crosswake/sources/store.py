"""Parquet tables updated through atomic loads.

A load writes new ``<table>/<write_id>/report_day=<date>/`` folders, then commits by publishing a small JSON record
in ``_loads/`` that lists the current folders. A load that fails midway commits nothing and can simply be
rerun. Files are never modified or deleted; ``superseded_folders`` lists what is eligible for cleanup.
A store supports one writer at a time; if two loads overlap, the later commit fails.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.functions.columns import Operand
from crosswake.functions.times import utc_day
from crosswake.operators.joins import broadcast_if_small
from crosswake.sources.folders import Folder

# Maps each table name to its current data folders, relative to the table root.
Manifest = dict[str, list[str]]

_DAY_PARTITION_PREFIX = "report_day="

# Tiered compaction threshold: this many folders for one day at the same level are merged into one at the next level.
# A job that runs for years thus keeps a few dozen folders per day and rewrites each row only a few times.
MERGE_AT = 8


@dataclass(frozen=True)
class Table:
    """A table definition. If ``day_of`` is set, it is partitioned by ``report_day``, the UTC date of that column.

    Each day's files are sorted by the ``sorted_by`` columns, which cluster similar rows for better compression.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    day_of: str | None = None
    sorted_by: tuple[str, ...] = ()


def collect_distinct_days(rows: DataFrame, time_col: Operand) -> set[str]:
    """Collect the distinct UTC dates of a timestamp column; one value per day keeps the result small."""
    return {
        day
        for (day,) in rows.select(utc_day(time_col).cast("string")).distinct().collect()
    }


def is_on_days(time_col: Operand, days: Collection[str]) -> Column:
    """Check whether the UTC date of a timestamp column is one of the given days."""
    return utc_day(time_col).isin([F.lit(day).cast("date") for day in sorted(days)])


def calendar_order(day: str) -> tuple[int, ...]:
    """Return a chronological sort key for a date string, even if its year does not have four digits."""
    return tuple(map(int, day.rsplit("-", 2)))


def _parse_partition_day(folder: str) -> str:
    return folder.partition(_DAY_PARTITION_PREFIX)[2]


def _parse_merge_count(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-")[2] or 0)


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, root: Folder, contents: Manifest) -> None:
        self.root = root
        self.contents = contents

    def folders(self, table: Table, days: Collection[str] | None = None) -> list[str]:
        """Return a table's data folder paths, optionally limited to the given days."""
        current_folders = self.contents.get(table.name, [])
        return [
            f"{self.root.path}/{table.name}/{folder}"
            for folder in current_folders
            if days is None or _parse_partition_day(folder) in days
        ]

    def days(self, table: Table) -> set[str]:
        """Return the days for which a table has rows."""
        return set(map(_parse_partition_day, self.contents.get(table.name, [])))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given days. Return an empty DataFrame if nothing is stored."""
        folders = self.folders(table, days)
        spark = self.root.spark
        if not folders:
            return (
                spark.range(0)
                .select(F.inline(F.array().cast(f"array<struct<{table.schema}>>")))
                .limit(0)
            )
        return spark.read.schema(table.schema).parquet(*folders)


class LoadTransaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which other readers cannot see until it commits."""

    def so_far(self) -> Snapshot:
        """Return a snapshot of the current state, unaffected by this load's later writes."""
        return Snapshot(self.root, dict(self.contents))

    def append(self, table: Table, rows: DataFrame) -> Snapshot:
        """Append rows to a table, compacting any partition that reaches ``MERGE_AT`` folders at the same level.

        Return a snapshot of only the appended rows, so they can be reused without materializing a second copy.
        """
        return self._write(table, rows, n_merges=0)

    def _write(self, table: Table, rows: DataFrame, n_merges: int) -> Snapshot:
        write_id = f"{uuid.uuid4().hex}-{n_merges}"
        target = self.root.child(f"{table.name}/{write_id}")
        rows = rows.select(*self.read(table, days=()).columns)
        if table.day_of is None:
            rows.write.parquet(target.path)
            new_folders = [write_id]
        else:
            # Rebalancing writes one file per low-volume day and splits high-volume days across many tasks.
            rebalanced = rows.withColumn("report_day", utc_day(table.day_of)).hint(
                "rebalance", "report_day"
            )
            sorted_rows = rebalanced.sortWithinPartitions(
                "report_day", *table.sorted_by
            )
            sorted_rows.write.partitionBy("report_day").parquet(
                target.path, compression="zstd"
            )
            new_folders = [
                f"{write_id}/{name}"
                for name in target.names()
                if name.startswith(_DAY_PARTITION_PREFIX)
            ]
        current_folders = [*self.contents.get(table.name, []), *new_folders]

        same_level_folders = [
            folder
            for folder in current_folders
            if _parse_merge_count(folder) == n_merges
        ]
        counts_by_day = Counter(map(_parse_partition_day, same_level_folders))
        to_compact = {
            folder
            for folder in same_level_folders
            if counts_by_day[_parse_partition_day(folder)] >= MERGE_AT
        }
        self.contents[table.name] = [
            folder for folder in current_folders if folder not in to_compact
        ]
        if to_compact:
            self._write(
                table,
                Snapshot(self.root, {table.name: sorted(to_compact)}).read(table),
                n_merges + 1,
            )
        return Snapshot(self.root, {table.name: new_folders})

    def replace(
        self, table: Table, rows: DataFrame, days: Collection[str] | None = None
    ) -> None:
        """Overwrite a whole table, or only the given day partitions."""
        current_folders = self.contents.get(table.name, [])
        self.contents[table.name] = [
            folder
            for folder in current_folders
            if days is not None and _parse_partition_day(folder) not in days
        ]
        self.append(table, rows)

    def apply_changes(self, table: Table, changes: DataFrame) -> None:
        """Upsert rows by key into a day-partitioned table, and delete those marked ``is_removed``.

        Only affected partitions are rewritten. ``changes`` is read several times, so materialize it first.
        """
        days = collect_distinct_days(changes, table.day_of)
        if days:
            changed_keys = broadcast_if_small(changes.select(*table.key))
            unchanged = self.read(table, days).join(
                changed_keys, list(table.key), "left_anti"
            )
            self.replace(
                table,
                unchanged.unionByName(
                    changes.filter(~F.col("is_removed")).select(*unchanged.columns)
                ),
                days,
            )


class TableStore:
    """A folder of tables that are updated together atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Folder(spark, path)
        self._records = self.root.child("_loads")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.root, self._record(self._n_records())["contents"])

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of a table, optionally limited to the given days."""
        return self.snapshot().read(table, days)

    def load_once(
        self, load_id: str, load_fn: Callable[[LoadTransaction], object]
    ) -> bool:
        """Run ``load_fn`` and commit its writes, unless ``load_id`` is already committed. Return whether it ran."""
        # Each commit attempt records its target version, so a committed load is found without scanning the log.
        attempts = self._records.child(f"attempts-{quote(load_id, safe='')}")
        if any(
            self._record(int(version))["load_id"] == load_id
            for version in attempts.names()
        ):
            return False
        latest_version = self._n_records()
        load = LoadTransaction(self.root, self._record(latest_version)["contents"])
        load_fn(load)
        attempts.write_text(str(latest_version + 1), "")
        self._records.publish_text(
            f"{latest_version + 1}.json",
            json.dumps({"load_id": load_id, "contents": load.contents}),
        )
        return True

    def compact(self, table: Table, days: Collection[str] | None = None) -> None:
        """Compact the small files of a whole table, or only of the given day partitions."""
        self.load_once(
            f"compact-{uuid.uuid4().hex}",
            lambda load: load.replace(table, load.read(table, days), days),
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """List a table's replaced or uncommitted folders, which can be deleted once no job is using them."""
        table_root = self.root.child(table.name)
        folders = [table_root.child(write_id) for write_id in table_root.names()]
        if table.day_of is not None:
            folders = [
                parent.child(name)
                for parent in folders
                for name in parent.names()
                if name.startswith(_DAY_PARTITION_PREFIX)
            ]
        return sorted(
            {folder.path for folder in folders} - set(self.snapshot().folders(table))
        )

    def _record(self, version: int) -> dict:
        if not self._records.has(f"{version}.json"):
            return {"load_id": None, "contents": {}}
        return json.loads(self._records.read_text(f"{version}.json"))

    def _n_records(self) -> int:
        """Count commits by binary search: versions are consecutive from 1, and streaming leaves too many to list."""
        upper_bound = 1
        while self._records.has(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._records.has(f"{version}.json"),
        )
