"""Write large numbers of small files, one per key. Cost is driven by file count rather than data size."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F

from crosswake.sources.folders import Folder

FILES_PER_TASK = 2000


@dataclass(frozen=True)
class PartitionedFileWriter:
    """Writes one file per ``<key>=<value>/...`` partition to a new ``folder``, about ``n_files`` in total.

    ``keys`` must be non-null integer columns, and each file's rows must fit in memory. ``_SUCCESS`` marks completion.

    On a local or mounted disk, tasks write the files directly, because Hadoop without its native library spawns
    a process for every file, checksum and folder. Other file systems use Spark's built-in writers.
    """

    folder: Folder
    keys: Sequence[str]
    n_files: int

    def text(self, rows: DataFrame, sort_cols: Sequence[str], line: Column) -> None:
        """Write a ``line`` of text for every row."""
        if self.folder.mounted_path is None:
            self._writer(rows, sort_cols, [line]).text(self.folder.path)
        else:
            self._write_mounted(rows, sort_cols, [], line, "txt")

    def csv(
        self,
        rows: DataFrame,
        sort_cols: Sequence[str],
        columns: Sequence[Column],
        header: bool = False,
        extension: str = "csv",
        **options: str,
    ) -> None:
        """Write ``columns`` as CSV using the given Spark CSV ``options``."""
        if self.folder.mounted_path is None:
            writer = self._writer(rows, sort_cols, columns).options(
                extension=extension, **options
            )
            writer.csv(self.folder.path, header=header)
        else:
            header_line = F.to_csv(
                F.struct(*map(F.lit, rows.select(*columns).columns)), options
            )
            line = F.to_csv(F.struct(*columns), options)
            self._write_mounted(
                rows, sort_cols, [header_line] if header else [], line, extension
            )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # Without an explicit partition count, AQE coalesces by size and assigns thousands of files to one task.
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            1, min(self.n_files, n_cores), math.ceil(self.n_files / FILES_PER_TASK)
        )
        return rows.repartition(n_tasks, *self.keys)

    def _writer(
        self, rows: DataFrame, sort_cols: Sequence[str], columns: Sequence[Column]
    ) -> DataFrameWriter:
        sorted_rows = self._dealt(rows).sortWithinPartitions(*self.keys, *sort_cols)
        return sorted_rows.select(*self.keys, *columns).write.partitionBy(*self.keys)

    def _write_mounted(
        self,
        rows: DataFrame,
        sort_cols: Sequence[str],
        header_lines: Sequence[Column],
        line: Column,
        extension: str,
    ) -> None:
        root = Path(self.folder.mounted_path)
        keys = self.keys

        def write_file(row: Row) -> None:
            partition_dir = root.joinpath(*(f"{key}={row[key]:d}" for key in keys))
            partition_dir.mkdir(parents=True, exist_ok=True)
            # Write to a temp file and rename it atomically, so task retries leave exactly one complete file.
            temp_path = partition_dir / f".{uuid.uuid4().hex}.draft"
            temp_path.write_bytes(row["content"])
            temp_path.replace(partition_dir / f"part-00000.{extension}")

        lines = F.sort_array(F.collect_list(F.struct(*sort_cols, "line")))["line"]
        content = F.concat_ws("\n", *header_lines, lines, F.lit("")).cast("binary")
        files = (
            self._dealt(rows.select(*keys, *sort_cols, line.alias("line")))
            .groupBy(*keys)
            .agg(content.alias("content"))
        )
        root.mkdir(parents=True)
        files.foreach(write_file)
        self.folder.write_text("_SUCCESS", "")
