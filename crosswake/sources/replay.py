"""Replay archived tables in their original delivery format, for backfills and test runs."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.times import epoch_s
from crosswake.sources.folders import Folder

# Split longer files into parts so that no single task has to write a whole file.
LINES_PER_PART = 1_000_000


def list_delivery_names(folder: Folder) -> list[str]:
    """List the ``delivery=<number>`` subfolder names in numeric order."""
    names = [name for name in folder.names() if name.startswith("delivery=")]
    return sorted(names, key=lambda name: int(name.partition("=")[2]))


def restore_files(
    lines: DataFrame,
    folder: Folder,
    n_deliveries: int = 1,
    lines_per_part: int = LINES_PER_PART,
) -> list[str]:
    """Write ``report_lines`` as CSV files, hash-partitioned into deliveries, and return the delivery folder names."""
    lines_with_part = lines.withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    first_line = F.min(F.struct("line_no", "line_text"))
    repeated_headers = (
        lines_with_part.groupBy("file_name", "part")
        .agg(
            first_line.alias("opening"),
            F.min(first_line).over(Window.partitionBy("file_name")).alias("header"),
        )
        .filter(F.col("opening") != F.col("header"))
        .select("file_name", "part", "header.*")
    )
    partition_cols = {
        "delivery": F.pmod(F.xxhash64("file_name"), F.lit(n_deliveries)),
        "file_name": F.url_encode("file_name"),
    }
    (
        lines_with_part.unionByName(repeated_headers)
        .repartition("file_name", "part")
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*partition_cols, "part")
        .text(folder.path)
    )
    return list_delivery_names(folder)


def with_delivery(table: DataFrame, n_deliveries: int) -> DataFrame:
    """Add a zero-based ``delivery`` column that buckets rows about evenly by ``received_at``, nulls last."""
    with_epoch = table.withColumn("received_s", epoch_s("received_at").cast("double"))
    probabilities = [i / n_deliveries for i in range(1, n_deliveries)]
    boundaries = sorted(
        set(with_epoch.approxQuantile("received_s", probabilities, 0.1 / n_deliveries))
    )
    if not boundaries:
        return table.withColumn("delivery", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="received_s",
        outputCol="delivery",
    )
    bucketed = bucketizer.transform(with_epoch.fillna(math.inf, "received_s"))
    return bucketed.withColumn("delivery", F.col("delivery").cast("int")).drop(
        "received_s"
    )


def loads(table: DataFrame, n_loads: int = 3) -> dict[str, DataFrame]:
    """Split a table into named loads in ``received_at`` order, nulls last."""
    bucketed = with_delivery(table, n_loads)
    return {
        f"load-{n}": bucketed.filter(F.col("delivery") == n).drop("delivery")
        for n in range(n_loads)
    }
