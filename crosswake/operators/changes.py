"""Row-level diff between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``is_removed`` true for rows found only in ``before``.

    Neither input may contain duplicate rows.
    """
    signed_rows = before.select(*after.columns, F.lit(-1).alias("sign")).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    return (
        signed_rows.groupBy(*after.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
        .select(*after.columns, (F.col("sign") < 0).alias("is_removed"))
    )
