"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "digest kept keep_id group_size text_key row_id node first component fingerprint key score toxic draw place "
    "passage length shard position bucket_length host path rule verdict rank query_id cell f findings redacted "
    "kth mask n_chars meta.lang back`tick"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


LONG_TEXT = prose(0, 150_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 2 3",
    "Ünï çödé 日本語 🧿",
    "a\x00b",
    "x" * 70_000,
    LONG_TEXT,
]


def frame(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    return sort_nulls_last(map(tuple, df.select(*columns).collect()))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
