"""Helpers for applying a Python function to a column as an Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def map_values(
    column: Column, func: Callable[[Any], Any], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each value, converting one input at a time to a Python object regardless of batch size."""

    def map_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], return_type)

    return F.arrow_udf(map_batch, from_arrow_type(return_type))(column)
