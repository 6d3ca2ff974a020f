"""Helpers for writing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | float


def as_column(operand: Operand) -> Column:
    """Coerce a column, column name or numeric literal to a ``Column``."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, evaluated in the given order."""
    return reduce(operator.and_, conditions, F.lit(True))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false (SQL ``IS TRUE``)."""
    return condition.eqNullSafe(True)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null (SQL ``IS NOT TRUE``)."""
    return ~holds(condition)


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that compares the named columns in order with nulls last, for use in ``min``."""
    fields = []
    for name in names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def extract_struct_fields(struct_col: str, *names: str) -> list[Column]:
    """Extract the named struct fields as top-level columns."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in names]


def timestamped_value(value: Operand, time_col: str) -> Column:
    """Build a (time, ``value``) struct, null if the value is null. ``max`` picks the latest, then the largest value."""
    value = as_column(value)
    return F.when(value.isNotNull(), F.struct(time_col, value.alias("value")))
