"""Skew-resistant window operations for time series in which one key may hold a large share of all rows.

A window partitioned only by vessel would send an MMSI shared by thousands of transponders to a single task.
Instead, each series is split into time slices that are processed in parallel. A second, small window over only
the first and last row of each slice resolves the slice boundaries, so the results are identical to those of an
unsliced window.

All functions expect at most one row per key and timestamp, with no nulls in either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.columns import is_false_or_null
from crosswake.functions.times import DAY_S, seconds_between, time_bucket

RunPredicate = Callable[[Column, Column], Column]


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    row_struct: Column,
    order: Column,
    time_slice: Column,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, time_slice).orderBy(order)
    lagged = df.withColumns(
        {
            output_col: F.lag(row_struct).over(slice_window),
            "ends_slice": F.lead(F.lit(False), default=True).over(slice_window),
        }
    )
    is_slice_start = F.isnull(output_col)
    slice_starts = (
        lagged.filter(is_slice_start | F.col("ends_slice"))
        .withColumns(
            {
                "opens_slice": is_slice_start,
                output_col: F.lag(row_struct).over(
                    Window.partitionBy(*keys).orderBy(order)
                ),
            }
        )
        .filter("opens_slice")
        .drop("opens_slice")
    )
    return lagged.filter(~is_slice_start).unionByName(slice_starts).drop("ends_slice")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    *,
    time: str = "reported_at",
    slice_s: int = DAY_S,
) -> DataFrame:
    """Add ``previous``: the time and ``columns`` of the preceding row per key, regardless of gap; null if none."""
    row_struct = F.struct(time, *columns)
    return _with_adjacent_row(
        df, keys, "previous", row_struct, F.asc(time), time_bucket(time, slice_s)
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    *,
    time: str = "reported_at",
    slice_s: int = DAY_S,
) -> DataFrame:
    """Add ``next``: the time and ``columns`` of the following row per key, regardless of gap; null if none."""
    row_struct = F.struct(time, *columns)
    return _with_adjacent_row(
        df, keys, "next", row_struct, F.desc(time), time_bucket(time, slice_s)
    )


def within_gap(max_gap_s: int) -> RunPredicate:
    """Return a predicate that continues a run while reports are at most ``max_gap_s`` whole seconds apart."""
    return (
        lambda previous, current: seconds_between(
            previous["reported_at"], current["reported_at"]
        )
        <= max_gap_s
    )


def split_runs(
    df: DataFrame,
    keys: Sequence[str],
    is_same_run: RunPredicate,
    columns: Sequence[str] = (),
    *,
    time: str = "reported_at",
    slice_s: int = DAY_S,
) -> DataFrame:
    """Sessionize each key's rows into runs, adding ``run_start`` (the run's first timestamp) and ``previous``.

    ``is_same_run(previous, current)`` receives two consecutive rows as structs of the time and ``columns``, and
    returns whether they belong to the same run. The input is read twice, so materialize it if it is expensive
    to compute.
    """
    slice_keys = [*keys, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(time)
    previous = F.col("previous")
    current = F.col("mark")
    start_within_slice = F.when(
        previous.isNotNull() & is_false_or_null(is_same_run(previous, current)),
        F.col(time),
    )
    sliced = (
        df.withColumns(
            {"slice": time_bucket(time, slice_s), "mark": F.struct(time, *columns)}
        )
        .withColumn("previous", F.lag(current).over(slice_window))
        .withColumn(
            "run_start",
            F.max(start_within_slice).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("slice")
    start_at_boundary = F.when(
        is_false_or_null(is_same_run(F.col("before_slice"), F.col("head"))),
        F.col("head")[time],
    )
    latest_start = F.max(F.coalesce("inner_start", start_at_boundary))
    boundaries = (
        sliced.groupBy(*slice_keys)
        .agg(
            F.min(current).alias("head"),
            F.max(current).alias("tail"),
            F.max("run_start").alias("inner_start"),
        )
        .withColumn("before_slice", F.lag("tail").over(key_window))
        .withColumn(
            "earlier_start",
            latest_start.over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            *slice_keys,
            "before_slice",
            F.coalesce(start_at_boundary, "earlier_start").alias("open_start"),
        )
    )
    return sliced.join(boundaries, slice_keys).select(
        *df.columns,
        F.coalesce("previous", "before_slice").alias("previous"),
        F.coalesce("run_start", "open_start").alias("run_start"),
    )
