"""Build vessel tracks by deduplicating reports and removing position outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import is_false_or_null
from crosswake.functions.geo import distance_from_km
from crosswake.functions.times import (
    DAY_S,
    epoch_s,
    seconds_between,
    time_bucket,
    truncate_to_second,
)
from crosswake.operators.filters import has_valid_position

POSITION_COLUMNS = ("reported_at", "latitude", "longitude")

# Value columns of a track row. Their order defines the sort order of a vessel's reports.
TRACK_VALUE_COLUMNS = (*POSITION_COLUMNS, "sog", "cog", "vessel_name")


def extract_position_fixes(reports: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one fix per vessel and second: the minimum (latitude, longitude), with its ``extra`` columns.

    Unlike tracks, fixes cover all vessels and regions, and retain position outliers and stationary vessels.
    """
    return (
        reports.filter(has_valid_position())
        .groupBy("mmsi", truncate_to_second("reported_at").alias("reported_at"))
        .agg(F.min(F.struct("latitude", "longitude", *extra)).alias("fix"))
        .select("mmsi", "reported_at", "fix.*")
    )


def summarise_seconds(
    reports: DataFrame,
    group_cols: Sequence[Column | str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Aggregate reports to the ``first`` report and the ``last`` position per vessel and second.

    This is sufficient for cleaning: only a second's first report can be kept, and only its last is compared with
    the next second. Partial aggregation removes duplicates before the shuffle.
    """
    return reports.groupBy(
        *group_cols, "mmsi", epoch_s("reported_at").alias("second")
    ).agg(
        F.min(F.struct(*TRACK_VALUE_COLUMNS, *extra)).alias("first"),
        F.max(F.struct(*POSITION_COLUMNS)).alias("last"),
    )


def _with_day(summaries: DataFrame) -> DataFrame:
    return (
        summaries
        if "day" in summaries.columns
        else summaries.withColumn("day", time_bucket("first.reported_at", DAY_S))
    )


def merge_second_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of the same vessel and second from different loads, and add a ``day`` column.

    Repartitions by vessel and day; ``clean_seconds`` reuses that partitioning.
    """
    partitioned = _with_day(summaries).repartition("mmsi", "day")
    return partitioned.groupBy("mmsi", "day", "second").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def get_latest_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest per-second summary for each key, which is the only state needed to clean later reports."""
    latest = F.max(F.struct("second", "last", "first"))
    return (
        summaries.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")
    )


def is_reachable(max_km_per_s: float) -> Column:
    """Return whether the implied speed from the ``previous`` position is within the limit; true if there is none."""
    speed = F.try_divide(
        distance_from_km("previous"),
        seconds_between("previous.reported_at", "reported_at"),
    )
    return F.isnull("previous") | (speed <= max_km_per_s)


def _first_per_bucket(df: DataFrame, window: WindowSpec) -> DataFrame:
    is_first = is_false_or_null(
        F.lag("time_bucket").over(window) == F.col("time_bucket")
    )
    return df.withColumn("is_first", is_first).filter("is_first")


def clean_seconds(
    summaries: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build tracks from the output of ``summarise_seconds``; see ``clean``.

    The main window is partitioned by vessel and day, so no group exceeds 86,400 rows. Only a day's first bucket
    depends on earlier days; those buckets and each day's last row go through a second, small window.
    """
    vessel_key = [*group_cols, "mmsi"]
    daily_window = Window.partitionBy(*vessel_key, "day").orderBy("reported_at")
    vessel_window = Window.partitionBy(*vessel_key).orderBy("reported_at")
    is_first_bucket = F.col("opens_day")
    reachable = is_reachable(config.max_km_per_s)

    reports = _with_day(summaries).select(
        *vessel_key,
        time_bucket("first.reported_at", config.bucket_s).alias("time_bucket"),
        "first.*",
        "last",
        "day",
    )
    flagged = reports.withColumns(
        {
            "previous": F.lag("last").over(daily_window),
            "opens_day": F.first("time_bucket").over(daily_window)
            == F.col("time_bucket"),
            "ends_day": F.lead("reported_at").over(daily_window).isNull(),
        }
    )
    intraday_rows = flagged.filter(~is_first_bucket & reachable)
    first_bucket_rows = (
        flagged.filter(is_first_bucket | F.col("ends_day"))
        .withColumn("previous", F.lag("last").over(vessel_window))
        .filter(is_first_bucket & reachable)
    )
    tracks = _first_per_bucket(intraday_rows, daily_window).unionByName(
        _first_per_bucket(first_bucket_rows, vessel_window)
    )
    return tracks.select(*reports.drop("last", "day").columns)


def clean(
    reports: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    group_cols: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Remove outliers and duplicates from filtered reports, then keep each vessel's earliest per time bucket.

    A report is an outlier if its position is unreachable from the previous report, even if that one was dropped,
    so an isolated outlier also causes the next report to be dropped. Groups defined by ``group_cols`` are cleaned
    independently. ``extra`` columns are passed through.
    """
    return clean_seconds(
        summarise_seconds(reports, group_cols, extra), config, group_cols
    )
