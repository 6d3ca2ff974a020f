"""Data quality metrics for each transponder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.columns import is_false_or_null
from crosswake.functions.geo import on_earth
from crosswake.functions.motion import MAX_SPEED_KNOTS, is_course_known
from crosswake.functions.times import (
    epoch_s,
    exact_seconds_between,
    time_bucket,
    utc_day,
)

LATE_THRESHOLD_S = 600

# Timestamps have sub-second precision, so a shared MMSI can have unbounded rows per day. Compute gaps per slice.
_SLICE_S = 600


def compute_daily_quality(
    reports: DataFrame, late_threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Compute quality metrics per vessel and UTC day.

    Counts reports, distinct timestamps, missing values and late reports, and finds the longest reporting gap.
    """
    issue_conditions = {
        "n_no_position": is_false_or_null(on_earth()),
        "n_no_course": ~is_course_known("cog"),
        "n_no_speed": is_false_or_null(F.col("sog").between(0.0, MAX_SPEED_KNOTS)),
        "n_late": exact_seconds_between("reported_at", "received_at")
        > late_threshold_s,
    }
    timestamp_counts = (
        reports.dropna(subset=["mmsi", "reported_at"])
        .groupBy("mmsi", "reported_at")
        .agg(
            F.count("*").alias("n_reports"),
            F.lit(1).alias("n_times"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
            utc_day("reported_at").alias("report_day"),
            time_bucket("reported_at", _SLICE_S).alias("slice"),
            epoch_s("reported_at").alias("second"),
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("n_reports", "n_times", *issue_conditions)
    ]
    slice_window = Window.partitionBy("mmsi", "report_day", "slice").orderBy("second")
    day_window = Window.partitionBy("mmsi", "report_day").orderBy("slice")
    return (
        timestamp_counts.withColumn(
            "gap_s", F.col("second") - F.lag("second").over(slice_window)
        )
        .groupBy("mmsi", "report_day", "slice")
        .agg(
            *totals,
            F.max("gap_s").alias("gap_s"),
            F.min("second").alias("opens"),
            F.max("second").alias("ends"),
        )
        .withColumn(
            "gap_s",
            F.greatest("gap_s", F.col("opens") - F.lag("ends").over(day_window)),
        )
        .groupBy("mmsi", "report_day")
        .agg(*totals, F.max("gap_s").alias("longest_gap_s"))
    )
