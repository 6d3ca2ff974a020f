"""Vessel name history and detection of MMSIs used by several vessels at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import distance_from_km
from crosswake.functions.text import tidy_name
from crosswake.functions.times import HOUR_S, utc_day
from crosswake.operators.cleaning import POSITION_COLUMNS, is_reachable
from crosswake.operators.sequences import split_runs, with_next
from crosswake.sources.scratch import materialize

# An MMSI is flagged as shared on days with at least MIN_JUMPS jumps over 1 km, affecting at least one in five fixes.
MIN_JUMPS = 10
MIN_JUMP_KM = 1.0
FIXES_PER_JUMP = 5


def build_name_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's normalized name. The current row has a null ``valid_to``."""
    names = materialize(
        notices.dropna(subset=["mmsi", "sent_at"])
        .withColumn("vessel_name", tidy_name("vessel_name"))
        .filter(F.col("vessel_name") != "")
        .groupBy("mmsi", "sent_at")
        .agg(F.min("vessel_name").alias("vessel_name"))
    )

    def has_same_name(previous: Column, current: Column) -> Column:
        return previous["vessel_name"] == current["vessel_name"]

    periods = (
        split_runs(
            names,
            ["mmsi"],
            has_same_name,
            ["vessel_name"],
            time="sent_at",
            slice_s=HOUR_S,
        )
        .groupBy("mmsi", F.col("run_start").alias("valid_from"), "vessel_name")
        .agg(F.count("*").alias("n_notices"))
    )
    return with_next(periods, ["mmsi"], time="valid_from", slice_s=HOUR_S).select(
        "mmsi",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        "vessel_name",
        "n_notices",
    )


def find_shared_mmsi_days(
    fixes: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find days on which position jumps suggest a shared MMSI. Each window partition has at most 86,400 fixes."""
    daily_window = Window.partitionBy("mmsi", "report_day").orderBy("reported_at")
    leg_km = distance_from_km("previous")
    return (
        fixes.withColumn("report_day", utc_day("reported_at"))
        .withColumn("previous", F.lag(F.struct(*POSITION_COLUMNS)).over(daily_window))
        .withColumn(
            "jump_km",
            F.when((leg_km > MIN_JUMP_KM) & ~is_reachable(config.max_km_per_s), leg_km),
        )
        .groupBy("mmsi", "report_day")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count("jump_km").alias("n_jumps"),
            F.median("jump_km").alias("median_jump_km"),
        )
        .filter(
            (F.col("n_jumps") >= MIN_JUMPS)
            & (F.col("n_jumps") * FIXES_PER_JUMP >= F.col("n_fixes"))
        )
    )
