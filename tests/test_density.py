"""Test approximate distinct counts and quantiles against exact counts and ranks."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crosswake.functions.times import utc_day
from crosswake.operators import density
from crosswake.plans.traffic import queries
from tests.expected import to_pandas_utc
from tests.rows import DAY


def with_grid_cells(reports):
    valid = reports[
        reports.latitude.between(-90, 90) & reports.longitude.between(-180, 180)
    ]
    return valid.assign(
        lat_square=np.floor(valid.latitude * 10),
        lon_square=np.floor(valid.longitude * 10),
    )


def create_skewed_cell_df(spark):
    """Create 120,000 reports from 60,000 vessels over three days, all in one grid cell."""
    row_id = F.col("id")
    return spark.range(120_000).select(
        (row_id % 60_000).alias("mmsi"),
        F.timestamp_seconds(F.floor(row_id / 40_000) * DAY).alias("reported_at"),
        F.lit(-0.05).alias("latitude"),
        F.lit(180.0).alias("longitude"),
        (F.sqrt(F.pmod(F.hash(row_id), F.lit(10**6))) / 10 + 1).alias("sog"),
    )


def test_sketches_merge_across_days_and_ignore_duplicates(spark):
    def estimate_count(df, end_date):
        sketches_df = density.build_daily_vessel_sketches(df).filter(
            utc_day("day_start") <= F.lit(end_date).cast("date")
        )
        return (
            density.estimate_vessel_counts(sketches_df, F.lit("period"))
            .first()
            .approx_vessels
        )

    reports_df = create_skewed_cell_df(spark)
    assert estimate_count(reports_df, "1970-01-01") == pytest.approx(40_000, rel=0.05)
    assert estimate_count(reports_df, "1970-01-03") == pytest.approx(60_000, rel=0.05)
    assert estimate_count(
        reports_df.union(reports_df).repartition(9), "1970-01-03"
    ) == estimate_count(reports_df, "1970-01-02")


def test_approx_vessel_counts_match_exact_counts_on_sample(spark, sample):
    reports = with_grid_cells(
        sample.frame("position_reports").dropna(subset=["mmsi", "reported_at"])
    )
    periods = pd.concat(
        [
            reports.assign(period_name=name)
            for name in ("all", reports.reported_at.dt.strftime("%F"))
        ]
    )
    group_keys = [*density.SQUARE_KEY, "period_name"]
    estimated = to_pandas_utc(
        queries.approx_cell_vessel_counts(spark, sample.data_dir)
    ).sort_values(group_keys)
    exact = periods.groupby(group_keys).mmsi.agg(["size", "nunique"]).reset_index()
    assert estimated.to_numpy().tolist() == exact.to_numpy().tolist()


def assert_quantiles(estimated_df, reports):
    speeds_by_cell = dict(
        list(
            with_grid_cells(reports[reports.sog.between(1, 102.2)])
            .groupby(list(density.SQUARE_KEY))
            .sog
        )
    )
    rows = estimated_df.collect()
    assert len(rows) == len(speeds_by_cell)
    for row in rows:
        speeds = speeds_by_cell[row.lat_square, row.lon_square].to_numpy()
        assert row.n_reports == len(speeds)
        for quantile, speed in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert math.isfinite(speed) and speed in speeds
            assert (speeds < speed).mean() <= quantile + 0.005 and (
                speeds <= speed
            ).mean() >= quantile - 0.005


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, sample):
    assert_quantiles(
        density.estimate_speed_quantiles(create_skewed_cell_df(spark)),
        to_pandas_utc(create_skewed_cell_df(spark)),
    )
    assert_quantiles(
        queries.approx_speed_quantiles(spark, sample.data_dir),
        sample.frame("position_reports"),
    )
