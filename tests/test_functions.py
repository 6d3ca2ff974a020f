"""Test column expressions on boundary and out-of-range values."""

import csv
import math
import random
from datetime import date, datetime, timezone

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from crosswake.functions import geo, motion, times
from crosswake.functions.columns import nulls_last_key
from tests.rows import KM_PER_DEGREE, at, evaluate_expression, haversine

POINT_PAIR_SCHEMA = "a double, b double, c double, d double"


def test_haversine_on_known_distances(spark):
    pairs = [
        (55.0, 14.0, 55.0, 14.0),
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (None, 0.0, 1.0, 1.0),
    ]
    distances = evaluate_expression(
        spark, POINT_PAIR_SCHEMA, pairs, geo.haversine_km(*"abcd")
    )
    assert distances == pytest.approx([0.0, KM_PER_DEGREE, KM_PER_DEGREE, None])


def test_haversine_is_symmetric_and_finite_between_antipodes(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(0, 180)) for _ in range(300)]
    pairs = [(*p, *q) for p, q in zip(points, reversed(points), strict=True)] + [
        (a, b, -a, b - 180) for a, b in points
    ]
    distances = evaluate_expression(
        spark, POINT_PAIR_SCHEMA, pairs, geo.haversine_km(*"abcd")
    )
    assert distances == evaluate_expression(
        spark, POINT_PAIR_SCHEMA, pairs, geo.haversine_km(*"cdab")
    )
    assert distances == pytest.approx([haversine(*pair) for pair in pairs])


def test_apply_offset_inverts_offset_km_across_antimeridian(spark):
    destination = F.array(*geo.apply_offset("a", "b", geo.offset_km(*"abcd")))
    [position] = evaluate_expression(
        spark, POINT_PAIR_SCHEMA, [(-21.5, 179.99, -21.51, -179.98)], destination
    )
    assert position == pytest.approx([-21.51, -179.98])


def test_grid_cell_floors_negative_coordinates(spark):
    values = [(0.0,), (0.019,), (-0.001,), (-0.021,)]
    assert evaluate_expression(spark, "x double", values, geo.grid_cell("x", 0.02)) == [
        0,
        0,
        -1,
        -2,
    ]


def test_web_mercator_and_tiles_at_map_bounds(spark):
    corner = evaluate_expression(
        spark,
        "a double, b double",
        [(85.0511287798, 180.0)],
        F.array(*geo.web_mercator_m("a", "b")),
    )
    assert corner[0] == pytest.approx([20037508.34, 20037508.34])
    points = [(0.0, 180.0), (1e-6, -180.0), (-85.05, 0.0)]
    tiles = evaluate_expression(
        spark, "a double, b double", points, F.array(*geo.map_tile("a", "b", 6))
    )
    assert tiles == [[63, 32], [0, 31], [32, 63]]


def test_unknown_courses(spark):
    courses = [(c,) for c in (0.0, 359.9, 359.95, 360.0, 511.0, -1.0, math.nan, None)]
    assert (
        evaluate_expression(spark, "cog double", courses, motion.is_course_known("cog"))
        == [True, True] + [False] * 6
    )
    assert (
        evaluate_expression(spark, "cog double", courses, motion.course_or_zero("cog"))
        == [0.0, 359.9] + [0.0] * 6
    )


def test_course_difference_returns_smallest_angle(spark):
    courses = [(350.0, 10.0), (10.0, 350.0), (0.0, 180.0), (0.0, 360.0), (None, 5.0)]
    assert evaluate_expression(
        spark, "a double, b double", courses, motion.course_difference("a", "b")
    ) == [20, 20, 180, 0, None]


def test_time_arithmetic_is_utc_and_rounds_down(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc),),
        (at(2 * 3600 + 30 * 60 + 0.999),),
    ]
    assert (
        evaluate_expression(
            spark, "t timestamp", timestamps, times.time_bucket("t", 30)
        )[0]
        == -1
    )
    assert evaluate_expression(
        spark, "t timestamp", timestamps, times.utc_day("t")
    ) == [date(1969, 12, 31), date(2024, 3, 10)]
    labels = evaluate_expression(spark, "t timestamp", timestamps, times.utc_label("t"))
    assert labels == ["1969-12-31 23:59:59 UTC", "2024-03-10 02:30:00 UTC"]


def test_nulls_last_key_orders_field_by_field(spark):
    rows = [(None, 0.0), (math.nan, 0.0), (2.0, None), (2.0, 9.0)]
    assert evaluate_expression(
        spark, "a double, b double", rows, F.min(nulls_last_key("a", "b"))["b"]
    ) == [9.0]
