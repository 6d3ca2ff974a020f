"""Tests for distance joins against brute-force pairwise comparison."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from crosswake.operators.neighbours import find_nearest_vessels
from crosswake.operators.pairing import as_pair_side
from crosswake.operators.proximity import ProximityBounds, join_circles, join_nearby
from tests.rows import HOME, haversine, place, collect_sorted_rows

SCHEMA = "mmsi bigint, time_bucket bigint, latitude double, longitude double"
BOUNDARY_ORIGINS = [HOME, (0.0, 0.0), (-21.5, 180.0), (0.0, -90.0), (75.5, 6.0)]


def generate_random_points(count, spread_km, n_buckets, origins=BOUNDARY_ORIGINS):
    rng = random.Random(6)
    return [
        (
            mmsi,
            rng.randrange(n_buckets) - n_buckets // 2,
            *place(
                rng.gauss(0, spread_km), rng.gauss(0, spread_km), rng.choice(origins)
            ).values(),
        )
        for mmsi in range(count)
    ]


def generate_polar_points(first_mmsi):
    positions = product(
        (90.0, 89.9995, 89.9985, -89.9995), (-180.0, -60.0, 0.0, 100.0, 180.0)
    )
    return [(mmsi, 0, *position) for mmsi, position in enumerate(positions, first_mmsi)]


def run_proximity_join(spark, points, bounds, **options):
    points_df = spark.createDataFrame(points, SCHEMA)
    return join_nearby(
        as_pair_side(points_df, 1),
        as_pair_side(points_df, 2),
        bounds,
        F.col("mmsi1") < F.col("mmsi2"),
        **options
    )


def find_pairs_brute_force(points, bounds):
    return [
        (a[0], b[0])
        for a, b in product(points, points)
        if a[0] < b[0]
        and abs(a[1] - b[1]) <= bounds.ticks
        and haversine(*a[2:], *b[2:]) <= bounds.km
    ]


@pytest.mark.parametrize(
    "reach",
    [
        ProximityBounds(0.2, 1),
        ProximityBounds(0.03, 20),
        ProximityBounds(3.7),
        ProximityBounds(15000.0),
    ],
)
def test_each_pair_within_bounds_is_returned_exactly_once(spark, reach):
    points = generate_random_points(600, 0.3, 40) + generate_polar_points(600)
    assert sorted(
        run_proximity_join(spark, points, reach).select("mmsi1", "mmsi2").collect()
    ) == find_pairs_brute_force(points, reach)


def test_skewed_join_is_salted_without_losing_pairs(spark, capsys):
    points = generate_random_points(1500, 0.4, 3, [HOME])
    bounds = ProximityBounds(0.1, 1)
    pairs_df = run_proximity_join(spark, points, bounds, shard_rows=16)
    pairs_df.explain()
    assert "shard" in capsys.readouterr().out
    assert sorted(
        pairs_df.select("mmsi1", "mmsi2").collect()
    ) == find_pairs_brute_force(points, bounds)


def test_circle_join_returns_exactly_the_points_within_radius(spark):
    points = generate_random_points(500, 40.0, 1) + generate_polar_points(500)
    circle_specs = product([*BOUNDARY_ORIGINS, (90.0, 0.0)], (0.1, 20.0, 70.0))
    circles = [
        (circle_id, *centre, radius)
        for circle_id, (centre, radius) in enumerate(circle_specs)
    ]
    circles_df = spark.createDataFrame(
        circles, "id bigint, latitude double, longitude double, radius_km double"
    )
    joined_df = join_circles(spark.createDataFrame(points, SCHEMA), circles_df, "id")
    expected = [
        (p[0], c[0])
        for p, c in product(points, circles)
        if haversine(*p[2:], *c[1:3]) <= c[3]
    ]
    assert sorted(joined_df.select("mmsi", "id").collect()) == expected


@pytest.mark.parametrize("max_company", [1e9, 24])
def test_nearest_vessels_are_exact_regardless_of_initial_search_radius(
    spark, max_company
):
    points = generate_random_points(700, 1.5, 1, [HOME]) + [
        (n, 0, *HOME) for n in range(700, 710)
    ]
    points += [
        (710, 0, *place(30).values()),
        (711, 0, *place(33).values()),
        (712, 1, *HOME),
    ]
    expected = []
    for point in points:
        neighbours = sorted(
            (haversine(*point[2:], *o[2:]), o[0])
            for o in points
            if o is not point and o[1] == point[1]
        )
        expected += [
            (point[0], rank, mmsi)
            for rank, (dist_km, mmsi) in enumerate(neighbours[:3], 1)
            if dist_km <= 3.704
        ]
    nearest = collect_sorted_rows(
        find_nearest_vessels(
            spark.createDataFrame(points, SCHEMA), max_company=max_company
        ),
        "mmsi",
        "place",
    )
    assert [
        (row["mmsi"], row["place"], row["other_mmsi"]) for row in nearest
    ] == expected
