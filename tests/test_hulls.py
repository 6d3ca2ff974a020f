"""Test hull gaps against a point-sampling reference and contact verdicts on synthetic encounters."""

import math
import random
from itertools import product

import numpy as np
import pytest

from crosswake.operators.hulls import detect_hull_contacts, with_hull_gap
from crosswake.plans.investigation.queries import hull_contact_check
from tests.rows import (
    DAY,
    HOME,
    A,
    B,
    C,
    D,
    at,
    place,
    report,
    collect_sorted_rows,
    table,
    make_straight_track,
)


def compute_sampled_hull_distance(hull, other):
    """Return the minimum distance from points sampled along the perimeter of ``hull`` to the area of ``other``."""
    steps = np.linspace(-0.5, 0.5, 2001)
    unit_square = np.concatenate(
        [steps + 0.5j, steps - 0.5j, steps * 1j + 0.5, steps * 1j - 0.5]
    )
    points = (
        hull["centre"]
        + (unit_square.real * hull["length"] + 1j * unit_square.imag * hull["width"])
        * hull["bow"]
    )
    local_points = (points - other["centre"]) / other["bow"]
    axis_gaps = np.maximum(abs(local_points.real) - other["length"] / 2, 0), np.maximum(
        abs(local_points.imag) - other["width"] / 2, 0
    )
    return np.hypot(*axis_gaps).min()


def test_hull_gap_matches_sampled_distance_for_random_poses(spark):
    rng, poses, expected = random.Random(11), [], []
    for _ in range(300):
        pose, hulls = {}, []
        for side in (1, 2):
            north_m = rng.gauss(0, 60)
            east_m = rng.gauss(0, 60)
            bearing = rng.choice([0.0, rng.uniform(0, 360)])
            length, width = rng.choice([(300, 50), (120, 18), (10, 3)])
            values = {**place(east_m / 1000, north_m / 1000), "bearing": bearing}
            pose |= {f"{name}{side}": value for name, value in values.items()}
            pose |= {f"length{side}_m": length, f"width{side}_m": width}
            bow_direction = np.exp(1j * math.radians(bearing))
            hulls.append(
                {
                    "centre": complex(north_m, east_m),
                    "bow": bow_direction,
                    "length": length,
                    "width": width,
                }
            )
        poses.append(pose)
        expected.append(
            min(
                compute_sampled_hull_distance(*hulls),
                compute_sampled_hull_distance(*hulls[::-1]),
            )
        )
    assert 30 < expected.count(0) < 270
    gaps = [row.gap_m for row in with_hull_gap(spark.createDataFrame(poses)).collect()]
    assert gaps == pytest.approx(expected, abs=0.1)


def collect_hull_contacts(spark, events, rows, notices, antenna_offsets=()):
    schema = "mmsi1 bigint, mmsi2 bigint, collision_time timestamp, time_span_s bigint, lat double, lon double"
    events = spark.createDataFrame([(*event, *HOME) for event in events], schema)
    input_dfs = (
        table(spark, rows),
        table(spark, notices, "vessel_notices"),
        table(spark, antenna_offsets, "antenna_offsets"),
    )
    return collect_sorted_rows(
        detect_hull_contacts(events, *input_dfs), "mmsi1", "collision_time"
    )


def make_passing_tracks(mmsi1, mmsi2, seconds, abeam_km, every_s=20):
    times = range(seconds - 298, seconds + 300, every_s)
    eastbound = make_straight_track(mmsi1, times, 90, passes_at=seconds, heading=511)
    return eastbound + make_straight_track(
        mmsi2, times, 270, passes_at=seconds, through=(0.0, abeam_km), heading=511
    )


def make_dimension_reports(mmsis, *dimensions):
    return [
        {"mmsi": mmsi, "sent_at": at(seconds), "length_m": length, "width_m": width}
        for mmsi, (seconds, length, width) in product(mmsis, dimensions)
    ]


def test_declared_dimensions_determine_contact_or_near_miss(spark):
    rows = [report(A, 3, 40), report(A, 4, 0, 0.04), report(B, 5, latitude=None)]
    rows += [
        row for day in range(3) for row in make_passing_tracks(A, B, day * DAY, 0.04)
    ]
    dimensions = [
        (-DAY, 100, 20),
        (-10, 0, None),
        (DAY - 10, None, 45),
        (2 * DAY - 10, None, 60),
        (3 * DAY, 5, 1),
    ]
    events = [*((A, B, at(day * DAY), 30) for day in range(3)), (C, D, at(0), 30)]
    centred_offsets = [(mmsi, 9, 9, 9, 9) for mmsi in (A, B)]
    narrow, marginal, wide, no_reports = collect_hull_contacts(
        spark,
        events,
        rows,
        make_dimension_reports((A, B), *dimensions),
        centred_offsets,
    )
    assert (narrow["verdict"], narrow["contact_s"]) == ("near_miss", 0)
    assert narrow["hull_gap_m"] == pytest.approx(20, abs=0.01)
    assert (marginal["verdict"], marginal["contact_s"]) == ("uncertain", 19)
    assert (wide["verdict"], wide["closest_at"], wide["contact_s"]) == (
        "contact",
        at(2 * DAY - 7),
        19,
    )
    assert [marginal["overlap_m"], wide["overlap_m"]] == pytest.approx(
        [5, 20], abs=0.01
    )
    assert (
        no_reports["verdict"],
        no_reports["hull_gap_m"],
        no_reports["sizes_declared"],
    ) == ("unknown", None, False)


def test_detects_contact_late_in_long_event_but_is_uncertain_with_sparse_reports_or_no_dimensions(
    spark,
):
    rows = (
        make_passing_tracks(A, B, 1500, 0.0)
        + make_passing_tracks(A, B, DAY, 0.0, every_s=170)
        + make_passing_tracks(C, D, 0, 0.0)
    )
    events = [(A, B, at(0), 1500), (A, B, at(DAY), 30), (C, D, at(0), 30)]
    late, sparse, no_dimensions = collect_hull_contacts(
        spark, events, rows, [], [(mmsi, 50, 50, 10, 10) for mmsi in (A, B)]
    )
    assert (late["verdict"], late["closest_at"], late["length1_m"]) == (
        "contact",
        at(1493),
        100,
    )
    assert [(row["verdict"], row["hull_gap_m"]) for row in (sparse, no_dimensions)] == [
        ("uncertain", 0)
    ] * 2


def test_hull_positions_account_for_antenna_offsets(spark):
    # The vessels pass port to port, 60 m apart, with antennas near the starboard side; B's offsets are in feet.
    antenna_offsets = [(A, 90, 10, 18, 2), (B, 295, 33, 63, 7)]
    [row] = collect_hull_contacts(
        spark,
        [(A, B, at(0), 30)],
        make_passing_tracks(A, B, 0, 0.06),
        make_dimension_reports((A, B), (-DAY, 100, 20)),
        antenna_offsets,
    )
    assert (row["hull_gap_m"], row["closest_at"]) == (
        pytest.approx(60 - 2 * 18, abs=0.01),
        at(-17),
    )


def test_returns_one_verdict_per_sample_event(spark, sample):
    verdicts = collect_sorted_rows(
        hull_contact_check(spark, sample.data_dir), "mmsi1", "mmsi2"
    )
    events = sample.table("all_collision_events").to_pylist()
    assert [(row["mmsi1"], row["mmsi2"]) for row in verdicts] == sorted(
        (row["mmsi1"], row["mmsi2"]) for row in events
    )
    assert all(
        row["hull_gap_m"] <= row["antenna_dist_m"]
        for row in verdicts
        if row["verdict"] != "unknown"
    )
