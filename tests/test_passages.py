"""Tests for passage simplification, smoothing and similarity against reference implementations."""

import math
import random
from itertools import groupby

import numpy as np
import pytest

from crosswake import SearchArea
from crosswake.operators import similarity
from crosswake.operators.cleaning import clean
from crosswake.operators.interpolation import resample
from crosswake.operators.passages import (
    simplify_passages,
    smooth_passages,
    with_passage,
)
from crosswake.operators.similarity import find_similar_passages
from crosswake.plans.inputs import read_passage_rows
from crosswake.plans.tracks import queries
from crosswake.sources.scratch import materialize
from tests.rows import (
    DAY,
    A,
    B,
    C,
    haversine,
    report,
    collect_sorted_rows,
    table,
    make_straight_track,
)


def group_by_passage(rows):
    sorted_rows = sorted(rows, key=lambda row: (row["mmsi"], row["reported_at"]))
    return {
        key: list(group)
        for key, group in groupby(
            sorted_rows, lambda row: (row["mmsi"], row["started_at"])
        )
    }


def second(row):
    return math.floor(row["reported_at"].timestamp())


def create_passages_df(spark, rows):
    return materialize(with_passage(materialize(clean(table(spark, rows)))))


@pytest.fixture(scope="module")
def wanderings(spark):
    """Build a long random-walk passage across midnight, one- and two-row passages, and a zigzag with tied errors."""
    rng = random.Random(8)
    rows = []
    east = 0.0
    north = 0.0
    heading = 0.0
    for step in range(-200, 200):
        heading += rng.gauss(0, 0.2)
        east = east + 0.1 * math.sin(heading)
        north = north + 0.1 * math.cos(heading)
        rows.append(report(A, step * 40 + rng.uniform(0, 9), east, north))
    rows += [report(A, DAY), report(B, 0), report(B, 600, 1), report(B, 1201, 2)]
    return create_passages_df(
        spark, rows + [report(C, step * 30, 0, 0.03 * (step % 2)) for step in range(9)]
    )


def douglas_peucker(rows):
    if len(rows) <= 2:
        return rows
    first, last, errors = rows[0], rows[-1], []
    for row in rows[1:-1]:
        fraction = (second(row) - second(first)) / (second(last) - second(first))
        interpolated = [
            first[axis] + (last[axis] - first[axis]) * fraction
            for axis in ("latitude", "longitude")
        ]
        errors.append(haversine(row["latitude"], row["longitude"], *interpolated))
    if max(errors) <= 0.025:
        return [first, last]
    split_index = errors.index(max(errors)) + 1
    return (
        douglas_peucker(rows[: split_index + 1])
        + douglas_peucker(rows[split_index:])[1:]
    )


def assert_simplified(result_df, passage_rows):
    expected = [
        row
        for passage in group_by_passage(passage_rows).values()
        for row in douglas_peucker(passage)
    ]
    assert collect_sorted_rows(result_df, "mmsi", "reported_at") == [
        {name: row[name] for name in result_df.columns} for row in expected
    ]


def test_simplification_matches_recursive_douglas_peucker(spark, wanderings, sample):
    assert_simplified(simplify_passages(wanderings), collect_sorted_rows(wanderings))
    assert_simplified(
        queries.simplified_tracks(spark, sample.data_dir),
        sample.table("passage_rows").to_pylist(),
    )


def kalman(seconds, measurements):
    states = [np.array([measurements[0], 0.0])]
    covariance = np.diag([100.0, 100.0])
    for dt, position in zip(np.diff(seconds), measurements[1:], strict=True):
        transition = np.array([[1, dt], [0, 1]])
        state = transition @ states[-1]
        covariance = transition @ covariance @ transition.T + 0.05 * np.array(
            [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
        )
        gain = covariance[:, 0] / (covariance[0, 0] + 100)
        states.append(state + gain * (position - state[0]))
        covariance = covariance - np.outer(gain, covariance[0])
    return np.array(states).T


def assert_smoothed(result_df, passage_rows):
    m_per_deg_lat = math.radians(6371000)
    m_per_deg_lon = m_per_deg_lat * math.cos(math.radians(55.225))
    expected = []
    for rows in group_by_passage(passage_rows).values():
        seconds = [second(row) for row in rows]
        x, vx = kalman(
            seconds, [(row["longitude"] - 14.245) * m_per_deg_lon for row in rows]
        )
        y, vy = kalman(
            seconds, [(row["latitude"] - 55.225) * m_per_deg_lat for row in rows]
        )
        expected += zip(
            y / m_per_deg_lat + 55.225,
            x / m_per_deg_lon + 14.245,
            np.hypot(vx, vy) * 3600 / 1852,
            strict=True,
        )
    actual = [
        list(row.values())[2:]
        for row in collect_sorted_rows(result_df, "mmsi", "reported_at")
    ]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_smoothing_matches_reference_kalman_filter(spark, wanderings, sample):
    assert_smoothed(smooth_passages(wanderings), collect_sorted_rows(wanderings))
    assert_smoothed(
        queries.smoothed_tracks(spark, sample.data_dir),
        sample.table("passage_rows").to_pylist(),
    )


def test_straight_passage_stays_straight_across_antimeridian(spark):
    area = SearchArea(-21.5, 179.9, 50)
    passages_df = create_passages_df(
        spark, make_straight_track(A, range(-610, 600, 45), 90, origin=(-21.5, 180.0))
    )
    assert simplify_passages(passages_df, area).count() == 2
    assert collect_sorted_rows(smooth_passages(passages_df, area), "reported_at")[-1][
        "smooth_knots"
    ] == pytest.approx(10)
    assert all(
        179.9 < abs(row.longitude) <= 180
        for row in resample(passages_df.drop("previous")).collect()
    )


def compute_similarity_gaps(result_df, passage_rows):
    """Yield each passage's best possible Jaccard similarity and the gap to its returned match (inf if unmatched)."""
    routes = {
        key: {
            (math.floor(row["latitude"] / 0.02), math.floor(row["longitude"] / 0.02))
            for row in rows
        }
        for key, rows in group_by_passage(passage_rows).items()
    }
    routes = {key: cells for key, cells in routes.items() if len(cells) >= 5}
    matches = {
        (row["mmsi"], row["started_at"]): row for row in collect_sorted_rows(result_df)
    }
    assert matches and set(matches) <= set(routes)
    for key, cells in routes.items():
        candidates = {
            other_key: other_cells
            for other_key, other_cells in routes.items()
            if other_key[0] != key[0] and not cells.isdisjoint(other_cells)
        }
        scores = {
            other_key: len(cells & other_cells) / len(cells | other_cells)
            for other_key, other_cells in candidates.items()
        }
        best_score, row = max(scores.values(), default=0), matches.get(key)
        assert (
            row is None
            or 0.5
            <= row["similarity"]
            == scores[row["other_mmsi"], row["other_started_at"]]
        )
        yield best_score, best_score - row["similarity"] if row else math.inf


def assert_near_best(result_df, passage_rows, tolerance):
    assert all(
        gap <= tolerance + 1e-12
        for best_score, gap in compute_similarity_gaps(result_df, passage_rows)
        if best_score >= 0.5
    )


def test_zero_tolerance_finds_best_match(spark):
    rng, rows = random.Random(9), []
    for i in range(60):
        times = range(rng.randint(-3000, -200), rng.randint(200, 3000), 120)
        rows += make_straight_track(
            C + i, times, rng.choice([80, 260, 10]), through=(0.0, rng.gauss(0, 0.5))
        )
    for day, mmsi in enumerate([A] * 8 + [B]):
        rows += make_straight_track(
            mmsi,
            range(day * DAY, day * DAY + 2000, 120),
            90,
            passes_at=day * DAY,
            through=(0.0, 30.0),
        )
    passages_df = create_passages_df(spark, rows)
    assert_near_best(
        find_similar_passages(passages_df, tolerance=0.0),
        collect_sorted_rows(passages_df),
        0.0,
    )


def test_sample_matches_are_within_tolerance_of_best(spark, sample, monkeypatch):
    monkeypatch.setattr(similarity, "_SHARD_ROUTES", 3)
    matches_df = find_similar_passages(
        read_passage_rows(spark, sample.data_dir), tolerance=0.1
    )
    assert_near_best(matches_df, sample.table("passage_rows").to_pylist(), 0.1)


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_query_returns_near_best_match_for_every_matchable_passage(
    spark, request, tables
):
    tables = request.getfixturevalue(tables)
    assert_near_best(
        queries.similar_passages(spark, tables.data_dir),
        tables.table("passage_rows").to_pylist(),
        0.1,
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_similarity_search_has_high_recall_with_few_lsh_candidates(
    spark, request, tables
):
    tables = request.getfixturevalue(tables)
    matches_df = queries.similar_passages(spark, tables.data_dir)
    passage_rows = tables.table("passage_rows").to_pylist()
    within_tolerance = [
        gap <= 0.1
        for best_score, gap in compute_similarity_gaps(matches_df, passage_rows)
        if best_score >= 0.6
    ]
    routes_df = materialize(
        similarity.build_passage_routes(read_passage_rows(spark, tables.data_dir))
    )
    assert (
        np.mean(within_tolerance) >= 0.95
        and similarity.find_lsh_candidates(routes_df).count() <= 4 * routes_df.count()
    )
