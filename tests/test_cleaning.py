"""Test position jump removal and downsampling against hand-computed cases and a reference implementation."""

import math
import random
from itertools import groupby

import pytest

from crosswake import SearchConfig
from crosswake.operators.cleaning import clean, extract_position_fixes
from crosswake.operators.jump_filter import remove_jumps
from crosswake.plans.tracks.queries import jump_free_tracks
from tests.expected import assert_same_rows
from tests.rows import (
    DAY,
    A,
    B,
    haversine,
    place,
    report,
    collect_sorted_rows,
    to_offset_seconds,
    table,
)


def get_retained_seconds(spark, rows, **config_overrides):
    tracks_df = clean(table(spark, rows), SearchConfig(**config_overrides))
    return [
        to_offset_seconds(row["reported_at"])
        for row in collect_sorted_rows(tracks_df, "mmsi", "reported_at")
    ]


def test_isolated_jump_also_drops_next_report(spark):
    rows = [
        report(A, 0),
        report(A, 30, 20),
        report(A, 60),
        report(A, 90),
        report(B, 45, 20),
    ]
    assert get_retained_seconds(spark, rows) == [0, 90, 45]


def test_keeps_earliest_non_jump_report_per_bucket(spark):
    rows = [
        report(A, 0),
        report(A, 10),
        report(A, 30, 20),
        report(A, 35),
        report(A, 40),
        report(A, 45),
    ]
    assert get_retained_seconds(spark, rows) == [0, 40]


def test_jump_check_compares_against_last_report_within_a_second(spark):
    assert get_retained_seconds(
        spark, [report(A, 0.1), report(A, 0.9, 20), report(A, 30), report(A, 60)]
    ) == [0.1, 60]


def test_jump_check_spans_midnight_and_empty_days(spark):
    rows = [
        report(A, -5 * DAY, 50),
        report(A, -1),
        *(report(A, seconds, 20) for seconds in (1, 2, 3, 31)),
    ]
    assert get_retained_seconds(spark, rows) == [-5 * DAY, -1, 2, 31]


def test_jump_threshold_is_forty_knots(spark):
    rows = [
        report(A, 0),
        report(A, 100, 0, 2.0577),
        report(B, 0),
        report(B, 100, 0, 2.0579),
    ]
    assert get_retained_seconds(spark, rows) == [0, 100, 0]


def test_jump_removal_and_downsampling_can_run_independently(spark):
    rows = [report(A, 0), report(A, 10), report(A, 30, 20)]
    assert get_retained_seconds(spark, rows, bucket_s=1) == [0, 10]
    assert get_retained_seconds(spark, rows, max_km_per_s=math.inf) == [0, 30]


def test_preserves_extra_columns(spark):
    tracks_df = clean(
        table(spark, [report(A, 0, destination="X"), report(A, 5, destination="Y")]),
        extra=["destination"],
    )
    assert [row.destination for row in tracks_df.collect()] == ["X"]


def test_position_fix_is_min_position_per_second(spark):
    rows = [
        report(A, 0.2, 0, 1),
        report(A, 0.7, 5, 0),
        report(A, 0.1, latitude=-91.0),
        report(None, 0),
    ]
    assert [
        (to_offset_seconds(fix["reported_at"]), fix["longitude"])
        for fix in collect_sorted_rows(extract_position_fixes(table(spark, rows)))
    ] == [(0, place(5)["longitude"])]


def generate_reports_with_jumps(seed):
    rng = random.Random(seed)
    rows = [
        report(
            rng.choice([A, A, A, B]),
            rng.randint(-4000, 4000) + rng.choice([0, 0.5]),
            east_km=rng.choice([0, 0, 0.1, 9, 30]),
        )
        for _ in range(900)
    ]
    return rows + rows[:100] + rows[:1] * 300


def test_result_is_independent_of_row_order_duplicates_and_partitioning(spark):
    rows = generate_reports_with_jumps(3)
    assert_same_rows(
        clean(table(spark, rows[::-1] * 2).repartition(7)),
        clean(table(spark, rows).coalesce(1)),
    )


def remove_jumps_reference(rows):
    """Remove jumps sequentially, comparing each report with the vessel's last retained report."""
    columns = ("mmsi", "reported_at", "latitude", "longitude")
    retained_rows = []
    for _, track in groupby(
        sorted(tuple(row[column] for column in columns) for row in rows),
        key=lambda row: row[0],
    ):
        previous, n_skipped = None, 0
        for row in track:
            elapsed_s = (
                previous and row[1].timestamp() // 1 - previous[1].timestamp() // 1
            )
            if previous is None or (
                elapsed_s > 0
                and haversine(*previous[2:], *row[2:]) / elapsed_s <= 0.020578
            ):
                retained_rows.append(
                    {**dict(zip(columns, row, strict=True)), "n_skipped": n_skipped}
                )
                previous, n_skipped = row, 0
            else:
                n_skipped += 1
    return retained_rows


@pytest.mark.parametrize("chunk_rows", [10_000, 200])
def test_chunked_jump_removal_matches_sequential_reference(spark, chunk_rows):
    rows = generate_reports_with_jumps(4)
    assert collect_sorted_rows(
        remove_jumps(table(spark, rows), chunk_rows=chunk_rows), "mmsi", "reported_at"
    ) == remove_jumps_reference(rows)


def test_chunked_jump_removal_is_exact_when_scans_never_converge(spark):
    near_rows = [
        report(A, seconds + 30)
        for seconds in range(-600, 4200, 100)
        if not 1200 <= seconds < 1800
    ]
    far_rows = [report(A, seconds, 170) for seconds in range(0, 4200, 100)]
    actual = collect_sorted_rows(
        remove_jumps(table(spark, near_rows + far_rows), chunk_rows=5), "reported_at"
    )
    assert actual == remove_jumps_reference(near_rows + far_rows)
    assert len(actual) == len(near_rows)


def test_jump_free_tracks_match_reference_on_sample(spark, sample):
    expected = remove_jumps_reference(
        sample.table("moving_vessels_in_area").to_pylist()
    )
    assert (
        collect_sorted_rows(
            jump_free_tracks(spark, sample.data_dir), "mmsi", "reported_at"
        )
        == expected
    )
