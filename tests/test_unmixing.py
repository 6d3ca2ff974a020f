"""Tests for splitting reports that share one MMSI back into per-vessel tracks."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from crosswake import CollisionSearch
from crosswake.operators.filters import filter_moving_in_area
from crosswake.operators.unmixing import (
    find_shared_identifier_episodes,
    split_identifiers,
)
from crosswake.plans.tracks.queries import split_shared_identifiers
from crosswake.sources.tables import read_table
from tests.rows import (
    DAY,
    A,
    B,
    C,
    D,
    collision,
    report,
    collect_sorted_rows,
    table,
    make_straight_track,
)

SHARED_MMSI = 888888888


def merge_under_shared_mmsi(spark, rows):
    """Assign the shared MMSI to every report, keeping the original MMSI in ``destination``."""
    return table(
        spark,
        [{**row, "mmsi": SHARED_MMSI, "destination": str(row["mmsi"])} for row in rows],
    )


def group_vessels_by(rows, column):
    groups = defaultdict(Counter)
    for row in rows:
        groups[row[column]][int(row["destination"])] += 1
    groups.pop(None, None)
    return sorted(groups.values(), key=sorted)


def test_motion_alone_separates_vessels_that_cross_or_have_reporting_gaps(spark):
    crossing_rows = make_straight_track(
        A, range(-300, 300, 10), 90
    ) + make_straight_track(B, range(-300, 300, 10), 20, through=(0.01, 0.0))
    track_with_gap = make_straight_track(
        C, [*range(-295, 0, 30), *range(900, 1200, 30)], 200, through=(5.0, 0.0)
    )
    dirty_rows = [
        *crossing_rows[:5],
        report(A, 1, latitude=math.nan),
        report(A, 2, reported_at=None),
    ]
    rows = [
        {**row, "vessel_name": "UNKNOWN"}
        for row in crossing_rows + track_with_gap + dirty_rows
    ]
    assert group_vessels_by(
        collect_sorted_rows(split_identifiers(merge_under_shared_mmsi(spark, rows))),
        "track_id",
    ) == [{A: 60}, {B: 60}, {C: 20}]


def test_vessel_name_links_segments_into_one_track(spark):
    rows = make_straight_track(A, range(0, 600, 20), 90) + make_straight_track(
        A, range(DAY, DAY + 600, 20), 0, passes_at=DAY
    )
    rows[0]["vessel_name"], rows[1]["vessel_name"], rows[2]["cog"] = (
        None,
        f"vessel {A}@@",
        None,
    )
    rows += make_straight_track(
        B, range(5, 600, 20), 90, through=(0.0, 9.0), vessel_name=""
    )
    split_rows = collect_sorted_rows(
        split_identifiers(merge_under_shared_mmsi(spark, rows))
    )
    assert group_vessels_by(split_rows, "segment_id") == [{A: 30}, {A: 30}, {B: 30}]
    assert group_vessels_by(split_rows, "track_id") == [{A: 60}, {B: 30}]


def test_recovers_tracks_of_unnamed_fleet(spark, data_root):
    reports = read_table(spark, str(data_root / "sf0.01"), "position_reports").filter(
        F.col("mmsi") != SHARED_MMSI
    )
    masked_columns = {
        "destination": F.col("mmsi").cast("string"),
        "mmsi": F.lit(SHARED_MMSI),
        "vessel_name": F.lit(""),
    }
    rows = collect_sorted_rows(
        split_identifiers(reports.withColumns(masked_columns)),
        "destination",
        "reported_at",
    )
    tracks = group_vessels_by(rows, "track_id")
    assert (
        sum(max(segment.values()) for segment in group_vessels_by(rows, "segment_id"))
        / len(rows)
        > 0.97
    )
    assert (
        sum(track.total() for track in tracks if track.total() >= 20) / len(rows) > 0.9
    )

    n_passages = 1 + sum(
        previous_row["destination"] != row["destination"]
        or row["reported_at"] - previous_row["reported_at"] > timedelta(0, 600)
        for previous_row, row in pairwise(rows)
    )
    assert len(tracks) <= 1.1 * n_passages and sum(
        row["track_id"] is None for row in rows
    ) < 0.03 * len(rows)


def test_splits_exactly_the_shared_identifiers_in_sample(spark, sample):
    shared_mmsis = set(sample.table("shared_identifier_days")["mmsi"].to_pylist())
    assert {
        row.mmsi
        for row in split_shared_identifiers(spark, sample.data_dir)
        .select("mmsi")
        .collect()
    } == shared_mmsis


def test_recovers_encounter_dropped_by_cleaning(spark):
    collision_rows = collision(A, B, 0) + collision(B, D, 7200)
    distant_track = make_straight_track(C, range(-315, 316, 30), 0, through=(20.0, 0.0))
    mixed_df = table(
        spark,
        [
            {**row, "mmsi": SHARED_MMSI} if row["mmsi"] in (A, C) else row
            for row in collision_rows + distant_track
        ],
    )
    assert CollisionSearch.of(mixed_df).episodes.select("mmsi1", "mmsi2").collect() == [
        (B, D)
    ]
    [episode] = collect_sorted_rows(find_shared_identifier_episodes(mixed_df))
    assert (episode["mmsi1"], episode["track_id1"], episode["mmsi2"]) == (
        B,
        None,
        SHARED_MMSI,
    ) and episode["track_id2"] is not None
    assert episode["min_dist_km"] < 0.05


def test_near_duplicate_reports_do_not_create_self_encounters(spark):
    times = range(-600, 600, 20)
    rows = make_straight_track(A, times, 90) + make_straight_track(
        B, [seconds + 7 for seconds in times], 90, through=(0.0, 20.0)
    )
    rows += make_straight_track(
        A, [-400, *range(0, 400, 20)], 90, through=(0.0, 0.011)
    ) + [report(A, 510, 0.0, 5.0)]
    unnamed_df = merge_under_shared_mmsi(
        spark, [{**row, "vessel_name": "UNKNOWN"} for row in rows]
    )
    assert group_vessels_by(
        collect_sorted_rows(split_identifiers(unnamed_df)), "track_id"
    ) == [{A: 81}, {B: 60}]
    assert find_shared_identifier_episodes(unnamed_df).isEmpty()


def test_unnamed_fleet_episodes_match_ground_truth(spark, data_root):
    reports = filter_moving_in_area(
        read_table(spark, str(data_root / "sf0.01"), "position_reports")
    )
    unnamed_df = reports.filter(F.col("mmsi") != SHARED_MMSI).withColumn(
        "vessel_name", F.lit("UNKNOWN")
    )
    mixed_df = unnamed_df.withColumns(
        {"destination": F.col("mmsi").cast("string"), "mmsi": F.lit(SHARED_MMSI)}
    )
    mmsi_by_track_id = dict(
        split_identifiers(mixed_df)
        .groupBy("track_id")
        .agg(F.mode("destination").cast("bigint"))
        .collect()
    )
    detected = [
        ({mmsi_by_track_id[row.track_id1], mmsi_by_track_id[row.track_id2]}, row)
        for row in find_shared_identifier_episodes(mixed_df).collect()
    ]
    expected = CollisionSearch.of(unnamed_df).episodes.collect()
    # Episode times come from the first vessel in the pair. The order may now be swapped, shifting them by up to a minute.
    periods = [
        (pair, row.started_at - timedelta(0, 60), row.ended_at + timedelta(0, 60))
        for pair, row in detected
    ]
    recovered = [
        any(
            pair == {episode.mmsi1, episode.mmsi2}
            and start <= episode.closest_at <= end
            for pair, start, end in periods
        )
        for episode in expected
    ]
    assert all(row.track_id1 < row.track_id2 for _, row in detected)
    assert sum(len(pair) == 1 for pair, _ in detected) <= 0.02 * len(expected) and sum(
        recovered
    ) >= 0.9 * len(expected)
