"""Boundary tests with hand-computed results on both sides of each threshold."""

import pytest
from pytest import approx

from crosswake.jobs.event_updates import EVENT_SCHEMA
from crosswake.operators import (
    domains,
    episodes,
    evidence,
    exposure,
    identities,
    incidents,
    neighbours,
    risk,
    unseen,
    visits,
)
from crosswake.operators.cleaning import clean
from crosswake.search import CollisionSearch
from crosswake.sources.scratch import materialize
from tests.rows import (
    DAY,
    HOME,
    KM_PER_S_PER_KNOT,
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


def collect_sorted_tuples(df, *sort_columns):
    return [tuple(row.values()) for row in collect_sorted_rows(df, *sort_columns)]


def create_tracks_df(spark, rows):
    return materialize(clean(table(spark, rows)))


def create_events_df(spark, *events):
    rows = [
        {"mmsi1": mmsi1, "mmsi2": mmsi2, "collision_time": at(seconds)}
        for mmsi1, mmsi2, seconds in events
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_port_call_requires_ten_minutes_and_ends_on_long_gap_or_nearer_port(spark):
    ports = [
        {"port_id": port_id, **place(port_id - 1.0), "radius_km": 1.0}
        for port_id in (1, 2)
    ]
    stopped = [
        (A, 0, 0.1),
        (A, 1800, 0.4),
        (A, 3601, 0.1),
        (A, 4200, 0.1),
        (B, 0, 0.4),
        (B, 60, 0.6),
        (B, 660.9, 1.9),
    ]
    rows = [report(*args, sog=0.9) for args in stopped] + [
        report(A, 4300, sog=1.0),
        report(B, 700, 2.1, sog=0.0),
    ]
    calls_df = visits.detect_port_calls(
        table(spark, rows * 2), table(spark, ports, "ports")
    )
    assert collect_sorted_tuples(calls_df, "mmsi") == [
        (A, at(0), at(1800), 1, 2),
        (B, at(60), at(660), 2, 2),
    ]


def test_area_visit_ends_on_long_gap_or_single_fix_outside_area(spark):
    areas_df = table(
        spark, [(1, "Inner", *HOME, 5.0), (2, "Outer", *HOME, 9.0)], "search_areas"
    )
    rows = [
        report(A, -900, 0, 4.99),
        report(A, 900),
        report(A, 910, 0, 5.01),
        report(A, 920),
        report(A, 2721),
    ]
    assert collect_sorted_tuples(
        visits.area_visits(table(spark, rows), areas_df), "area_id", "entered_at"
    ) == [
        (1, A, at(-900), at(900), 2),
        (1, A, at(920), at(920), 1),
        (1, A, at(2721), at(2721), 1),
        (2, A, at(-900), at(920), 4),
        (2, A, at(2721), at(2721), 1),
    ]


def test_trip_lasts_at_most_one_day_and_counts_only_encounters_under_way(spark):
    calls = [(A, -900, 0, 1), (A, DAY, DAY + 600, 2), (A, 2 * DAY + 601, 3 * DAY, 1)]
    calls += [(B, -900, 0, 1), (B, 1001, 2000, 2), (B, 5000, 6000, 2)]
    calls_df = spark.createDataFrame(
        [
            (mmsi, at(arrival_s), at(departure_s), port_id)
            for mmsi, arrival_s, departure_s, port_id in calls
        ],
        "mmsi bigint, arrived_at timestamp, departed_at timestamp, port_id bigint",
    )
    encounters = [(A, B, at(0)), (A, B, at(1)), (A, B, at(1001)), (C, D, at(5))]
    encounters = spark.createDataFrame(
        encounters, "mmsi1 bigint, mmsi2 bigint, closest_at timestamp"
    )
    assert collect_sorted_tuples(
        risk.compute_route_encounter_rates(visits.build_trips(calls_df), encounters)
    ) == [(1, 2, 2, 2, (DAY + 1001) / 2, 3)]


def test_parallel_run_requires_five_buckets_at_most_four_apart(spark):
    courses = {
        0: 5.0,
        1: 5.0,
        2: 5.1,
        5: 345.0,
        9: 0.0,
        13: 0.0,
        18: 0.0,
        19: 0.0,
        20: 0.0,
        21: 0.0,
        22: 360.0,
    }
    rows = [report(A, 30 * bucket, cog=355.0, sog=4.0) for bucket in courses]
    rows += [
        report(B, 30 * bucket, 0, 0.199, cog=course, vessel_name="TUG")
        for bucket, course in courses.items()
    ]
    first_bucket = int(at(0).timestamp()) // 30
    assert collect_sorted_tuples(
        episodes.find_parallel_runs(create_tracks_df(spark, rows))
    ) == [(A, B, first_bucket, first_bucket + 13, 5, approx(0.199), 7.0)]


def test_manoeuvres_cover_ten_minutes_before_and_after_and_ignore_turns_while_stopped(
    spark,
):
    motions = [
        (-600.5, 30, 0),
        (-600, 12, 350),
        (0, 8, 20),
        (0, 9, 99),
        (5, 0.5, 200),
        (9, 41, 90),
        (600, 1.5, 60),
    ]
    rows = [
        report(A, seconds, sog=float(knots), cog=float(course))
        for seconds, knots, course in motions
    ]
    result_df = evidence.summarise_manoeuvres(
        create_events_df(spark, (A, B, 0)), table(spark, [*rows, report(B, -5)])
    )
    assert [row[3:] for row in collect_sorted_tuples(result_df, "mmsi")] == [
        (A, 10.0, 1.0, 0.5, 40.0),
        (B, 10.0, None, None, None),
    ]


def test_witness_is_within_one_mile_and_ten_minutes_using_min_position_per_second(
    spark,
):
    incident_df = table(
        spark,
        [{"incident_id": 1, "own_mmsi": A, "occurred_at": at(0), **place()}],
        "incident_reports",
    )
    rows = [
        report(A, 0),
        report(B, -600, 0, 1.85),
        report(B, 600.9, 0, 1.85),
        report(B, 601),
        report(B, 0, 0, 1.853),
    ]
    rows += [
        report(C, 0),
        report(C, 0.5, 0, -60),
        report(D, 0, 0, 0.5),
        report(D, 0.5, 0, 60),
    ]
    assert collect_sorted_tuples(
        incidents.find_witnesses(incident_df, table(spark, rows)), "mmsi"
    ) == [
        (1, B, 2, approx(1.85), at(-600)),
        (1, D, 1, approx(0.5), at(0)),
    ]


def test_incident_matches_nearest_event_for_vessel_pair_within_ten_minutes(spark):
    rows = [
        (1, B, A, at(600)),
        (2, A, B, at(-600.001)),
        (3, A, None, at(0)),
        (4, C, D, at(601)),
    ]
    rows = [
        dict(
            zip(
                ("incident_id", "own_mmsi", "other_mmsi", "occurred_at"),
                row,
                strict=True,
            )
        )
        for row in rows
    ]
    events_df = create_events_df(spark, (A, B, 0), (A, B, 1200), (C, D, 0))
    result_df = incidents.reconcile_incidents(
        table(spark, rows, "incident_reports"), events_df
    ).fillna(9, "incident_id")
    assert collect_sorted_tuples(
        result_df.select("incident_id", "verdict", "mmsi1", "collision_time"),
        "incident_id",
    ) == [
        (1, "found", A, at(0)),
        *((incident_id, "missed", None, None) for incident_id in (2, 3, 4)),
        (9, "unfiled", C, at(0)),
    ]


def test_situation_is_classified_from_first_pair_with_both_courses_known(spark):
    courses = [
        (1, 0, 360.0),
        (1, 30, 180.0),
        (1, 60, 10.0),
        (2, 0, 179.5),
        (3, 0, 302.5),
        (4, 0, 77.0),
    ]
    courses += [(5, 0, 359.95), (6, 0, 100.0)]
    pairs_df = spark.createDataFrame(
        [
            (0, mmsi2, at(0), at(seconds), 3.0, 10.0, 4.0, course)
            for mmsi2, seconds, course in courses
        ],
        "mmsi1 int, mmsi2 int, started_at timestamp, time1 timestamp, "
        "sog1 double, cog1 double, sog2 double, cog2 double",
    )
    actual = collect_sorted_rows(episodes.classify_situations(pairs_df), "mmsi2")
    assert [(row["situation"], row["cog_diff"]) for row in actual] == [
        ("head_on", 170),
        ("crossing", 169.5),
        ("crossing", 67.5),
        ("overtaking", 67),
        ("unknown", None),
        ("crossing", 90),
    ]
    assert (actual[0]["judged_at"], actual[-1]["relative_knots"]) == (at(30), approx(5))


def test_collision_course_requires_vessel_in_range_and_close_cpa_in_next_ten_minutes(
    spark,
):
    # Vessel A heads north; each case gives B's position and course, and the speed of both vessels.
    cases = [
        (0.149, 3.0, 180, 10),
        (0.151, 3.0, 180, 10),
        (0, 3.71, 180, 10),
        (0, 3.0, 180, 4.8),
        (0, -0.1, 180, 10),
    ]
    rows = []
    for day, (east, north, course, knots) in enumerate([*cases, (0.05, 0, 0, 10)]):
        rows += [report(A, day * DAY, cog=0.0, sog=float(knots))]
        rows += [report(B, day * DAY, east, north, cog=float(course), sog=float(knots))]
    [actual] = collect_sorted_rows(
        neighbours.find_collision_courses(create_tracks_df(spark, rows))
    )
    assert (actual["t_cpa_s"], actual["cpa_dist_km"]) == approx(
        (3.0 / (20 * KM_PER_S_PER_KNOT), 0.149), rel=1e-3
    )


def test_reverting_to_previous_name_starts_new_validity_period(spark):
    names = [
        (0, "anna@@"),
        (10, " ANNA"),
        (20, "@"),
        (3600, "BERTA"),
        (3600, "CORA"),
        (DAY, None),
        (2 * DAY, "Anna"),
    ]
    notices = [
        {"mmsi": A, "sent_at": at(seconds), "vessel_name": name}
        for seconds, name in names * 2
    ]
    assert collect_sorted_tuples(
        identities.build_name_history(table(spark, notices, "vessel_notices")),
        "valid_from",
    ) == [
        (A, at(0), at(3600), "ANNA", 2),
        (A, at(3600), at(2 * DAY), "BERTA", 1),
        (A, at(2 * DAY), None, "ANNA", 1),
    ]


def test_stop_uses_lower_median_position_and_counts_only_concurrent_traffic(spark):
    stopped = [
        (A, -300, 0, 0.3),
        (A, 300, 0, -0.1),
        (A, 900),
        (A, 1500, 0, 0.2),
        (A, 2101),
        (A, 2700),
    ]
    stopped += [(D, 9000), (D, 9600), (D, 9700), (D, 10299)]
    rows = [report(*args, sog=0.9) for args in stopped] + [report(D, 9650, sog=1.0)]
    rows += [
        report(B, -301),
        report(B, 0, 0, 0.199),
        report(B, 600, 0, 0.199),
        report(C, 1500.5, 0, 1.85),
    ]
    rows += [report(D, 0, 0, 1.853), report(D, 600, vessel_name="PILOT 1")]
    reports_df = table(spark, rows)
    assert collect_sorted_tuples(
        exposure.with_passing_traffic(
            exposure.detect_stops(reports_df), CollisionSearch.of(reports_df).tracks
        ),
        "mmsi",
    ) == [
        (A, at(-300), at(1500), *HOME, 2, 1, B, at(0), 10.0, approx(0.199)),
        (D, at(9000), at(9600), *HOME, 0, 0, None, None, None, None),
    ]


def test_ship_domains_rank_closest_approach_per_vessel_by_sector_and_length(spark):
    rows = make_straight_track(A, [0, 30], 90) + [
        report(B, 0, 1.0, 0.01),
        report(C, 0, 0.01, 1.86),
        report(D, 0),
    ]
    rows += [report(D + i, 0, -0.00001, -0.05 * i) for i in range(1, 22)]
    notices = [
        {"mmsi": A, "sent_at": at(i), "length_m": length_m}
        for i, length_m in enumerate([40, 149, None])
    ]
    result_df = domains.compute_ship_domains(
        create_tracks_df(spark, rows), table(spark, notices, "vessel_notices")
    )
    assert collect_sorted_tuples(result_df, "sector") == [
        (100, 3, 21, 1, approx(0.1), approx(0.55)),
        (100, 11, 1, 1, approx(1, rel=1e-3), approx(1, rel=1e-3)),
    ]


@pytest.mark.parametrize(
    ("silence_s", "heard_at", "n_found"), [(1800, [], 1), (1801, [], 0), (1800, [0], 0)]
)
def test_finds_encounter_in_reporting_gap_unless_gap_too_long_or_already_detected(
    spark, silence_s, heard_at, n_found
):
    times = [-900, *heard_at, silence_s - 900]
    search = CollisionSearch.of(
        table(
            spark,
            make_straight_track(A, times, 0)
            + make_straight_track(B, times, 180, through=(0.12, 0.0)),
        )
    )
    # The vessels are within 200 m while at most 160 m apart along track: +/-15.6 s at a closing speed of 20 knots.
    expected = (
        A,
        B,
        at(-15),
        at(15),
        approx(0.12),
        at(0),
        approx(HOME[0]),
        approx(HOME[1]),
    )
    assert (
        collect_sorted_tuples(
            unseen.find_undetected_encounters(search.tracks, search.episodes)
        )
        == [expected] * n_found
    )
