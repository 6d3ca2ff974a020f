"""Tests for pairing, closest point of approach (CPA), V-shape signals, scoring and gates on hand-computed cases."""

import math

import pytest

from crosswake import CollisionSearch, SearchConfig
from crosswake.jobs.event_updates import PING_PAIR_SCHEMA
from crosswake.operators import approach, events, pairing, scoring
from crosswake.operators.cleaning import clean
from tests.rows import (
    HOME,
    KM_PER_S_PER_KNOT,
    A,
    B,
    C,
    D,
    at,
    collision,
    place,
    report,
    collect_sorted_rows,
    to_offset_seconds,
    table,
)


def make_pair_row(seconds, dist_km, mmsi2=B, cog1=90.0, cog2=270.0):
    """Build a ping pair with vessel 2 ``dist_km`` due east of vessel 1, both moving at ten knots."""
    position2 = place(dist_km).values()
    return (
        A,
        mmsi2,
        at(seconds),
        at(seconds),
        *HOME,
        *position2,
        10.0,
        10.0,
        cog1,
        cog2,
        f"at {seconds}",
        "OTHER",
        dist_km,
    )


def create_pairs_df(spark, rows):
    return spark.createDataFrame(rows, PING_PAIR_SCHEMA)


def test_pairing_selects_nearest_report_within_one_bucket_and_earliest_on_ties(spark):
    rows = [
        report(A, 60),
        report(B, 0),
        report(B, 30, 0.1),
        report(B, 60, 0.15),
        report(B, 119, 0.1),
        report(B, 150),
    ]
    pairs = collect_sorted_rows(pairing.ping_pairs(clean(table(spark, rows))))
    assert [(to_offset_seconds(row["time2"]), row["dist_km"]) for row in pairs] == [
        (30, pytest.approx(0.1))
    ]


def test_pairing_crosses_grid_cell_boundary_only_when_enabled(spark):
    tracks_df = clean(
        table(spark, [report(A, 0, latitude=55.2001), report(B, 0, latitude=55.1999)])
    )
    assert pairing.ping_pairs(tracks_df).count() == 0
    assert pairing.ping_pairs(tracks_df, across_cells=True).count() == 1


def test_predicted_approach(spark):
    closing_speed = 20 * KM_PER_S_PER_KNOT
    rows = [
        make_pair_row(0, 0.2),
        make_pair_row(1, 0.1, cog2=90.0),
        make_pair_row(2, 0.1, cog1=270.0, cog2=90.0),
        make_pair_row(3, 600.1 * closing_speed),
        make_pair_row(4, 0.2, cog2=360.0),
    ]
    predicted = collect_sorted_rows(
        approach.with_predicted_approach(create_pairs_df(spark, rows)), "time1"
    )
    times, distances = (
        [row[name] for row in predicted] for name in ("t_cpa_s", "cpa_dist_km")
    )
    assert times == pytest.approx(
        [0.2 / closing_speed, None, -0.1 / closing_speed, 600.1, 0.2 / closing_speed]
    )
    assert distances == pytest.approx(
        [0, 0.1, 0.1, 600.1 * closing_speed, 0.2 / math.sqrt(2)]
    )
    assert [row["cpa_valid"] for row in predicted] == [True, False, False, False, True]
    assert [row["cog_differs"] for row in predicted] == [True, False, True, True, False]


def test_cpa_prediction_can_require_known_courses(spark):
    pairs_df = create_pairs_df(spark, [make_pair_row(0, 0.2, cog2=360.0)])
    row = approach.with_predicted_approach(
        pairs_df, SearchConfig(cpa_needs_courses=True)
    ).first()
    assert (row.t_cpa_s, row.cpa_dist_km, row.cpa_valid) == (None, 0.2, False)


def test_plateau_is_not_local_minimum_and_event_uses_its_earliest_row(spark):
    pairs_df = create_pairs_df(
        spark,
        [
            make_pair_row(30 * step, dist_km)
            for step, dist_km in enumerate([0.18, 0.06, 0.06, 0.15, 0.09, 0.12])
        ],
    )
    signals = collect_sorted_rows(approach.with_approach_signals(pairs_df), "time1")
    assert [row["is_local_min"] for row in signals] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert [row["closing_speed"] for row in signals] == pytest.approx(
        [0, 0.004, 0, -0.003, 0.002, -0.001]
    )
    event = events.build_events(scoring.score(pairs_df)).first()
    assert (
        event.name1,
        event.confidence_hits,
        event.num_minima,
        event.time_span_s,
    ) == ("at 30", 6, 1, 150)


def test_single_very_close_ping_pair_has_null_score(spark):
    scored = collect_sorted_rows(
        scoring.score(
            create_pairs_df(
                spark, [make_pair_row(0, 0.04), make_pair_row(0, 0.05, mmsi2=C)]
            )
        ),
        "mmsi2",
    )
    assert [row["collision_score"] is None for row in scored] == [True, False]


# An encounter that passes every gate and gets no score bonus or penalty.
BASELINE_FEATURES = {
    **{
        "n_points": 2,
        "has_approach": 1,
        "has_departure": 0,
        "num_minima": 0,
        "time_span_s": 600,
    },
    **{
        "min_dist": 0.15,
        "best_cpa_km": 0.1,
        "v_depth_km": 0.001,
        "dist_stddev": 0.001,
        "max_closing_spd": 0.0,
    },
    **{
        "cpa_valid_frac": 0.1,
        "cog_diff_frac": 0.2,
        "burst_compactness": 0.05,
        "collision_spike": 3.0,
    },
}
SHARP_APPROACH_FEATURES = {"min_dist": 0.03, "v_depth_km": 0.051, "cpa_valid_frac": 0.8}
SUDDEN_ENCOUNTER_FEATURES = {
    "time_span_s": 120,
    "cog_diff_frac": 0.8,
    "cpa_valid_frac": 0.8,
}


def test_score_thresholds_and_adjustment_order(spark):
    # Each case: (feature overrides, adjustment before multiplying, multiplier, adjustment after multiplying).
    cases = [
        ({}, 0, 1, 0),
        ({"time_span_s": 601}, -20, 1, 0),
        ({"min_dist": 0.03, "best_cpa_km": 0.02}, 20, 1, 0),
        ({"min_dist": 0.03, "best_cpa_km": None}, 0, 1, 0),
        (SHARP_APPROACH_FEATURES, 0, 2, 0),
        *(
            ({**SHARP_APPROACH_FEATURES, name: threshold}, 0, 1, 0)
            for name, threshold in zip(
                SHARP_APPROACH_FEATURES, (0.05, 0.05, 0.5), strict=True
            )
        ),
        (SUDDEN_ENCOUNTER_FEATURES, 0, 1, 30),
        *(
            ({**SUDDEN_ENCOUNTER_FEATURES, name: failing_value}, 0, 1, 0)
            for name, failing_value in zip(
                SUDDEN_ENCOUNTER_FEATURES, (121, 0.79, 0.79), strict=True
            )
        ),
        (
            {
                **SHARP_APPROACH_FEATURES,
                **SUDDEN_ENCOUNTER_FEATURES,
                "best_cpa_km": 0.0,
            },
            20,
            2,
            30,
        ),
    ]
    rows = [{**BASELINE_FEATURES, **overrides} for overrides, *_ in cases]
    expected = []
    for row, (_, pre_adjustment, multiplier, post_adjustment) in zip(
        rows, cases, strict=True
    ):
        shape_score = (
            10 * row["cpa_valid_frac"] ** 3
            + 2 * row["v_depth_km"]
            + 1.5 * row["cog_diff_frac"]
        )
        base_score = (
            5 / (row["min_dist"] + 1e-6)
            + shape_score
            + 100 * math.log(1.05)
            + 10 * math.log(4)
        )
        expected.append((base_score + pre_adjustment) * multiplier + post_adjustment)
    scores = spark.createDataFrame(rows).select(scoring.collision_score()).collect()
    assert [score for (score,) in scores] == pytest.approx(expected)


def test_each_gate_passes_at_threshold_and_fails_beyond_it(spark):
    failing_overrides = {
        "shape": {"has_approach": 0},
        "points": {"n_points": 1},
        "span": {"time_span_s": 1801},
        "distance": {"min_dist": 0.1501},
        "depth": {"v_depth_km": 0.0009},
        "closing": {"max_closing_spd": -1e-9},
        "course": {"cog_diff_frac": 0.19},
        "spread": {"dist_stddev": None},
        "cpa": {"cpa_valid_frac": 0.09},
    }
    features_df = spark.createDataFrame(
        [
            {**BASELINE_FEATURES, "time_span_s": 1800, **overrides}
            for overrides in failing_overrides.values()
        ]
    )
    gate_results = collect_sorted_rows(
        features_df.select(
            *(condition.alias(gate) for gate, condition in scoring.gates().items())
        )
    )
    assert [
        [gate for gate, passed in row.items() if not passed] for row in gate_results
    ] == [[gate] for gate in failing_overrides]


def test_repeat_encounter_excludes_pair_but_keeps_episodes_and_ties_use_lowest_mmsi(
    spark,
):
    rows = (
        collision(A, B, 0)
        + collision(A, B, 7200)
        + collision(C, D, 14400)
        + collision(B, D, 21600)
    )
    search = CollisionSearch.of(table(spark, rows))
    assert sorted(search.events.select("mmsi1", "mmsi2").collect()) == [(B, D), (C, D)]
    assert search.best_event.select("mmsi1", "mmsi2").collect() == [(B, D)]
    assert search.episode_events.count() == 4
