"""Tests that evaluate models on holdout data and check for data leakage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crosswake.learning.collision_score import (
    predict_collision_probabilities,
    build_incident_features,
)
from crosswake.learning.position_forecast import forecast_positions
from crosswake.learning.ship_type import predict_types
from crosswake.learning.traffic_patterns import cluster_traffic_patterns
from crosswake.learning.unusual_movement import score_movement_anomalies
from crosswake.operators.cleaning import clean
from crosswake.operators.passages import summarise_passages, with_passage
from crosswake.plans.learned import queries
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import read_table
from tests.expected import to_pandas_utc, assert_same_rows
from tests.rows import (
    DAY,
    KM_PER_DEGREE,
    KM_PER_S_PER_KNOT,
    at,
    collision,
    report,
    collect_sorted_rows,
    table,
    make_straight_track,
)

HOLDOUT_MMSI = 300000000


def passage_rows(spark, rows):
    return with_passage(materialize(clean(table(spark, rows))))


def test_collision_score_meets_min_auc_on_holdout(spark, large_sample):
    scored = to_pandas_utc(
        queries.learned_collision_score(spark, large_sample.data_dir)
    )
    assert sorted(scored.incident_id) == sorted(
        large_sample.frame("incident_reports").incident_id
    )
    assert scored.p_collision.between(0, 1).all()
    by_class = scored[scored.held_out].groupby("is_collision").p_collision
    assert (
        np.greater.outer(
            by_class.get_group(True).to_numpy(), by_class.get_group(False).to_numpy()
        ).mean()
        >= 0.8
    )


def test_collision_features_ignore_reported_incident_location(spark, sample):
    incidents_df, reports_df = (
        read_table(spark, sample.data_dir, name)
        for name in ("incident_reports", "position_reports")
    )
    perturbed_df = incidents_df.withColumn(
        "latitude", F.when(F.col("incident_id") % 2 == 0, F.col("latitude") + 0.3)
    )
    assert_same_rows(
        build_incident_features(perturbed_df, reports_df),
        build_incident_features(incidents_df, reports_df),
    )


def test_collision_features_ignore_other_vessel_with_same_mmsi(spark):
    incident = {"incident_id": 1, "own_mmsi": 1, "other_mmsi": 2, "occurred_at": at(0)}
    incidents_df = table(spark, [incident], "incident_reports")
    unrelated_track = make_straight_track(
        2, range(-299, 0, 4), 200, through=(40.0, 0.0), knots=30
    )
    baseline_df, mixed_df = (
        build_incident_features(incidents_df, table(spark, collision(1, 2, 0) + rows))
        for rows in ([], unrelated_track)
    )
    assert_same_rows(mixed_df, baseline_df)


def test_collision_score_ignores_holdout_labels_and_handles_malformed_incidents(spark):
    reports, incidents = [], []
    for incident_id in range(12):
        offset_s = incident_id * DAY
        is_collision = incident_id % 2 == 0
        for row in collision(1, 2, offset_s):
            reports.append(
                {**row, "sog": 0.2}
                if is_collision and row["reported_at"] > at(offset_s)
                else row
            )
        occurred_at = at(offset_s + (3600 if incident_id == 10 else 60))
        outcome = "collision" if is_collision else "safe"
        incidents.append(
            {
                "own_mmsi": 2,
                "other_mmsi": 1,
                "occurred_at": occurred_at,
                "outcome": outcome,
            }
        )
    incidents += [
        {},
        {"own_mmsi": 1, "other_mmsi": 1, "occurred_at": at(0)},
        {"own_mmsi": 9, "occurred_at": at(0)},
    ]
    reports = table(
        spark, [*reports, report(1, 5, sog=math.nan), report(2, 5, cog=math.nan)]
    )

    def predict_probabilities(label_fn):
        rows = [
            {
                **row,
                "incident_id": incident_id,
                "outcome": label_fn(incident_id, row.get("outcome")),
            }
            for incident_id, row in enumerate(incidents)
        ]
        scored_df = predict_collision_probabilities(
            table(spark, rows, "incident_reports"), reports
        )
        return [
            row["p_collision"] for row in collect_sorted_rows(scored_df, "incident_id")
        ]

    baseline = predict_probabilities(lambda incident_id, outcome: outcome)
    assert (
        baseline[0] > 0.8
        and baseline[10] > 0.8
        and baseline[5] < 0.2
        and all(0 <= p <= 1 for p in baseline)
    )
    relabelled = predict_probabilities(
        lambda incident_id, outcome: outcome if incident_id % 5 else "near_miss"
    )
    assert relabelled == pytest.approx(baseline, abs=1e-12)
    assert len(set(predict_probabilities(lambda incident_id, outcome: "safe"))) == 1


def test_ship_type_beats_majority_class_baseline(spark, large_sample):
    predictions = to_pandas_utc(queries.learned_ship_type(spark, large_sample.data_dir))
    reports = large_sample.frame("position_reports").dropna(
        subset=["mmsi", "reported_at"]
    )
    assert sorted(predictions.mmsi) == sorted(
        set(reports[reports.sog.between(1, 40)].mmsi)
    )
    holdout = predictions[predictions.held_out].dropna(subset="declared_type")
    baseline_accuracy = holdout.declared_type.value_counts(normalize=True).max()
    assert (
        holdout.predicted_type == holdout.declared_type
    ).mean() >= baseline_accuracy + 0.25


def test_ship_type_ignores_holdout_notices(spark):
    reports = [
        row
        for mmsi in range(20)
        for row in make_straight_track(
            mmsi, range(0, 300, 60), 90, knots=25 if mmsi % 2 else 5
        )
    ]
    reports += [
        report(21, 0, cog=math.nan, latitude=None),
        report(22, 0, sog=0.0),
        report(1, 0, sog=math.inf),
    ]

    def predict(holdout_labels):
        labels = [
            (mmsi, "Pilot" if mmsi % 2 else "Fishing") for mmsi in range(20) if mmsi % 5
        ] + holdout_labels
        notices_df = table(
            spark,
            [{"mmsi": mmsi, "ship_type": ship_type} for mmsi, ship_type in labels],
            "vessel_notices",
        )
        return collect_sorted_rows(
            predict_types(table(spark, reports), notices_df), "mmsi"
        )

    baseline = predict([])
    with_holdout_labels = predict(
        [(0, "Tug"), (0, "Sailing"), (0, "SAR"), (0, "HSC"), (0, "HSC")]
    )
    assert (baseline[0]["declared_type"], with_holdout_labels[0]["declared_type"]) == (
        None,
        "SAR",
    )
    assert [row["predicted_type"] for row in baseline] == [
        row["predicted_type"] for row in with_holdout_labels
    ]
    assert [row["predicted_type"] for row in baseline[:20]] == [
        "Fishing",
        "Pilot",
    ] * 10 and len(baseline) == 21


def miss_km(examples, latitude, longitude):
    east_error = (longitude - examples.true_longitude) * np.cos(np.radians(latitude))
    return (
        np.hypot(latitude - examples.true_latitude, east_error) * KM_PER_DEGREE
    ).mean()


def test_forecast_uses_correct_targets_and_beats_dead_reckoning(spark, large_sample):
    tracks = large_sample.frame("clean_tracks").sort_values("reported_at")
    tracks["second"] = tracks.reported_at.dt.floor("s").astype("int64") // 10**6
    targets = tracks[["mmsi", "latitude"]].assign(second=tracks.second - 300)
    expected = pd.merge_asof(
        tracks,
        targets,
        "second",
        by="mmsi",
        direction="forward",
        tolerance=60,
        suffixes=("", "_due"),
    )

    forecasts = to_pandas_utc(
        queries.learned_position_forecast(spark, large_sample.data_dir)
    )
    examples = forecasts.merge(
        expected.dropna(subset="latitude_due"),
        "outer",
        ["mmsi", "reported_at"],
        validate="1:1",
    )
    assert examples.notna().all(axis=None) and examples.true_latitude.equals(
        examples.latitude_due
    )

    examples = examples[examples.held_out]
    distance_deg = examples.sog * KM_PER_S_PER_KNOT * examples.horizon_s / KM_PER_DEGREE
    course = np.radians(examples.cog)
    longitude = examples.longitude + distance_deg * np.sin(course) / np.cos(
        np.radians(examples.latitude)
    )
    baseline_error_km = miss_km(
        examples, examples.latitude + distance_deg * np.cos(course), longitude
    )
    assert (
        miss_km(examples, examples.forecast_latitude, examples.forecast_longitude)
        < 0.9 * baseline_error_km
    )


def test_forecast_learns_turn_from_other_vessels_without_future_leakage(spark):
    def make_turning_track(mmsi, course_after_turn):
        return make_straight_track(mmsi, range(-600, 0, 30), 90) + make_straight_track(
            mmsi, range(0, 600, 30), course_after_turn
        )

    def forecast_before_turn(course_after_turn):
        rows = [
            row
            for i in range(1, 15)
            if i % 5
            for row in make_turning_track(HOLDOUT_MMSI + i, 0)
        ]
        rows += [
            *make_turning_track(HOLDOUT_MMSI, course_after_turn),
            report(HOLDOUT_MMSI, -630, -3.24, cog=360.0),
        ]
        forecasts = to_pandas_utc(forecast_positions(clean(table(spark, rows))))
        return forecasts[
            forecasts.held_out & (forecasts.reported_at < at(0))
        ].sort_values("reported_at", ignore_index=True)

    same_turn = forecast_before_turn(0)
    opposite_turn = forecast_before_turn(180)
    with_known_course = same_turn[1:]
    assert (
        miss_km(
            with_known_course,
            with_known_course.forecast_latitude,
            with_known_course.forecast_longitude,
        )
        < 0.1
    )
    forecast_cols = ["forecast_latitude", "forecast_longitude"]
    np.testing.assert_allclose(
        same_turn[forecast_cols],
        opposite_turn[forecast_cols],
        rtol=0,
        atol=1e-12,
        equal_nan=False,
    )


def test_traffic_clusters_are_compact_and_converged(spark, large_sample):
    rows = large_sample.frame("passage_rows").sort_values("reported_at")
    rows = rows.assign(
        x=63.42 * (rows.longitude - 14.245), y=111.19 * (rows.latitude - 55.225)
    )
    passages = rows.groupby(["mmsi", "started_at"])
    endpoints = passages[["x", "y"]].agg(["first", "last"])[passages.size() >= 10]
    assignments = to_pandas_utc(
        queries.learned_traffic_patterns(spark, large_sample.data_dir)
    ).sort_values(["mmsi", "started_at"])

    centroids = endpoints.groupby(assignments.pattern_id.to_numpy()).mean()
    distances = np.linalg.norm(
        endpoints.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        assignments.centre_dist_km,
        distances[np.arange(len(endpoints)), assignments.pattern_id],
    )
    assert assignments.pattern_size.equals(
        assignments.groupby("pattern_id").mmsi.transform("size")
    )
    assert (distances.argmin(axis=1) == assignments.pattern_id).mean() >= 0.95
    assert (assignments.centre_dist_km**2).mean() <= endpoints.var(ddof=0).sum() / 5


def test_clustering_handles_fewer_routes_than_clusters(spark):
    rows = [
        row
        for mmsi in range(4)
        for row in make_straight_track(mmsi, range(0, 600, 30), 90 * (mmsi % 2))
    ] + [report(9, 0)]
    assignments = collect_sorted_rows(
        cluster_traffic_patterns(summarise_passages(passage_rows(spark, rows)))
    )
    assert [(row["pattern_size"], row["centre_dist_km"]) for row in assignments] == [
        (2, 0.0)
    ] * 4


def test_wrong_way_and_high_speed_passages_are_anomalous_even_if_repeated(spark):
    times = range(-900, 900, 60)
    rows = [
        row
        for mmsi in range(20)
        for row in make_straight_track(mmsi, times, 100, knots=8 + mmsi / 10)
    ]
    rows += make_straight_track(21, range(-240, 240, 60), 100, knots=30) + [
        report(22, 0, cog=360.0)
    ]
    for day in range(25):
        rows += make_straight_track(
            20,
            [seconds + day * DAY for seconds in times],
            280,
            passes_at=day * DAY,
            knots=8,
        )
    scores = to_pandas_utc(score_movement_anomalies(passage_rows(spark, rows)))
    assert len(scores) == 47
    assert scores[scores.mmsi.isin([20, 21])].unusual_score.min() > 7
    assert scores[~scores.mmsi.isin([20, 21])].unusual_score.max() < 1


def test_every_sample_passage_has_anomaly_score(spark, sample):
    scores = to_pandas_utc(queries.learned_unusual_movement(spark, sample.data_dir))
    passages = sample.frame("vessel_passages")
    assert (
        len(scores.merge(passages, on=["mmsi", "started_at"], validate="1:1"))
        == len(scores)
        == len(passages)
    )
    assert (
        np.isfinite(scores.unusual_score).all()
        and scores.unusual_score.nunique() > len(scores) / 2
    )
