"""Train a collision classifier on the outcomes of reported incidents."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import Vector, distance_from_km
from crosswake.functions.motion import is_course_known
from crosswake.functions.times import HOUR_S, epoch_s
from crosswake.learning.holdout import is_held_out
from crosswake.operators.cleaning import extract_position_fixes
from crosswake.operators.interpolation import interpolate_pair_positions
from crosswake.operators.joins import prefilter_by_anchors, join_reports_in_window
from crosswake.operators.pairing import explode_pair_vessels
from crosswake.sources.scratch import materialize

# Half-widths of the search window around the reported time and the observation window around the closest approach.
_SEARCH_WINDOW_S = 240
_OBSERVATION_WINDOW_S = 360

# A reported time may be off by an hour. Approaches found at a shifted time incur this distance penalty.
_CLOCK_OFFSETS_S = [0, -HOUR_S, HOUR_S]
_CLOCK_ERROR_KM = 1.0

# Smoothing offset and upper cap for the log-distance feature.
_NEAR_KM, _FAR_KM = 0.01, 1.0

# Feature names and the defaults used to impute missing values.
FEATURES = {
    "log_gap": math.log(0.1),
    "seen_together": 0.0,
    "most_slowed": 0.0,
    "least_slowed": 0.0,
    "most_turned": 0.0,
    "fell_silent": 0.0,
}


def _remove_position_outliers(tracks: DataFrame, config: SearchConfig) -> DataFrame:
    """Remove large position jumps and reports from other vessels sharing an MMSI, using only the track data.

    A valid track stays within reachable distance of its median position. The median of the vessel that best fits this
    is the reference point for filtering both tracks. Each time window has at most one fix per vessel and second.
    """
    max_distance_km = (_SEARCH_WINDOW_S + _OBSERVATION_WINDOW_S) * config.max_km_per_s
    incident_window = Window.partitionBy("incident_id", "moment")
    track_window = Window.partitionBy("incident_id", "moment", "mmsi")
    median_position = F.struct(
        *(
            F.percentile_approx(axis, 0.5).over(track_window).alias(axis)
            for axis in ("latitude", "longitude")
        )
    )
    return (
        tracks.withColumn("middle", median_position)
        .withColumn(
            "support",
            F.sum(
                F.when(distance_from_km("middle") <= max_distance_km, 1).otherwise(-3)
            ).over(track_window),
        )
        .withColumn(
            "scene",
            F.max(F.struct("support", "middle")).over(incident_window)["middle"],
        )
        .filter(distance_from_km("scene") <= max_distance_km)
        .select(*tracks.columns)
    )


def _closest_approaches(candidate_times: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the best ``moment`` and the closest approach's time and distance per incident with overlapping tracks."""
    moment_s = epoch_s("moment")
    search_windows = candidate_times.withColumns(
        {"from_s": moment_s - _SEARCH_WINDOW_S, "to_s": moment_s + _SEARCH_WINDOW_S}
    )
    penalised_km = (
        F.least("dist_km", F.lit(2 * _CLOCK_ERROR_KM))
        + F.abs(F.signum("error_s")) * _CLOCK_ERROR_KM
    )
    approach = F.struct(
        penalised_km, "dist_km", "moment", F.col("second").alias("closest_s")
    )
    return (
        interpolate_pair_positions(search_windows, tracks, ["incident_id", "moment"])
        .groupBy("incident_id")
        .agg(F.min(approach).alias("closest"))
    )


def build_incident_features(
    incidents: DataFrame, reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each incident's ``outcome`` and ``FEATURES``, describing the closest approach and subsequent movement."""
    candidate_times = (
        incidents.dropna(subset="occurred_at")
        .select(
            "incident_id",
            "occurred_at",
            F.col("own_mmsi").alias("mmsi1"),
            F.nullif("other_mmsi", "own_mmsi").alias("mmsi2"),
            F.explode(F.lit(_CLOCK_OFFSETS_S)).alias("error_s"),
        )
        .withColumn(
            "moment", F.timestamp_seconds(epoch_s("occurred_at") + F.col("error_s"))
        )
    )
    vessels = (
        explode_pair_vessels(candidate_times)
        .dropna(subset="mmsi")
        .select("incident_id", "moment", "error_s", "mmsi")
    )
    valid_speed_reports = reports.filter(
        F.col("sog").between(0, config.rules.max_knots)
    )
    fixes = extract_position_fixes(
        prefilter_by_anchors(
            valid_speed_reports,
            vessels,
            "moment",
            _SEARCH_WINDOW_S + _OBSERVATION_WINDOW_S,
        ),
        ["sog", "cog"],
    )
    tracks = materialize(
        _remove_position_outliers(
            join_reports_in_window(
                vessels, fixes, "moment", _SEARCH_WINDOW_S + _OBSERVATION_WINDOW_S
            ),
            config,
        )
    )

    elapsed_s = F.coalesce(
        epoch_s("reported_at") - F.col("closest.closest_s"), "offset_s"
    )
    is_before = elapsed_s.between(-_OBSERVATION_WINDOW_S, -20)
    is_after = elapsed_s.between(30, _OBSERVATION_WINDOW_S)

    def mean_speed(in_period: Column) -> Column:
        return F.avg(F.when(in_period, F.col("sog")))

    def mean_course(in_period: Column) -> Vector:
        return Vector(
            *(
                F.avg(F.when(in_period & is_course_known("cog"), component))
                for component in Vector.towards("cog")
            )
        )

    features = (
        tracks.join(_closest_approaches(candidate_times, tracks), "incident_id", "left")
        .filter(
            F.coalesce(
                F.col("moment") == F.col("closest.moment"), F.col("error_s") == 0
            )
        )
        .groupBy("incident_id", F.col("closest.dist_km").alias("gap_km"), "mmsi")
        .agg(
            F.tanh(
                F.log1p(mean_speed(is_before)) - F.log1p(mean_speed(is_after))
            ).alias("slowed"),
            mean_course(is_after)
            .minus(mean_course(is_before))
            .length()
            .alias("turned"),
            (F.bool_or(is_before) & ~F.bool_or(is_after)).alias("fell_silent"),
        )
        .groupBy("incident_id", "gap_km")
        .agg(
            F.log(
                F.when(F.col("gap_km") > _FAR_KM, _FAR_KM).otherwise(F.col("gap_km"))
                + _NEAR_KM
            ).alias("log_gap"),
            F.isnotnull("gap_km").cast("double").alias("seen_together"),
            F.max("slowed").alias("most_slowed"),
            F.min("slowed").alias("least_slowed"),
            F.max("turned").alias("most_turned"),
            F.bool_or("fell_silent").cast("double").alias("fell_silent"),
        )
    )
    return (
        incidents.join(features, "incident_id", "left")
        .select("incident_id", "outcome", *FEATURES)
        .fillna(FEATURES)
    )


def predict_collision_probabilities(
    incidents: DataFrame, reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict each incident's collision probability with logistic regression fitted on the labelled training split.

    If the training set is missing a class, all incidents get the Laplace-smoothed collision rate.
    """
    outcome = F.col("outcome")
    is_collision = F.when(outcome == "collision", True).when(
        outcome.isin("near_miss", "safe"), False
    )
    dataset = build_incident_features(incidents, reports, config).withColumns(
        {"held_out": is_held_out("incident_id"), "is_collision": is_collision}
    )
    dataset = materialize(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            dataset
        )
    )
    labelled = dataset.dropna(subset="is_collision").withColumn(
        "label", F.col("is_collision").cast("double")
    )
    training = labelled.filter(~F.col("held_out"))

    n_labelled, n_collisions = training.agg(
        F.count("*"), F.count_if("is_collision")
    ).first()
    if 0 < n_collisions < n_labelled:
        # Score from the coefficients: the model references its session, which is not serializable after observing metrics.
        model = LogisticRegression(regParam=0.05, tol=1e-4).fit(training)
        features = vector_to_array(F.col("features"))
        terms = (
            features[index] * weight
            for index, weight in enumerate(model.coefficients.toArray().tolist())
        )
        probability = 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
    else:
        probability = F.lit((n_collisions + 1) / (n_labelled + 2))
    return dataset.select(
        "incident_id", "held_out", "is_collision", probability.alias("p_collision")
    )
