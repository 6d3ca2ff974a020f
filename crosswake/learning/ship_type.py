"""Predict a vessel's type from its movement features."""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import Vector, on_earth
from crosswake.functions.motion import is_course_known
from crosswake.functions.times import time_bucket
from crosswake.learning.holdout import is_held_out
from crosswake.operators.filters import is_moving
from crosswake.sources.scratch import materialize

# Target classes. Ties between declared types are broken in this order.
SHIP_TYPES = (
    "Cargo",
    "Fishing",
    "Passenger",
    "Pilot",
    "SAR",
    "Sailing",
    "Tanker",
    "Tug",
)

_SPEED_BANDS_KNOTS = (1, 4, 7, 10, 12, 14, 17, 21, 41)

# Speed and course variability are measured within time buckets of this length.
_SPELL_S = 1200


def build_movement_features(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build speed, variability and spatial spread features for each vessel that has moved. Nulls are filled with 0."""
    moving = is_moving(config.rules)
    knots = F.when(moving, F.col("sog"))
    mean_course = Vector(
        *(
            F.avg(F.when(moving & is_course_known("cog"), component))
            for component in Vector.towards("cog")
        )
    )
    bucket_aggs = {
        "knots": F.avg(knots),
        "knots_spread": F.stddev_pop(knots),
        "straightness": mean_course.length(),
        "resting": F.avg((~moving).cast("int")),
        "latitude": F.avg(F.when(on_earth(), F.col("latitude"))),
        "longitude": F.avg(F.when(on_earth(), F.col("longitude"))),
    }
    speed_band_aggs = {
        f"from_{low}_knots": F.avg(((knots >= low) & (knots < high)).cast("int"))
        for low, high in pairwise(_SPEED_BANDS_KNOTS)
    }
    vessel_aggs = {
        "n_spells": F.count("*"),
        "top_knots": F.max("knots"),
        **{f"mean_{name}": F.avg(name) for name in (*bucket_aggs, *speed_band_aggs)},
        **{
            f"spread_of_{name}": F.stddev_pop(name)
            for name in ("knots", "latitude", "longitude")
        },
    }
    return (
        reports.dropna(subset=["mmsi", "reported_at"])
        .filter(F.col("sog").between(0, config.rules.max_knots))
        .groupBy("mmsi", time_bucket("reported_at", _SPELL_S))
        .agg(
            *(
                expr.alias(name)
                for name, expr in {**bucket_aggs, **speed_band_aggs}.items()
            )
        )
        .groupBy("mmsi")
        # Round off floating-point noise from summation order, which could otherwise change a tree split.
        .agg(*(F.round(expr, 6).alias(name) for name, expr in vessel_aggs.items()))
        .dropna(subset="top_knots")
        .fillna(0)
    )


def get_ship_type_labels(notices: DataFrame) -> DataFrame:
    """Return each vessel's ``label``: the index in ``SHIP_TYPES`` of its most frequently declared type."""
    label = F.array_position(F.lit(list(SHIP_TYPES)), F.col("ship_type")) - 1
    return (
        notices.filter(F.col("ship_type").isin(*SHIP_TYPES))
        .groupBy("mmsi", label.alias("label"))
        .count()
        .groupBy("mmsi")
        .agg(F.min(F.struct(-F.col("count"), "label"))["label"].alias("label"))
    )


def _type_name(index: Column) -> Column:
    return F.get(F.lit(list(SHIP_TYPES)), index.cast("int"))


def predict_types(
    reports: DataFrame, notices: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each moving vessel's declared type and the type a random forest predicts from its movement alone."""
    features = build_movement_features(reports, config)
    assembler = VectorAssembler(
        inputCols=features.drop("mmsi").columns, outputCol="features"
    )
    vessels = materialize(
        assembler.transform(features)
        .join(get_ship_type_labels(notices), "mmsi", "left")
        .select("mmsi", is_held_out("mmsi").alias("held_out"), "features", "label")
    )
    training = vessels.filter(~F.col("held_out")).dropna(subset="label")
    if training.isEmpty():
        predictions = vessels.withColumn("prediction", F.lit(0))
    else:
        # Bootstrap sampling depends on row order, so repartition and sort to make training deterministic.
        sorted_training = materialize(
            training.repartition("mmsi").sortWithinPartitions("mmsi")
        )
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=0
        )
        predictions = classifier.fit(sorted_training).transform(vessels)
    return predictions.select(
        "mmsi",
        "held_out",
        _type_name(F.col("label")).alias("declared_type"),
        _type_name(F.col("prediction")).alias("predicted_type"),
    )
