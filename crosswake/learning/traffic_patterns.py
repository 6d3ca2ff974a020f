"""Cluster passages into traffic patterns by their start and end positions."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchArea
from crosswake.functions.geo import KM_PER_DEGREE, normalize_angle
from crosswake.operators.passages import PASSAGE_KEY
from crosswake.sources.scratch import materialize


def cluster_traffic_patterns(
    passages: DataFrame,
    area: SearchArea = DEFAULT_CONFIG.area,
    n_patterns: int = 12,
    min_points: int = 10,
) -> DataFrame:
    """Cluster passage summaries with k-means on their endpoints, in kilometres from the area's centre.

    Return each passage's ``pattern_id``, cluster size and distance from the cluster centroid.
    """
    km_per_lon = round(KM_PER_DEGREE * math.cos(math.radians(area.latitude)), 2)
    km_per_lat = round(KM_PER_DEGREE, 2)
    feature_exprs = {}
    for endpoint in ("first", "last"):
        feature_exprs[f"{endpoint}_x"] = (
            normalize_angle(F.col(f"{endpoint}.longitude") - area.longitude)
            * km_per_lon
        )
        feature_exprs[f"{endpoint}_y"] = (
            F.col(f"{endpoint}.latitude") - area.latitude
        ) * km_per_lat
    endpoints = (
        passages.filter(F.col("n_points") >= min_points)
        .withColumns(feature_exprs)
        .select(*PASSAGE_KEY, *feature_exprs)
    )
    dataset = materialize(
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
        .transform(endpoints)
        .orderBy(*PASSAGE_KEY)
    )

    if dataset.isEmpty():
        assignments = dataset.withColumn("pattern_id", F.lit(0))
    else:
        k_means = KMeans(
            k=n_patterns, maxIter=40, tol=0.05, seed=0, predictionCol="pattern_id"
        )
        assignments = k_means.fit(dataset).transform(dataset)
    centroids = assignments.groupBy("pattern_id").agg(
        F.count("*").alias("pattern_size"),
        *(F.avg(name).alias(f"centre_{name}") for name in feature_exprs),
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"centre_{name}")) ** 2 for name in feature_exprs)
    )
    # Safe to broadcast: there are at most n_patterns centroids.
    return assignments.join(F.broadcast(centroids), "pattern_id").select(
        *PASSAGE_KEY, "pattern_id", "pattern_size", distance.alias("centre_dist_km")
    )
