"""Close-encounter rates by location, vessel and route, relative to traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import grid_cells, distance_from_km
from crosswake.functions.times import (
    DAY_S,
    buckets_covering,
    seconds_between,
    time_bucket,
)
from crosswake.operators.graphs import with_component
from crosswake.operators.pairing import PAIR_KEY, explode_pair_vessels
from crosswake.operators.passages import PASSAGE_GAP_S
from crosswake.operators.sequences import with_previous
from crosswake.sources.scratch import materialize

_CELL_KEY = ["lat_cell", "lon_cell"]

# Stride for row-major cell IDs; larger than the column count of any grid.
_ROW_STRIDE = 2**32


def compute_hotspots(
    episodes: DataFrame, tracks: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute episode counts, minimum distance and traffic volume for each grid cell with an episode."""
    episode_stats = episodes.groupBy(*grid_cells(config.cell_deg, "lat", "lon")).agg(
        F.count("*").alias("n_episodes"),
        F.count_if(F.col("min_dist_km") <= 0.15).alias("n_within_150m"),
        F.min("min_dist_km").alias("min_dist_km"),
    )
    traffic = tracks.groupBy(*grid_cells(config.cell_deg)).agg(
        F.count("*").alias("n_pings"), F.count_distinct("mmsi").alias("n_vessels")
    )
    rate = F.col("n_episodes") * 1000 / F.col("n_pings")
    return episode_stats.join(traffic, _CELL_KEY).withColumn(
        "episodes_per_1000_pings", rate
    )


def find_danger_zones(
    episodes: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster cells with at least the mean episode count into zones connected by shared edges or corners.

    Each zone is identified by its minimum cell key.
    """
    by_cell = episodes.groupBy(*grid_cells(config.cell_deg, "lat", "lon"))
    cells = materialize(by_cell.agg(F.count("*").alias("n_episodes")))
    n_cells, n_episodes = cells.agg(F.count("*"), F.sum("n_episodes")).first()
    hotspots = cells.filter(
        F.col("n_episodes") * n_cells >= (n_episodes or 0)
    ).withColumn(
        "node", F.col("lat_cell").cast("bigint") * _ROW_STRIDE + F.col("lon_cell")
    )
    forward_neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        )
    )
    candidate_edges = hotspots.select(
        F.col("node").alias("from_node"), F.explode(forward_neighbours).alias("node")
    )
    edges = candidate_edges.join(hotspots, "node", "left_semi")

    zone_cells = with_component(hotspots, edges)
    min_cell = F.min(F.struct(*_CELL_KEY))
    zones = zone_cells.groupBy("component").agg(
        min_cell["lat_cell"].alias("zone_lat_cell"),
        min_cell["lon_cell"].alias("zone_lon_cell"),
        F.count("*").alias("zone_cells"),
        F.sum("n_episodes").alias("zone_episodes"),
    )
    return zone_cells.join(zones, "component").drop("component", "node")


def compute_vessel_encounter_rates(episodes: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute episode count, distinct vessels encountered and episodes per 100 km for each tracked vessel."""
    is_same_passage = (
        seconds_between("previous.reported_at", "reported_at") <= PASSAGE_GAP_S
    )
    sailed_distances = (
        with_previous(tracks, ["mmsi"], ["latitude", "longitude"])
        .groupBy("mmsi")
        .agg(
            F.sum(
                F.when(is_same_passage, distance_from_km("previous")).otherwise(0.0)
            ).alias("sailed_km")
        )
    )
    min_dist = F.min("min_dist_km").alias("min_dist_km")
    episode_stats = (
        explode_pair_vessels(
            episodes.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_episodes"), min_dist)
        )
        .groupBy("mmsi")
        .agg(
            F.sum("n_episodes").alias("n_episodes"),
            F.count("*").alias("n_partners"),
            min_dist,
        )
    )
    return (
        sailed_distances.join(episode_stats, "mmsi", "left")
        .fillna(0, ["n_episodes", "n_partners"])
        .withColumn(
            "episodes_per_100km", F.try_divide(F.col("n_episodes") * 100, "sailed_km")
        )
    )


def compute_route_encounter_rates(trips: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute trip, vessel and episode counts and median trip duration per origin-destination port pair.

    Durations are whole seconds up to one day, so the frequency table used for the median is bounded in size.
    """
    trip_key = ["from_port_id", "to_port_id", "mmsi", "departed_at", "arrived_at"]
    trip_days = trips.select(
        *trip_key,
        F.explode(buckets_covering("departed_at", "arrived_at", DAY_S)).alias("day"),
    )
    vessel_episodes = explode_pair_vessels(episodes).select(
        F.col("mmsi").alias("met_mmsi"),
        time_bucket("closest_at", DAY_S).alias("met_day"),
        "closest_at",
    )
    is_same_vessel_day = (F.col("mmsi") == F.col("met_mmsi")) & (
        F.col("day") == F.col("met_day")
    )
    is_during_trip = (F.col("closest_at") > F.col("departed_at")) & (
        F.col("closest_at") < F.col("arrived_at")
    )
    return (
        trip_days.join(vessel_episodes, is_same_vessel_day & is_during_trip, "left")
        .groupBy(*trip_key)
        .agg(F.count("closest_at").alias("n_episodes"))
        .groupBy("from_port_id", "to_port_id")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.median(seconds_between("departed_at", "arrived_at")).alias(
                "median_trip_s"
            ),
            F.sum("n_episodes").alias("n_episodes"),
        )
    )
