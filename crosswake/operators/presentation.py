"""Event presentation: plain-text reports and map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.geo import web_mercator_m
from crosswake.functions.text import metres_label
from crosswake.functions.times import utc_label
from crosswake.operators.events import EVENT_KEY


def place_label() -> Column:
    """Format an event's coordinates as a label."""
    return F.format_string("%.5f°N  %.5f°E", "lat", "lon")


def format_event_report(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Format each event as plain-text report lines (``line_no``, ``line_text``); ``keys`` identify the event."""
    # Report heading, followed by the label-value fields.
    heading = ["COLLISION DETECTION RESULTS", "=" * 40, ""]
    fields = {
        "Vessel A": F.col("name1"),
        "MMSI A": F.col("mmsi1"),
        "Vessel B": F.col("name2"),
        "MMSI B": F.col("mmsi2"),
        "Timestamp": utc_label("collision_time"),
        "Latitude": F.format_string("%.6f", "lat"),
        "Longitude": F.format_string("%.6f", "lon"),
        "Distance": metres_label("distance_km"),
        "CPA hits": F.format_string("%d ping-pairs", "confidence_hits"),
        "Time span": F.format_string("%d s", "time_span_s"),
    }
    lines = [
        *map(F.lit, heading),
        *(
            F.format_string(f"{label:<10}: %s", value)
            for label, value in fields.items()
        ),
    ]
    indexed_lines = events.select(
        *keys, F.posexplode(F.array(*lines)).alias("index", "line_text")
    )
    return indexed_lines.select(
        *keys, (F.col("index") + 1).alias("line_no"), "line_text"
    )


def build_map_tracks(trajectories: DataFrame) -> DataFrame:
    """Add Web Mercator ``x_m`` and ``y_m``, and a ``marker`` where an approach starts or a departure ends."""
    track_window = Window.partitionBy(*EVENT_KEY, "mmsi")
    time, phase = F.col("reported_at"), F.col("phase")
    is_start = (phase == "approach") & (time == F.min(time).over(track_window))
    is_end = (phase == "departure") & (time == F.max(time).over(track_window))
    x, y = web_mercator_m("latitude", "longitude")
    return trajectories.withColumns(
        {"marker": F.when(is_start, "start").when(is_end, "end"), "x_m": x, "y_m": y}
    )


def build_map_frames(trajectories: DataFrame) -> DataFrame:
    """Return one row per event with its map labels and the bounding box of its trajectories and position."""
    return (
        trajectories.groupBy(*EVENT_KEY, "lat", "lon", "distance_km")
        .agg(
            F.count("*").alias("n_points"),
            F.least(F.min("latitude"), "lat").alias("min_lat"),
            F.greatest(F.max("latitude"), "lat").alias("max_lat"),
            F.least(F.min("longitude"), "lon").alias("min_lon"),
            F.greatest(F.max("longitude"), "lon").alias("max_lon"),
            utc_label("collision_time").alias("time_label"),
            F.concat(F.lit("Δ "), metres_label("distance_km")).alias("distance_label"),
            place_label().alias("place_label"),
        )
        .drop("lat", "lon", "distance_km")
    )
