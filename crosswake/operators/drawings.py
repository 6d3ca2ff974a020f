"""Render a map of each event as a standalone SVG document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.functions.geo import Vector, offset_km
from crosswake.functions.text import metres_label
from crosswake.functions.times import utc_label
from crosswake.operators.events import EVENT_KEY
from crosswake.operators.presentation import place_label

# Half-width, in SVG units, of the square that tracks are scaled to fit. The event is at the origin.
_HALF_EXTENT_PX = 400

# Minimum distance shown in each direction from the event.
_MIN_HALF_EXTENT_KM = 0.1

_SVG_TEMPLATE = """\
<svg xmlns="http://www.w3.org/2000/svg" viewBox="-440 -520 880 990" font-family="sans-serif" font-size="18">
<style>
polyline { fill: none; stroke: currentColor; stroke-width: 2 } polyline.approach { stroke-width: 5 }
text, circle { fill: currentColor }
.first { color: #0072b2 } .second { color: #d55e00 }
circle.departure { fill: white; stroke: currentColor; stroke-width: 3 }
</style>
<rect x="-440" y="-520" width="880" height="990" fill="white"/>
<rect x="-420" y="-420" width="840" height="840" fill="#f3f7fa" stroke="#c5ced6"/>
<circle class="first" cx="-412" cy="-496" r="7"/><text x="-396" y="-490">%s</text>
<circle class="second" cx="-412" cy="-470" r="7"/><text x="-396" y="-464">%s</text>
<text x="-420" y="-436">%s</text>
%s
<path d="M-10 -10L10 10M-10 10L10 -10" stroke="black" stroke-width="3"/>
<text x="-420" y="450">Thick: approach. Thin: departure. North is up; the frame is %.2f km wide.</text>
</svg>
"""
_TRACK_TEMPLATE = '<g class="%s"><polyline class="track" points="%s"/><polyline class="approach" points="%s"/>%s</g>'
_MARKER_TEMPLATE = '<circle class="%s" cx="%.1f" cy="%.1f" r="7"/>'


def _escape_xml(text: Column) -> Column:
    escaped = F.regexp_replace(text, r"\p{Cntrl}", " ")
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    return escaped


def render_event_maps(trajectories: DataFrame) -> DataFrame:
    """Return one row per event with an ``svg`` map: a polyline per vessel, endpoint and event markers, and labels.

    Each map has at most one point per vessel and time bucket in the trajectory window, so its size is bounded.
    """
    event_cols = [*EVENT_KEY, "name1", "name2", "lat", "lon", "distance_km", "reach_km"]
    offset = Vector.of("offset")
    half_extent_km = F.max(
        F.greatest(F.abs(offset.east), F.abs(offset.north), F.lit(_MIN_HALF_EXTENT_KM))
    )
    x, y = offset.times(_HALF_EXTENT_PX / F.col("reach_km"))
    points = F.col("points")
    approach_points = F.filter(points, lambda point: point["phase"] == "approach")

    def format_points(vertices: Column) -> Column:
        return F.array_join(
            F.transform(
                vertices,
                lambda point: F.format_string("%.1f,%.1f", point["x"], point["y"]),
            ),
            " ",
        )

    def render_marker(point: Column, phase: str) -> Column:
        return F.when(
            point["phase"] == phase,
            F.format_string(_MARKER_TEMPLATE, F.lit(phase), point["x"], point["y"]),
        )

    track_svg = F.format_string(
        _TRACK_TEMPLATE,
        F.when(F.col("mmsi") == F.col("mmsi1"), "first").otherwise("second"),
        format_points(points),
        format_points(approach_points),
        F.concat_ws(
            "",
            render_marker(points[0], "approach"),
            render_marker(F.element_at(points, -1), "departure"),
        ),
    )
    map_svg = F.format_string(
        _SVG_TEMPLATE,
        *(
            _escape_xml(F.format_string("%s (%d)", f"name{side}", f"mmsi{side}"))
            for side in (1, 2)
        ),
        F.format_string(
            "%s, %s, %s apart",
            utc_label("collision_time"),
            place_label(),
            metres_label("distance_km"),
        ),
        F.array_join(F.sort_array(F.collect_list(track_svg)), "\n"),
        F.col("reach_km") * (840 / _HALF_EXTENT_PX),
    )
    return (
        trajectories.withColumn(
            "offset", offset_km("lat", "lon", "latitude", "longitude").as_struct()
        )
        .withColumn("reach_km", half_extent_km.over(Window.partitionBy(*EVENT_KEY)))
        .withColumn(
            "point", F.struct("reported_at", "phase", x.alias("x"), (-y).alias("y"))
        )
        .groupBy(*event_cols, "mmsi")
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .groupBy(*event_cols)
        .agg(map_svg.alias("svg"))
        .select(*EVENT_KEY, "svg")
    )
