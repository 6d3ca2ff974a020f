"""Classify events as contacts or near misses by reconstructing both hulls over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import Vector, haversine_km, apply_offset, offset_km
from crosswake.functions.motion import MAX_HEADING_DEG, is_course_known
from crosswake.functions.times import epoch_s
from crosswake.operators.cleaning import (
    POSITION_COLUMNS,
    extract_position_fixes,
    is_reachable,
)
from crosswake.operators.events import EVENT_KEY
from crosswake.operators.fences import fenced
from crosswake.operators.interpolation import MAX_GAP_S, interpolate_pair_positions
from crosswake.operators.joins import (
    join_as_of,
    prefilter_by_anchors,
    join_reports_in_window,
)
from crosswake.operators.pairing import explode_pair_vessels
from crosswake.sources.scratch import materialize

# Fallback size (a small coaster) for vessels with no declared or registered dimensions.
DEFAULT_LENGTH_M = 50
DEFAULT_WIDTH_M = 10

# Extra time to track the hulls before and after an event.
HULL_MARGIN_S = 120

# Combined error of two reported positions, and maximum unobserved acceleration between reports.
POSITION_ERROR_M = 10.0
INTERPOLATION_ERROR_M_PER_S2 = 0.02

# Hull dimension -> (default size, antenna offset column to bow/starboard, antenna offset column to stern/port).
_DIMENSIONS = {
    "length": (DEFAULT_LENGTH_M, "to_bow_m", "to_stern_m"),
    "width": (DEFAULT_WIDTH_M, "to_starboard_m", "to_port_m"),
}


def _get_hull_dimensions(
    events: DataFrame, notices: DataFrame, antennas: DataFrame
) -> DataFrame:
    """Return the hull size and antenna-to-centre ``shift`` along each dimension, per event and side.

    Each size is the latest declared value, falling back to the sum of the antenna offsets. The shift uses the offsets
    only as a ratio, since some are entered in feet. ``shape_error_m`` allows for 100% of a default size, and 25% of a
    known size along which the antenna position is unknown.
    """
    valid_sizes = {
        name: F.when(F.col(f"{name}_m") > 0, F.col(f"{name}_m")) for name in _DIMENSIONS
    }
    vessels = explode_pair_vessels(events).select(*EVENT_KEY, "time_span_s", "mmsi")
    declared_sizes = join_as_of(
        vessels, notices, "collision_time", "sent_at", **valid_sizes
    ).join(antennas, "mmsi", "left")

    dimensions, errors = {}, []
    for name, (default_size, front_col, back_col) in _DIMENSIONS.items():
        front, back = (
            F.when(F.col(offset_col) > 0, F.col(offset_col).cast("double"))
            for offset_col in (front_col, back_col)
        )
        known_size = F.coalesce(name, front + back)
        dimensions[name] = F.coalesce(known_size, F.lit(default_size))
        dimensions[f"{name}_shift"] = F.coalesce(
            known_size * (front - back) / (front + back) / 2, F.lit(0.0)
        )
        errors.append(
            F.when((front + back).isNotNull(), 0.0).otherwise(
                F.coalesce(known_size / 4, F.lit(default_size))
            )
        )
    side_aggs = [
        F.max(F.when(F.col("mmsi") == F.col(f"mmsi{side}"), value_m)).alias(
            f"{name}{side}_m"
        )
        for side in (1, 2)
        for name, value_m in dimensions.items()
    ]
    return declared_sizes.groupBy(*EVENT_KEY, "time_span_s").agg(
        *side_aggs,
        F.bool_and(F.isnotnull("length") & F.isnotnull("width")).alias(
            "sizes_declared"
        ),
        F.sum(F.hypot(*errors)).alias("shape_error_m"),
    )


def _build_hull_tracks(
    events: DataFrame, reports: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return both vessels' full-resolution fixes per event, with the bow ``bearing`` added and jumps removed."""
    window_s = (
        (events.agg(F.max("time_span_s")).first()[0] or 0) + HULL_MARGIN_S + MAX_GAP_S
    )
    vessels = explode_pair_vessels(events).select(
        *EVENT_KEY, "mmsi", "lat", "lon", "time_span_s"
    )
    heading = F.col("heading")
    bearing = F.when(heading.between(0, MAX_HEADING_DEG), heading).when(
        is_course_known("cog"), F.col("cog")
    )
    reports_with_bearing = reports.withColumn("bearing", bearing).dropna(
        subset="bearing"
    )
    candidate_fixes = extract_position_fixes(
        prefilter_by_anchors(reports_with_bearing, vessels, "collision_time", window_s),
        ["bearing"],
    )

    max_dist_km = (
        config.pair_radius_km
        + (F.abs("offset_s") + 2 * config.bucket_s) * config.max_km_per_s
    )
    track_window = Window.partitionBy(*EVENT_KEY, "mmsi").orderBy("reported_at")
    return (
        join_reports_in_window(vessels, candidate_fixes, "collision_time", window_s)
        .filter(F.abs("offset_s") <= F.col("time_span_s") + HULL_MARGIN_S + MAX_GAP_S)
        .filter(haversine_km("lat", "lon", "latitude", "longitude") <= max_dist_km)
        .withColumn("previous", F.lag(F.struct(*POSITION_COLUMNS)).over(track_window))
        .filter(is_reachable(config.max_km_per_s))
        .select(
            F.struct(*EVENT_KEY).alias("event"), "mmsi", *POSITION_COLUMNS, "bearing"
        )
    )


def _shift_to_hull_centres(poses: DataFrame) -> DataFrame:
    """Move both positions from the antenna to the centre of the hull."""
    centres = {}
    for side in (1, 2):
        forward = Vector.towards(f"bearing{side}")
        shift_m = forward.times(f"length_shift{side}_m").plus(
            forward.to_starboard().times(f"width_shift{side}_m")
        )
        position_cols = f"latitude{side}", f"longitude{side}"
        centres.update(
            zip(
                position_cols,
                apply_offset(*position_cols, shift_m.times(0.001)),
                strict=True,
            )
        )
    return fenced(fenced(poses).withColumns(centres))


def _with_clearance(
    poses: DataFrame, own: int, other: int, to_other: Vector
) -> DataFrame:
    """Add ``view<own>``: the other hull's largest per-axis ``clearance_m`` and its nearest corner's ``gap_m``."""
    forward = Vector.towards(f"bearing{own}")
    other_forward = Vector.towards(F.col(f"bearing{other}") - F.col(f"bearing{own}"))
    local_vectors = {
        "centre": Vector(to_other.dot(forward.to_starboard()), to_other.dot(forward)),
        "bow": other_forward.times(F.col(f"length{other}_m") * 0.5),
        "beam": other_forward.to_starboard().times(F.col(f"width{other}_m") * 0.5),
        "extent": Vector(F.col(f"width{own}_m"), F.col(f"length{own}_m")).times(0.5),
    }
    centre, bow, beam, extent = map(Vector.of, local_vectors)
    lateral_gap, longitudinal_gap = (
        F.abs(centre[axis]) - F.abs(bow[axis]) - F.abs(beam[axis]) - extent[axis]
        for axis in (0, 1)
    )

    def distance_to(corner: Vector) -> Column:
        return Vector(
            *(
                F.greatest(F.abs(corner[axis]) - extent[axis], F.lit(0.0))
                for axis in (0, 1)
            )
        ).length()

    corners = [
        corner
        for end in (centre.plus(bow), centre.minus(bow))
        for corner in (end.plus(beam), end.minus(beam))
    ]
    gap = F.least(*map(distance_to, corners))
    separation = F.struct(
        F.greatest(lateral_gap, longitudinal_gap).alias("clearance_m"),
        gap.alias("gap_m"),
    )
    local_poses = fenced(poses).withColumns(
        {name: vector.as_struct() for name, vector in local_vectors.items()}
    )
    return local_poses.select(*poses.columns, separation.alias(f"view{own}"))


def with_hull_gap(poses: DataFrame) -> DataFrame:
    """Add the minimum ``gap_m`` and the ``overlap_m`` between two rectangular hulls centred on their positions.

    At least one of the two is 0; the overlap is the penetration depth. Each side requires ``latitude``,
    ``longitude``, ``bearing``, ``length<side>_m`` and ``width<side>_m``. By the separating axis theorem, two rectangles
    are disjoint if and only if one lies entirely beyond an edge of the other. The minimum gap is then at a corner.
    """
    pair_offset_km = offset_km("latitude1", "longitude1", "latitude2", "longitude2")
    offset = Vector.of("offset_m")
    clearances = (
        poses.withColumn("offset_m", pair_offset_km.times(1000).as_struct())
        .transform(_with_clearance, 1, 2, offset)
        .transform(_with_clearance, 2, 1, offset.times(-1))
    )
    clearance = F.greatest("view1.clearance_m", "view2.clearance_m")
    gap = F.when(clearance > 0, F.least("view1.gap_m", "view2.gap_m")).otherwise(0.0)
    return clearances.select(
        *poses.columns,
        gap.alias("gap_m"),
        F.greatest(-clearance, F.lit(0.0)).alias("overlap_m"),
    )


def detect_hull_contacts(
    events: DataFrame,
    reports: DataFrame,
    notices: DataFrame,
    antennas: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconstruct both hulls at every second of each event and assign a ``verdict``.

    The verdict is 'contact' if the hulls ever overlap by more than the combined position, interpolation and shape
    error, and 'near_miss' if their gap always exceeds that error. Otherwise it is 'uncertain', or 'unknown' if the
    two positions are never known at the same time. Also returns ``hull_gap_m``, ``overlap_m`` and ``error_m`` at
    the closest approach, the contact duration in seconds, and the hull sizes used.
    ``events`` is read several times, so materialize it first.
    """
    hulls = materialize(_get_hull_dimensions(events, notices, antennas))
    # The collision time can fall anywhere within the event's time span.
    collision_s = epoch_s("collision_time")
    window_s = F.col("time_span_s") + HULL_MARGIN_S
    periods = hulls.withColumns(
        {
            "event": F.struct(*EVENT_KEY),
            "from_s": collision_s - window_s,
            "to_s": collision_s + window_s,
        }
    )
    poses = interpolate_pair_positions(
        periods,
        materialize(_build_hull_tracks(events, reports, config)),
        ["event"],
        ["bearing"],
    )

    gap = F.col("gap_m")
    overlap = F.col("overlap_m")
    error = F.col("error_m")
    closest = F.min(
        F.struct(F.round(gap - overlap, 3), "second", gap, overlap, error, "dist_km")
    )
    verdict = F.when(F.bool_or(overlap > error), "contact").when(
        F.bool_and(gap > error), "near_miss"
    )
    contact_metrics = (
        with_hull_gap(_shift_to_hull_centres(poses.drop("event", "from_s", "to_s")))
        .withColumn(
            "error_m",
            F.col("shape_error_m")
            + F.col("blind_s2") * (INTERPOLATION_ERROR_M_PER_S2 / 2)
            + POSITION_ERROR_M,
        )
        .groupBy(*EVENT_KEY)
        .agg(
            verdict.otherwise("uncertain").alias("verdict"),
            closest["gap_m"].alias("hull_gap_m"),
            closest["overlap_m"].alias("overlap_m"),
            closest["error_m"].alias("error_m"),
            F.timestamp_seconds(closest["second"]).alias("closest_at"),
            (closest["dist_km"] * 1000).alias("antenna_dist_m"),
            F.count_if(gap == 0).alias("contact_s"),
        )
    )
    sizes = hulls.select(
        *EVENT_KEY, "length1_m", "width1_m", "length2_m", "width2_m", "sizes_declared"
    )
    return sizes.join(contact_metrics, list(EVENT_KEY), "left").fillna(
        {"verdict": "unknown", "contact_s": 0}
    )
