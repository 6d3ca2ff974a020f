"""Row-level filters that select the reports included in a search."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, ReportRules, SearchArea, SearchConfig
from crosswake.functions.columns import all_of, is_false_or_null
from crosswake.functions.geo import KM_PER_DEGREE, haversine_km, on_earth

# A valid MMSI has nine digits.
MMSI_RANGE = (100_000_000, 999_999_999)

# Pad the bounding box so that rounding errors cannot exclude points on the circle's boundary.
_BOX_MARGIN = 1.001


def has_required_fields() -> Column:
    """Check that the timestamp, MMSI and coordinates are non-null."""
    return all_of(
        F.isnotnull(name) for name in ("reported_at", "mmsi", "latitude", "longitude")
    )


def has_valid_position() -> Column:
    """Check that a report has an MMSI, a timestamp and valid coordinates."""
    return F.isnotnull("mmsi") & F.isnotnull("reported_at") & on_earth()


def is_moving(rules: ReportRules = DEFAULT_CONFIG.rules) -> Column:
    """Check that the speed is in the configured range for a vessel under way."""
    return F.col("sog").between(rules.min_knots, rules.max_knots)


def in_bounding_box(area: SearchArea) -> Column:
    """Build range predicates enclosing the area. They push down to the scan, so most rows skip the haversine."""
    half_height = area.radius_km / KM_PER_DEGREE * _BOX_MARGIN
    box = on_earth() & F.col("latitude").between(
        area.latitude - half_height, area.latitude + half_height
    )
    if abs(area.latitude) + half_height >= 90:
        return box
    sine = math.sin(math.radians(half_height)) / math.cos(math.radians(area.latitude))
    half_width = math.degrees(math.asin(sine))
    west = area.longitude - half_width
    east = area.longitude + half_width
    if west <= -180 or east >= 180:
        return box & (F.abs("longitude") >= min(abs(west), abs(east)))
    return box & F.col("longitude").between(west, east)


def in_area(area: SearchArea) -> Column:
    """Check that the position is within the search radius (inclusive)."""
    centre_dist_km = haversine_km(
        area.latitude, area.longitude, "latitude", "longitude"
    )
    return in_bounding_box(area) & (centre_dist_km <= area.radius_km)


def build_report_filters(config: SearchConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Return the search predicates keyed by rule name, in the order they are applied. Null counts as a failure."""
    rules = config.rules
    name, mmsi = F.lower("vessel_name"), F.col("mmsi")
    return {
        "complete": has_required_fields(),
        "mobile": F.col("type_of_mobile").isin(*rules.mobile_types),
        "course": F.col("cog").between(0.0, 360.0),
        "status": F.col("navigational_status").isin(*rules.statuses),
        "name": F.isnotnull("vessel_name")
        & all_of(~name.contains(part) for part in rules.rescue_name_parts),
        "mmsi": mmsi.between(*MMSI_RANGE) & ~mmsi.isin(list(rules.placeholder_mmsis)),
        "speed": is_moving(rules),
        "area": in_area(config.area),
    }


def passes_search_filters(config: SearchConfig = DEFAULT_CONFIG) -> Column:
    """Check that a report passes every search filter."""
    return all_of(build_report_filters(config).values())


def filter_moving_in_area(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return reports from merchant vessels under way in the search area, preserving all columns."""
    return reports.filter(passes_search_filters(config))


def filter_moving_worldwide(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return reports from merchant vessels under way at any valid position, ignoring the search area."""
    return reports.filter(
        all_of({**build_report_filters(config), "area": on_earth()}.values())
    )


def is_pairable(rules: ReportRules = DEFAULT_CONFIG.rules) -> Column:
    """Check that a report is eligible for pairing: valid position, moving, and not from a pilot boat or tug."""
    sog = F.col("sog")
    has_pairing_speed = (sog >= rules.min_pairing_knots) & (sog < math.inf)
    return (
        has_valid_position()
        & has_pairing_speed
        & ~F.lower("vessel_name").rlike(rules.escort_name_pattern)
    )


def count_rejections(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per rule, counting the reports that fail it and those that fail it first, in a single scan."""
    failures = reports.select(
        *(
            is_false_or_null(predicate).alias(name)
            for name, predicate in build_report_filters(config).items()
        )
    )
    rules = failures.columns
    first_failure = F.coalesce(*(F.when(F.col(rule), rule) for rule in rules))
    counts = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule).alias("rule_name"),
            F.count_if(rule).alias("n_failed"),
            F.count_if(F.col("first_failure") == rule).alias("n_first"),
        )
        for rule_no, rule in enumerate(rules, start=1)
    ]
    rule_results = failures.withColumn("first_failure", first_failure)
    return rule_results.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
