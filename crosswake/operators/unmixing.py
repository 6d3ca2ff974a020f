"""Track separation for vessels that transmit under the same identifier.

Each report is linked to its best successor, based on dead reckoning and vessel name. Chains of links form
fragments, and fragments that coincide in space and time are merged into a segment. Segments with the same name
form one track, unless that name also appears in two places at once. Remaining segments with few reports are noise.
Linking uses a proximity join, so an identifier shared by thousands of vessels is partitioned by time and space
like any other traffic, which avoids skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.columns import (
    is_false_or_null,
    extract_struct_fields,
    holds,
    nulls_last_key,
)
from crosswake.functions.geo import Vector, apply_offset, offset_km
from crosswake.functions.motion import is_course_known, velocity_km_per_s
from crosswake.functions.text import tidy_name
from crosswake.functions.times import epoch_s
from crosswake.operators.cleaning import (
    POSITION_COLUMNS,
    TRACK_VALUE_COLUMNS,
    clean,
    extract_position_fixes,
)
from crosswake.operators.episodes import summarise_episodes, with_episode
from crosswake.operators.filters import has_valid_position, filter_moving_in_area
from crosswake.operators.graphs import with_node_id, with_component
from crosswake.operators.identities import find_shared_mmsi_days
from crosswake.operators.joins import prepare_lookup_table
from crosswake.operators.pairing import PAIR_KEY, as_pair_side, ping_pairs
from crosswake.operators.proximity import ProximityBounds, join_nearby
from crosswake.sources.scratch import materialize

# Link reports across short gaps first, then retry only the unmatched endpoints with longer gaps.
LINK_GAPS_S = (60, 1800)

# Number of steps used to search a long gap.
_MAX_SEARCH_STEPS = 10

# Tolerance for position noise when linking two reports.
_NOISE_KM = 0.05

# Link cost is the dead-reckoning error plus these penalties for elapsed time, velocity change and name change.
_COST_KM_PER_S = 0.001
_VELOCITY_CHANGE_S = 15
_NAME_CHANGE_KM = 1.0

# Allowed dead-reckoning drift (4 knots). Links that exceed it require matching vessel names.
_DRIFT_KM_PER_S = 0.002

# Fragments coincide if they are closer than two distinct vessels would sail and their velocities are within 6 knots.
_SAME_PLACE_KM = 0.02
_SAME_VELOCITY_KM_PER_S = 0.003

# A segment with fewer reports and no identifying name is noise: a position jump, a stale position or a duplicate.
MIN_TRACK_REPORTS = 5

_REPORT_KEY = ("mmsi", *POSITION_COLUMNS)


def find_shared_identifiers(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a lookup table of the ``mmsi`` values that were shared on at least one day."""
    return prepare_lookup_table(
        find_shared_mmsi_days(extract_position_fixes(reports), config)
        .select("mmsi")
        .distinct()
    )


def _find_link_candidates(
    ends: DataFrame, starts: DataFrame, max_gap_s: int, config: SearchConfig
) -> DataFrame:
    """Pair each end point with the later start points near its dead-reckoning path.

    Searching in steps along that path covers a much smaller area than the vessel's full reachable radius.
    """
    half_step_s = max(max_gap_s // _MAX_SEARCH_STEPS, LINK_GAPS_S[0]) // 2
    bounds = ProximityBounds(
        half_step_s * config.max_km_per_s + max_gap_s * _DRIFT_KM_PER_S + _NOISE_KM,
        half_step_s,
    )
    latitude, longitude = apply_offset(
        "lat1", "lon1", Vector.of("velocity1").times("ahead_s")
    )
    probes = ends.withColumn(
        "ahead_s",
        F.explode(F.lit(list(range(half_step_s, max_gap_s, 2 * half_step_s)))),
    )
    probes = probes.withColumns(
        {
            "end": F.struct("lat1", "lon1", "clock1"),
            "lat1": F.coalesce(latitude, "lat1"),
            "lon1": F.coalesce(longitude, "lon1"),
            "clock1": F.col("clock1") + F.col("ahead_s"),
        }
    )
    return join_nearby(
        probes, starts, bounds, F.col("clock2") > F.col("end.clock1"), scope=["mmsi"]
    )


def _filter_plausible_links(
    pairs: DataFrame, elapsed_s: Column, displacement: Vector
) -> DataFrame:
    """Keep the report pairs that could come from the same vessel, adding their ``velocity_gap`` and link ``cost``."""
    expected_displacement = (
        Vector.of("leaving").plus(Vector.of("arriving")).times(elapsed_s / 2)
    )
    same_name = F.col("name1") == F.col("name2")
    max_error_km = (
        F.when(~same_name, 0.0).otherwise(F.abs(elapsed_s) * _DRIFT_KM_PER_S)
        + _NOISE_KM
    )
    change_penalty = F.col("velocity_gap") * _VELOCITY_CHANGE_S + F.when(
        ~same_name, _NAME_CHANGE_KM
    ).otherwise(0.0)
    return (
        pairs.withColumn("leaving", F.coalesce("velocity1", "velocity2"))
        .withColumn("arriving", F.coalesce("velocity2", "velocity1"))
        .withColumn(
            "miss_km",
            F.coalesce(
                displacement.minus(expected_displacement).length(),
                displacement.length(),
            ),
        )
        .filter(same_name | (F.col("miss_km") <= max_error_km))
        .withColumn(
            "velocity_gap",
            F.coalesce(
                Vector.of("leaving").minus(Vector.of("arriving")).length(), F.lit(0.0)
            ),
        )
        .withColumn(
            "cost",
            F.col("miss_km") + F.abs(elapsed_s) * _COST_KM_PER_S + change_penalty,
        )
    )


def _link_mutual_best_matches(
    ends: DataFrame, starts: DataFrame, max_gap_s: int, config: SearchConfig
) -> DataFrame:
    """Link reports (``node1``) to later ones (``node2``) where each is the other's lowest-cost plausible match."""
    elapsed_s = F.col("clock2") - F.col("end.clock1")
    displacement = offset_km("end.lat1", "end.lon1", "lat2", "lon2")
    candidates = _filter_plausible_links(
        _find_link_candidates(ends, starts, max_gap_s, config), elapsed_s, displacement
    )
    candidates = materialize(candidates.select("node1", "node2", "cost"))

    def select_best_matches(key_col: str, match_col: str) -> DataFrame:
        return candidates.groupBy(key_col).agg(
            F.min(F.struct("cost", match_col))[match_col].alias(match_col)
        )

    return materialize(
        select_best_matches("node1", "node2").join(
            select_best_matches("node2", "node1"), ["node1", "node2"]
        )
    )


def _names_compatible() -> Column:
    return is_false_or_null(F.col("name1") != F.col("name2"))


def _find_coincident_fragments(points: DataFrame, config: SearchConfig) -> DataFrame:
    """Find pairs of fragments from the same vessel: those that coincide at both ends of their time overlap.

    Links are one-to-one and go forward in time, so a report skipped by a link starts a parallel fragment.
    Each fragment endpoint joins only the best-matching larger fragment, so a tiny fragment cannot merge two vessels.
    """
    point = F.struct("clock", *points.drop("clock", "fragment").columns)
    fragment_cols = ["fragment1", "fragment2"]
    fragments = points.groupBy("fragment").agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.count("*")
    )
    fragments = materialize(fragments.toDF("fragment", "first", "last", "size"))
    endpoints = fragments.select(
        "fragment", F.posexplode(F.array("first", "last")).alias("tip", "point")
    )
    endpoints = as_pair_side(
        endpoints.select("fragment", "tip", "point.*"), 1, ["mmsi"]
    )

    bounds = ProximityBounds(
        LINK_GAPS_S[0] * config.max_km_per_s + _NOISE_KM, LINK_GAPS_S[0]
    )
    may_coincide = (F.col("fragment1") != F.col("fragment2")) & _names_compatible()
    nearby_pairs = join_nearby(
        endpoints,
        as_pair_side(points, 2, ["mmsi"]),
        bounds,
        may_coincide,
        scope=["mmsi"],
    )
    matches = _filter_plausible_links(
        nearby_pairs,
        F.col("clock2") - F.col("clock1"),
        offset_km("lat1", "lon1", "lat2", "lon2"),
    )
    matches = matches.filter(
        (F.col("miss_km") <= _SAME_PLACE_KM)
        & (F.col("velocity_gap") <= _SAME_VELOCITY_KM_PER_S)
    )
    matches = matches.groupBy(*fragment_cols, "tip1", "clock1").agg(
        F.min("cost").alias("cost")
    )
    for side in (1, 2):
        spans = fragments.select(
            "fragment", "first", "last", F.struct("size", "fragment").alias("rank")
        )
        matches = matches.join(as_pair_side(spans, side), f"fragment{side}")

    is_overlap_start = (F.col("tip1") == 0) & (F.col("clock1") >= F.col("first2.clock"))
    is_overlap_end = (F.col("tip1") == 1) & (F.col("clock1") <= F.col("last2.clock"))
    smaller, larger = (
        select_fn("rank1", "rank2")["fragment"] for select_fn in (F.least, F.greatest)
    )
    return (
        matches.filter(is_overlap_start | is_overlap_end)
        .groupBy(smaller.alias("smaller"), larger.alias("larger"))
        .agg(
            (F.bool_or(is_overlap_start) & F.bool_or(is_overlap_end)).alias("coincide"),
            F.collect_set(F.when(F.col("fragment1") == smaller, F.col("tip1"))).alias(
                "tips"
            ),
            F.avg("cost").alias("cost"),
        )
        .filter("coincide")
        .withColumn("tip", F.explode_outer("tips"))
        .groupBy("smaller", "tip")
        .agg(F.min(F.struct("cost", "larger"))["larger"].alias("larger"))
        .drop("tip")
    )


def _with_segment(reports: DataFrame, config: SearchConfig) -> DataFrame:
    """Add a normalised ``name`` to each deduplicated report, and the connected ``component`` ID of its segment."""
    nodes = with_node_id(
        reports.withColumn("name", F.nullif(tidy_name("vessel_name"), F.lit(""))),
        *_REPORT_KEY,
    )
    has_velocity = is_course_known("cog") & F.col("sog").between(
        0, config.rules.max_knots
    )
    motion_cols = [
        "mmsi",
        "name",
        "latitude",
        "longitude",
        epoch_s("reported_at").alias("clock"),
        F.when(has_velocity, velocity_km_per_s("sog", "cog").as_struct()).alias(
            "velocity"
        ),
    ]
    ends, starts = (
        as_pair_side(nodes.select("node", *motion_cols), side, ["mmsi"])
        for side in (1, 2)
    )
    links = _link_mutual_best_matches(ends, starts, LINK_GAPS_S[0], config)
    for max_gap_s in LINK_GAPS_S[1:]:
        unmatched_ends = ends.join(links, "node1", "left_anti")
        unmatched_starts = starts.join(links, "node2", "left_anti")
        links = links.unionByName(
            _link_mutual_best_matches(
                unmatched_ends, materialize(unmatched_starts), max_gap_s, config
            )
        )
    is_near_duplicate = (
        (F.col("node1") < F.col("node2"))
        & holds(F.col("velocity1") == F.col("velocity2"))
        & _names_compatible()
    )
    near_duplicates = join_nearby(
        ends, starts, ProximityBounds(_SAME_PLACE_KM), is_near_duplicate, scope=["mmsi"]
    )
    links = links.unionByName(near_duplicates.select("node1", "node2"))

    fragment_rows = materialize(
        with_component(nodes, links)
        .drop("node")
        .withColumnRenamed("component", "fragment")
    )
    coincident_pairs = _find_coincident_fragments(
        fragment_rows.select("fragment", *motion_cols), config
    )
    return with_component(
        fragment_rows.withColumnRenamed("fragment", "node"), coincident_pairs
    )


def split_identifiers(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate reports with a valid position and assign each its vessel's ``track_id`` and a ``segment_id``.

    A segment ends at a reporting gap longer than the last of ``LINK_GAPS_S``; a position jump forms its own
    segment. ``track_id`` is null for noise. Both IDs are hashes of the data, so they are deterministic across runs.
    """
    value_cols = reports.drop(*_REPORT_KEY).columns
    deduplicated = (
        reports.filter(has_valid_position())
        .groupBy(*_REPORT_KEY)
        .agg(F.min(nulls_last_key(*value_cols)).alias("least"))
        .select(*_REPORT_KEY, *extract_struct_fields("least", *value_cols))
    )
    segment_rows = materialize(_with_segment(deduplicated, config))

    # Treat (mmsi, name) as a composite identifier and check whether it also shows position jumps.
    named_rows = segment_rows.dropna(subset="name").withColumn(
        "mmsi", F.xxhash64("mmsi", "name")
    )
    shared_names = (
        find_shared_identifiers(named_rows, config)
        .toDF("name_id")
        .withColumn("is_shared", F.lit(True))
    )
    most_common_name = F.max(F.when(F.isnotnull("name"), F.struct("count", "name")))[
        "name"
    ]
    segments = (
        segment_rows.groupBy("component", "mmsi", "name")
        .agg(
            F.count("*").alias("count"),
            F.min(F.xxhash64(*_REPORT_KEY)).alias("segment_id"),
        )
        .groupBy("component", "mmsi")
        .agg(
            F.min("segment_id").alias("segment_id"),
            F.when(F.sum("count") >= MIN_TRACK_REPORTS, F.min("segment_id")).alias(
                "own_id"
            ),
            F.when(
                most_common_name.isNotNull(), F.xxhash64("mmsi", most_common_name)
            ).alias("name_id"),
        )
        .join(shared_names, "name_id", "left")
        .withColumn(
            "track_id",
            F.coalesce(F.when(F.isnull("is_shared"), F.col("name_id")), "own_id"),
        )
    )
    return segment_rows.join(segments, ["component", "mmsi"]).select(
        "mmsi", "track_id", "segment_id", *POSITION_COLUMNS, *value_cols
    )


def find_shared_identifier_episodes(
    reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find encounter episodes in which one or both vessels use a shared identifier.

    When interleaved, these vessels' reports look like position jumps and are dropped during cleaning. Here each
    separated track is treated as its own vessel, and noise is excluded. Pair sides are ordered by identifier, then
    by track; ``track_id1`` and ``track_id2`` are null for a vessel whose identifier is not shared.
    """
    shared_ids = find_shared_identifiers(reports, config)
    moving_reports = filter_moving_in_area(reports, config).select(
        "mmsi", *TRACK_VALUE_COLUMNS
    )
    separated = split_identifiers(
        moving_reports.join(shared_ids, "mmsi", "left_semi"), config
    ).dropna(subset="track_id")
    combined = separated.unionByName(
        moving_reports.join(shared_ids, "mmsi", "left_anti"), allowMissingColumns=True
    )
    # The search accepts any orderable type as an identifier, so a struct works as a composite key.
    tracks = materialize(
        clean(
            combined.select(
                F.struct("mmsi", "track_id").alias("mmsi"), *TRACK_VALUE_COLUMNS
            ),
            config,
        )
    )
    episodes = summarise_episodes(
        with_episode(ping_pairs(tracks, config, across_cells=True))
    )
    id_cols = [
        F.col(f"mmsi{side}.{name}").alias(f"{name}{side}")
        for side in (1, 2)
        for name in ("mmsi", "track_id")
    ]
    return episodes.select(*id_cols, *episodes.drop(*PAIR_KEY).columns).dropna(
        "all", subset=["track_id1", "track_id2"]
    )
