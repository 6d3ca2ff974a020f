"""Incrementally update collision events so that they match a full recompute over all loaded reports.

Changes propagate downstream: changed track rows determine which grid cells and time buckets to re-pair, and changed
ping pairs determine which vessel pairs to rescore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import grid_cells
from crosswake.functions.times import (
    DAY_S,
    buckets_covering,
    seconds_between,
    time_bucket,
)
from crosswake.jobs.track_updates import TRACKS, refresh_tracks, apply_changes
from crosswake.operators.changes import difference
from crosswake.operators.events import build_events
from crosswake.operators.joins import prepare_lookup_table
from crosswake.operators.pairing import PAIR_KEY, ping_pairs
from crosswake.operators.scoring import qualifies, score
from crosswake.sources.scratch import materialize
from crosswake.sources.store import (
    LoadTransaction,
    Table,
    TableStore,
    collect_distinct_days,
    is_on_days,
)

PING_PAIR_SCHEMA = (
    "mmsi1 bigint, mmsi2 bigint, time1 timestamp, time2 timestamp, lat1 double, lon1 double, lat2 double, "
    "lon2 double, sog1 double, sog2 double, cog1 double, cog2 double, name1 string, name2 string, dist_km double"
)
EVENT_SCHEMA = (
    "mmsi1 bigint, mmsi2 bigint, name1 string, name2 string, collision_time timestamp, lat double, lon double, "
    "distance_km double, confidence_hits bigint, num_minima bigint, time_span_s bigint, collision_score double"
)
PING_PAIRS = Table("ping_pairs", PING_PAIR_SCHEMA, (*PAIR_KEY, "time1"), "time1")
EVENTS = Table("collision_events", EVENT_SCHEMA, PAIR_KEY, "collision_time")
# An index of ``PING_PAIRS``: the first and last encounter time per vessel pair and day.
PAIR_DAYS = Table(
    "pair_days",
    "mmsi1 bigint, mmsi2 bigint, first_at timestamp, last_at timestamp",
    day_of="first_at",
)

_CELL_BUCKET_KEY = ["lat_cell", "lon_cell", "bucket"]
# Stored tracks are fetched in coarser time buckets of this length to keep the set of join keys small.
_FETCH_S = 600


def _refresh_ping_pairs(
    load: LoadTransaction,
    track_changes: DataFrame,
    existing_days: set[str],
    config: SearchConfig,
) -> DataFrame:
    """Recompute ping pairs around changed track rows and return the changes applied to ``PING_PAIRS``.

    A change affects pairs whose first report is in its cell and within one bucket; their second reports are within two.
    This lookup is only needed for ``existing_days``, which had tracks before this load. On other days every row is new.
    """

    def get_neighbour_keys(n_buckets: int) -> DataFrame:
        bucket_range = F.sequence(
            F.col("time_bucket") - n_buckets, F.col("time_bucket") + n_buckets
        )
        return track_changes.select(
            *grid_cells(config.cell_deg), F.explode(bucket_range).alias("bucket")
        )

    def filter_by_keys(
        keys: DataFrame,
        width_s: int,
        df: DataFrame,
        time_col: str,
        lat_col: str,
        lon_col: str,
    ) -> DataFrame:
        bucket = time_bucket(time_col, width_s).alias("bucket")
        keyed = df.select("*", *grid_cells(config.cell_deg, lat_col, lon_col), bucket)
        return keyed.join(keys, _CELL_BUCKET_KEY, "left_semi").drop(*_CELL_BUCKET_KEY)

    bucket_start = F.timestamp_seconds(F.col("bucket") * config.bucket_s)
    days = collect_distinct_days(get_neighbour_keys(2), bucket_start)
    overlapping_days = days & existing_days
    affected_keys, fetch_keys = (
        get_neighbour_keys(n_buckets).filter(is_on_days(bucket_start, overlapping_days))
        for n_buckets in (1, 2)
    )
    fetch_keys = prepare_lookup_table(
        fetch_keys.withColumn("bucket", time_bucket(bucket_start, _FETCH_S)).distinct()
    )
    nearby_tracks = materialize(
        filter_by_keys(
            fetch_keys,
            _FETCH_S,
            load.read(TRACKS, overlapping_days),
            "reported_at",
            "latitude",
            "longitude",
        )
    )
    pairs = materialize(
        ping_pairs(
            load.read(TRACKS, days - overlapping_days).unionByName(nearby_tracks),
            config,
        )
    )

    is_existing_day = is_on_days("time1", overlapping_days)
    before, after = (
        filter_by_keys(affected_keys, config.bucket_s, df, "time1", "lat1", "lon1")
        for df in (
            load.read(PING_PAIRS, overlapping_days),
            pairs.filter(is_existing_day),
        )
    )
    return apply_changes(
        load, PING_PAIRS, before, after, pairs.filter(~is_existing_day)
    )


def _find_short_duration_pairs(pair_days: DataFrame, config: SearchConfig) -> DataFrame:
    """Return vessel pairs whose encounters span at most ``max_span_s`` overall, with one row per ``day`` spanned."""
    return (
        pair_days.groupBy(*PAIR_KEY)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .filter(seconds_between("first_at", "last_at") <= config.gates.max_span_s)
        .select(
            *PAIR_KEY,
            F.explode(buckets_covering("first_at", "last_at", DAY_S)).alias("day"),
        )
    )


def _refresh_events(
    load: LoadTransaction, pair_changes: DataFrame, config: SearchConfig
) -> None:
    """Rescore the changed vessel pairs and update ``EVENTS``.

    An encounter on any other day, however old, can disqualify a pair. ``PAIR_DAYS`` is enough to check this, so ping
    pairs and events are read only for the days of vessel pairs within the duration limit before or after this load.
    """
    join_keys = list(PAIR_KEY)
    changed_days = collect_distinct_days(pair_changes, "time1")
    if not changed_days:
        return
    changed_pairs = prepare_lookup_table(pair_changes.select(join_keys).distinct())
    old_candidates = _find_short_duration_pairs(
        load.read(PAIR_DAYS).join(changed_pairs, join_keys, "left_semi"), config
    )
    by_day = load.read(PING_PAIRS, changed_days).groupBy(
        *join_keys, time_bucket("time1", DAY_S)
    )
    load.replace(
        PAIR_DAYS,
        by_day.agg(F.min("time1").alias("first_at"), F.max("time1").alias("last_at")),
        changed_days,
    )
    new_candidates = _find_short_duration_pairs(
        load.read(PAIR_DAYS).join(changed_pairs, join_keys, "left_semi"), config
    )

    flagged = old_candidates.withColumn("is_brief", F.lit(False)).unionByName(
        new_candidates.withColumn("is_brief", F.lit(True))
    )
    candidates = prepare_lookup_table(flagged)
    days = collect_distinct_days(candidates, F.timestamp_seconds(F.col("day") * DAY_S))
    before = load.read(EVENTS, days).join(candidates, join_keys, "left_semi")
    candidate_ping_pairs = load.read(PING_PAIRS, days).join(
        candidates.filter("is_brief"), join_keys, "left_semi"
    )
    after = build_events(score(candidate_ping_pairs, config).filter(qualifies(config)))
    load.apply_changes(EVENTS, materialize(difference(before, after)))


def update_events(
    store: TableStore,
    load_id: str,
    reports: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
) -> None:
    """Apply one load of raw reports to ``TRACKS`` and insert, update or delete the affected rows in ``EVENTS``."""

    def update(load: LoadTransaction) -> None:
        existing_days = load.days(TRACKS)
        track_changes = refresh_tracks(load, reports, config)
        _refresh_events(
            load,
            _refresh_ping_pairs(load, track_changes, existing_days, config),
            config,
        )

    store.load_once(load_id, update)
