"""Incrementally update clean tracks so that they match a full recompute, however late a report arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.times import DAY_S, time_bucket
from crosswake.operators.changes import difference
from crosswake.operators.cleaning import (
    clean_seconds,
    get_latest_summaries,
    merge_second_summaries,
    summarise_seconds,
)
from crosswake.operators.filters import filter_moving_in_area
from crosswake.operators.joins import broadcast_if_small
from crosswake.sources.scratch import materialize
from crosswake.sources.store import (
    LoadTransaction,
    Table,
    TableStore,
    calendar_order,
    collect_distinct_days,
    is_on_days,
)

_POSITION_SCHEMA = "reported_at timestamp, latitude double, longitude double"
_TRACK_VALUES_SCHEMA = f"{_POSITION_SCHEMA}, sog double, cog double, vessel_name string"
_SUMMARY_SCHEMA = f"second bigint, first struct<{_TRACK_VALUES_SCHEMA}>, last struct<{_POSITION_SCHEMA}>"
SECONDS_SCHEMA = f"mmsi bigint, {_SUMMARY_SCHEMA}"

TRACKS = Table(
    "clean_tracks",
    f"mmsi bigint, time_bucket bigint, {_TRACK_VALUES_SCHEMA}",
    key=("mmsi", "time_bucket"),
    day_of="reported_at",
    sorted_by=("mmsi", "time_bucket"),
)
# Per-second cleaning inputs from every load, retained because a late report can restore one that was dropped.
SECONDS = Table(
    "report_seconds",
    SECONDS_SCHEMA,
    day_of="first.reported_at",
    sorted_by=("mmsi", "second"),
)
# DAY_BORDERS holds each vessel's last summary of each day and of its previous active day; LAST_SECONDS holds its
# latest overall. Together they give a vessel's position before any day without scanning earlier partitions.
DAY_BORDERS = Table(
    "day_borders",
    f"mmsi bigint, closing struct<{_SUMMARY_SCHEMA}>, carried struct<{_SUMMARY_SCHEMA}>",
    day_of="closing.first.reported_at",
)
LAST_SECONDS = Table("last_seconds", SECONDS_SCHEMA)

_VESSEL_DAY_KEY = ["mmsi", "day"]


def _with_day(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn("day", time_bucket(time, DAY_S))


def _read_day_end_states(load: LoadTransaction, incoming_days: set[str]) -> DataFrame:
    """Read end-of-day states from the load's first day onwards, plus each vessel's last state before that day."""
    first_day = min(incoming_days, key=calendar_order, default=None)
    days = [
        day
        for day in load.days(DAY_BORDERS)
        if first_day and calendar_order(day) >= calendar_order(first_day)
    ]
    end_states = load.read(DAY_BORDERS, days).select(
        "mmsi", F.inline(F.array_compact(F.array("closing", "carried")))
    )
    return end_states.unionByName(load.read(LAST_SECONDS))


def _find_stale_days(end_states: DataFrame, new_summaries: DataFrame) -> DataFrame:
    """Return the vessel days to reprocess: those with new reports, and the vessel's next active day after each.

    ``closing`` is the day's last per-second summary, and ``carried`` is that of the vessel's previous active day.
    """
    new_states = get_latest_summaries(
        _with_day(new_summaries, "first.reported_at"), _VESSEL_DAY_KEY
    )
    old_states = _with_day(end_states, "first.reported_at").join(
        new_states, "mmsi", "left_semi"
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("day")
    return (
        new_states.withColumn("is_new", F.lit(True))
        .unionByName(old_states.withColumn("is_new", F.lit(False)))
        .groupBy(*_VESSEL_DAY_KEY)
        .agg(
            F.max(F.struct("second", "last", "first")).alias("closing"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumns(
            {
                "carried": F.lag("closing").over(vessel_window),
                "follows_new": F.lag("is_new").over(vessel_window),
            }
        )
        .filter(F.col("is_new") | F.col("follows_new"))
    )


def _clean_days(
    seconds: DataFrame, stale_days: DataFrame, config: SearchConfig
) -> DataFrame:
    """Rebuild the clean tracks for ``stale_days``, given all their per-second summaries."""

    def with_carried_flag(rows: DataFrame, is_carried: bool) -> DataFrame:
        return rows.withColumn(
            "first", F.col("first").withField("is_carried", F.lit(is_carried))
        )

    # A carried-over summary appears twice if its own day is stale. Merging keeps the minimum, the unflagged copy.
    carried = stale_days.filter(F.isnotnull("carried")).select("mmsi", "carried.*")
    merged = merge_second_summaries(
        with_carried_flag(seconds, False).unionByName(with_carried_flag(carried, True))
    )
    return clean_seconds(merged, config).filter(~F.col("is_carried")).drop("is_carried")


def apply_changes(
    load: LoadTransaction,
    table: Table,
    before: DataFrame,
    after: DataFrame,
    new_rows: DataFrame,
) -> DataFrame:
    """Apply the diff between ``before`` and ``after`` to a table, append ``new_rows``, and return all changes.

    ``new_rows`` belong to new day partitions, so they need no diff. The caller should materialize them.
    """
    changes = materialize(difference(before, after))
    load.apply_changes(table, changes)
    if not new_rows.isEmpty():
        load.append(table, new_rows)
    return changes.unionByName(new_rows.withColumn("is_removed", F.lit(False)))


def refresh_tracks(
    load: LoadTransaction, reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge new reports into ``TRACKS`` and return the resulting changes in ``difference`` format."""
    if load.folders(SECONDS) and not load.folders(DAY_BORDERS):
        raise ValueError(
            f"{load.root.path} was written by version 0.1; load its reports into a new store"
        )
    previous_snapshot = load.so_far()
    appended_seconds = load.append(
        SECONDS, summarise_seconds(filter_moving_in_area(reports, config))
    )
    new_summaries = appended_seconds.read(SECONDS)
    appended_borders = load.append(
        DAY_BORDERS,
        _find_stale_days(
            _read_day_end_states(load, appended_seconds.days(SECONDS)), new_summaries
        ),
    )
    stale_days = appended_borders.read(DAY_BORDERS)
    days = appended_borders.days(DAY_BORDERS)
    end_states = stale_days.select("mmsi", "closing.*").unionByName(
        load.read(LAST_SECONDS)
    )
    load.replace(LAST_SECONDS, get_latest_summaries(end_states, ["mmsi"]))

    overlapping_days = days & previous_snapshot.days(SECONDS)
    stale_keys = _with_day(
        appended_borders.read(DAY_BORDERS, overlapping_days),
        "closing.first.reported_at",
    )
    stale_keys = broadcast_if_small(stale_keys.select(*_VESSEL_DAY_KEY))

    def read_existing_rows(table: Table) -> DataFrame:
        rows = _with_day(previous_snapshot.read(table, overlapping_days), table.day_of)
        return rows.join(stale_keys, _VESSEL_DAY_KEY, "left_semi").drop("day")

    cleaned = materialize(
        _clean_days(
            new_summaries.unionByName(read_existing_rows(SECONDS)), stale_days, config
        )
    )
    is_existing_day = is_on_days("reported_at", overlapping_days)
    return apply_changes(
        load,
        TRACKS,
        read_existing_rows(TRACKS),
        cleaned.filter(is_existing_day),
        cleaned.filter(~is_existing_day),
    )


def update_tracks(
    store: TableStore,
    load_id: str,
    reports: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
) -> None:
    """Apply one load of raw reports to ``TRACKS``. Unchanged day partitions are not rewritten."""
    store.load_once(load_id, lambda load: refresh_tracks(load, reports, config))
