"""Streaming collision detection.

A watermarked aggregation orders the feed: it emits a time bucket only once no more on-time reports can
fall into it. Each micro-batch of finalized buckets is combined with a small amount of state from earlier
batches and run through the same operators as the batch archive job, so both produce the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.times import epoch_s, seconds_between
from crosswake.jobs.event_updates import EVENT_SCHEMA, PING_PAIR_SCHEMA
from crosswake.jobs.track_updates import LAST_SECONDS, TRACKS
from crosswake.operators.cleaning import (
    clean_seconds,
    get_latest_summaries,
    summarise_seconds,
)
from crosswake.operators.episodes import (
    EPISODE_KEY,
    EPISODE_GAP_S,
    episode_events,
    with_episode,
)
from crosswake.operators.filters import passes_search_filters
from crosswake.operators.pairing import match_tracks, keep_nearest_match
from crosswake.sources.scratch import materialize
from crosswake.sources.store import LoadTransaction, Table
from crosswake.streaming.feed import on_time
from crosswake.streaming.sinks import (
    Writers,
    load_finalized_batches,
    write_late_reports,
)

EPISODE_EVENTS = Table("episode_events", f"started_at timestamp, {EVENT_SCHEMA}")

# State carried between batches, in addition to ``LAST_SECONDS``: the latest bucket of tracks and the open encounters.
RECENT_TRACKS = Table("recent_tracks", TRACKS.schema)
OPEN_ENCOUNTERS = Table("open_meetings", PING_PAIR_SCHEMA)


def _aggregate_finalized_seconds(reports: DataFrame, config: SearchConfig) -> DataFrame:
    """Aggregate filtered reports and heartbeats per second, emitting complete buckets in event-time order."""
    filtered_reports = on_time(reports).filter(
        passes_search_filters(config) | F.isnull("mmsi")
    )
    return summarise_seconds(
        filtered_reports, [F.window("event_time", f"{config.bucket_s} seconds")]
    ).drop("window")


def _clean_track_batch(
    load: LoadTransaction, batch: DataFrame, config: SearchConfig
) -> DataFrame:
    """Clean a batch of per-second summaries, resuming from each vessel's latest summary in earlier batches."""
    new_seconds = batch.filter(F.isnotnull("mmsi")).withColumn("is_new", F.lit(True))
    seconds = new_seconds.unionByName(
        load.read(LAST_SECONDS).withColumn("is_new", F.lit(False))
    )
    load.replace(LAST_SECONDS, get_latest_summaries(seconds, ["mmsi"]))
    flagged = seconds.withColumn(
        "first", F.col("first").withField("is_new", F.col("is_new"))
    )
    return clean_seconds(flagged, config).filter("is_new").drop("is_new")


def clean_tracks(
    reports: DataFrame, output_dir: str, config: SearchConfig = DEFAULT_CONFIG
) -> Writers:
    """Append cleaned tracks from on-time reports to ``TRACKS`` and route late reports to a separate table."""

    def append_tracks(load: LoadTransaction, batch: DataFrame, _last_s: int) -> None:
        load.append(TRACKS, _clean_track_batch(load, batch, config))

    tracks_writer = load_finalized_batches(
        _aggregate_finalized_seconds(reports, config),
        output_dir,
        "last.reported_at",
        append_tracks,
    )
    return [tracks_writer, write_late_reports(reports, output_dir)]


def _update_open_encounters(
    load: LoadTransaction, new_tracks: DataFrame, last_bucket: int, config: SearchConfig
) -> None:
    """Extend open encounters with new track rows and score the encounters that have closed."""
    tracks = materialize(new_tracks.unionByName(load.read(RECENT_TRACKS)))
    load.replace(RECENT_TRACKS, tracks.filter(F.col("time_bucket") == last_bucket))

    # Keeping only the nearest match also deduplicates matches found by two batches.
    matches = match_tracks(tracks, config, across_cells=True).unionByName(
        load.read(OPEN_ENCOUNTERS)
    )
    ended_at = F.max("time1").over(Window.partitionBy(*EPISODE_KEY))
    encounters = materialize(
        with_episode(keep_nearest_match(matches)).withColumn("ended_at", ended_at)
    )

    # Rows in the last finalized bucket may still get new matches; earlier rows are fully matched.
    is_closed = epoch_s("ended_at") + EPISODE_GAP_S < last_bucket * config.bucket_s
    load.append(EPISODE_EVENTS, episode_events(encounters.filter(is_closed), config))

    # If an encounter is already too long to qualify, retain just enough rows to show that it exceeds the maximum span.
    should_retain = (
        seconds_between("time1", "ended_at") <= config.gates.max_span_s + EPISODE_GAP_S
    )
    load.replace(OPEN_ENCOUNTERS, encounters.filter(~is_closed & should_retain))


def detect_collisions(
    reports: DataFrame, output_dir: str, config: SearchConfig = DEFAULT_CONFIG
) -> Writers:
    """Detect qualifying encounters in on-time reports and append each to ``EPISODE_EVENTS`` once it closes."""

    def process_batch(load: LoadTransaction, batch: DataFrame, last_s: int) -> None:
        _update_open_encounters(
            load,
            _clean_track_batch(load, batch, config),
            last_s // config.bucket_s,
            config,
        )

    return [
        load_finalized_batches(
            _aggregate_finalized_seconds(reports, config),
            output_dir,
            "last.reported_at",
            process_batch,
        )
    ]
