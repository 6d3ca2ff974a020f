"""Tests for streaming jobs, which are stopped and restarted between deliveries."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crosswake import CollisionSearch
from crosswake.jobs.track_updates import TRACKS
from crosswake.sources.folders import Folder
from crosswake.sources.store import TableStore
from crosswake.streaming import collisions, ingest, monitoring, replay
from crosswake.streaming.feed import Feed, on_time
from crosswake.streaming.sinks import (
    LATE_REPORTS,
    catch_up,
    load_each_batch,
    load_finalized_batches,
    read_appended,
    running,
)
from tests.expected import assert_same_rows
from tests.rows import (
    DAY,
    HOME,
    A,
    B,
    C,
    D,
    at,
    collision,
    report,
    collect_sorted_rows,
    to_offset_seconds,
    table,
)


def heartbeat(seconds):
    return {"reported_at": at(seconds), "received_at": at(seconds)}


class StreamingJobHarness:
    """Manage the input feed and output directory of one streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.feed = Feed(spark, str(folder / "feed"))
        self.output_dir = str(folder / "output")
        self.store = TableStore(spark, self.output_dir)

    def deliver(self, job, *rows):
        if rows:
            self.feed.publish(table(self.spark, rows).coalesce(1))
        catch_up(job(self.feed.stream(), self.output_dir))

    def appended(self, stored_table, *sort_columns):
        return collect_sorted_rows(
            read_appended(self.spark, self.output_dir, stored_table), *sort_columns
        )


@pytest.fixture
def station(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_file_with_old_modification_time_is_read_after_restart(station, tmp_path):
    station.deliver(ingest.track_latest_positions, report(A, 0))
    backdated_path = tmp_path / "feed" / "copied.parquet"
    pq.write_table(table(station.spark, [report(B, 0)]).toArrow(), backdated_path)
    os.utime(backdated_path, (0, time.time() - 400 * DAY))
    station.deliver(ingest.track_latest_positions)
    assert [
        row["mmsi"]
        for row in collect_sorted_rows(
            station.store.read(ingest.LATEST_POSITIONS), "mmsi"
        )
    ] == [A, B]


def test_deduplicates_across_restarts_and_quarantines_late_rows(station):
    station.deliver(
        ingest.drop_repeats, report(A, 0, cog=0.0), report(B, 600, received_at=at(600))
    )
    station.deliver(
        ingest.drop_repeats,
        report(A, 0, cog=-0.0, received_at=at(600)),
        report(C, 0, received_at=at(600)),
        report(D, 0, received_at=at(600.001)),
    )
    assert [
        row["mmsi"]
        for row in collect_sorted_rows(station.store.read(ingest.MESSAGES), "mmsi")
    ] == [A, B, C]
    assert [row["mmsi"] for row in station.appended(LATE_REPORTS)] == [D]


def test_older_report_does_not_overwrite_latest_position(station):
    station.deliver(
        ingest.track_latest_positions, report(A, 100, sog=None), report(A, 100, sog=7.0)
    )
    station.deliver(
        ingest.track_latest_positions, report(A, -DAY, sog=1.0, received_at=None)
    )
    [row] = collect_sorted_rows(station.store.read(ingest.LATEST_POSITIONS))
    assert (row["reported_at"], row["sog"], row["first_seen_at"], row["n_reports"]) == (
        at(100),
        7.0,
        at(-DAY),
        3,
    )


def test_cleaning_uses_event_time_and_recovers_from_failure_between_commits(
    station, monkeypatch
):
    def read_stored_seconds():
        return [
            to_offset_seconds(row["reported_at"])
            for row in collect_sorted_rows(station.store.read(TRACKS), "reported_at")
        ]

    def publish_then_fail(folder, name, text, original_publish=Folder.publish_text):
        original_publish(folder, name, text)
        if TRACKS.name in text:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        station.deliver(
            collisions.clean_tracks,
            report(A, 0),
            report(A, 60, 50),
            report(A, 700),
            report(A, 760),
        )
    assert read_stored_seconds() == [0]
    station.deliver(
        collisions.clean_tracks,
        report(A, 730, 9, received_at=at(790)),
        report(A, 800),
        heartbeat(2000),
    )
    assert read_stored_seconds() == [0, 800]


def test_encounter_stays_open_across_restart_and_is_emitted_when_closed(spark, station):
    escort_rows = [
        report(mmsi, seconds, 3.0)
        for mmsi in (C, D)
        for seconds in range(-3600, -300, 300)
    ]
    rows = collision(A, B, 0) + escort_rows + collision(C, D, 0, through=(3.0, 0.0))
    station.deliver(collisions.detect_collisions, *rows, heartbeat(610))
    assert station.store.read(collisions.EPISODE_EVENTS).isEmpty()
    open_encounters = collect_sorted_rows(
        station.store.read(collisions.OPEN_ENCOUNTERS), "time1"
    )
    assert {row["mmsi1"] for row in open_encounters} == {A, C} and open_encounters[0][
        "time1"
    ] > at(-2500)

    station.deliver(collisions.detect_collisions, heartbeat(800), heartbeat(1500))
    expected = CollisionSearch.of(table(spark, rows)).episode_events.toArrow()
    assert expected["mmsi1"].to_pylist() == [A]
    assert_same_rows(station.store.read(collisions.EPISODE_EVENTS), expected)
    assert station.store.read(collisions.OPEN_ENCOUNTERS).isEmpty()


def test_proximity_matches_across_restart_and_evicts_expired_state(spark, station):
    early_reports = (
        report(C, 19.999, -0.15),
        report(D, 35, 0.19),
        report(A, 50),
        report(A, 70),
    )
    station.deliver(
        monitoring.alert_proximity, *early_reports, heartbeat(95), heartbeat(697)
    )
    station.feed.publish(
        table(
            spark,
            [
                report(B, 100, 0.1, received_at=at(700)),
                heartbeat(2000),
                heartbeat(3000),
            ],
        )
    )
    with running(
        monitoring.alert_proximity(station.feed.stream(), station.output_dir)
    ) as [query]:
        query.processAllAvailable()
        expected_state_row_counts = [1]  # Only the last heartbeat remains in state.
        assert [
            state.numRowsTotal for state in query.lastProgress.stateOperators
        ] == expected_state_row_counts
    assert station.store.read(monitoring.RECENT_PINGS).isEmpty()
    alerts = [
        tuple(row.values())
        for row in collect_sorted_rows(
            station.store.read(monitoring.PROXIMITY_ALERTS), "minute_start"
        )
    ]
    assert alerts == [
        (A, D, at(0), at(50), pytest.approx(0.19)),
        (A, B, at(60), at(70), pytest.approx(0.1)),
    ]


def test_area_windows_are_written_as_they_close(spark, station):
    areas = table(spark, [(1, "Home", *HOME, 5.0)], "search_areas")

    def deliver_and_read_windows(*rows):
        station.deliver(
            lambda stream, output_dir: monitoring.monitor_areas(
                stream, output_dir, areas
            ),
            *rows
        )
        closed_windows = station.appended(monitoring.AREA_TRAFFIC, "window_start")
        return [
            (to_offset_seconds(row["window_start"]), row["n_reports"], row["n_vessels"])
            for row in closed_windows
        ]

    assert deliver_and_read_windows(report(A, 0), report(A, 0), report(B, 1600)) == [
        (-2700, 2, 1)
    ]
    final_windows = deliver_and_read_windows(
        report(A, 1700), report(C, 1700, 6), heartbeat(DAY)
    )
    assert final_windows == [
        (-2700, 2, 1),
        (-1800, 4, 2),
        (-900, 4, 2),
        (0, 4, 2),
        (900, 2, 2),
    ]


def test_silence_alert_is_emitted_immediately_and_updated_when_reports_resume(station):
    def deliver_and_read_alerts(*rows):
        station.deliver(monitoring.alert_silence, *rows)
        alerts = collect_sorted_rows(station.store.read(monitoring.SILENCE_ALERTS))
        return [
            (row["mmsi"], to_offset_seconds(row["last_heard_at"]), row["silence_s"])
            for row in alerts
        ]

    assert deliver_and_read_alerts(
        report(A, 0), report(B, 0, sog=0.0), report(B, 700, sog=0.0), heartbeat(1400)
    ) == [(A, 0, None)]
    assert deliver_and_read_alerts(report(A, 2 * DAY), heartbeat(3 * DAY)) == [
        (A, 0, 2 * DAY)
    ]


def test_rows_emitted_from_state_are_not_broadcast(spark, station, capsys):
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def explain_self_join(_load, finalized_df, _last_s):
        finalized_df.join(
            finalized_df.toDF("window", "other_mmsi", "other_at"), "window"
        ).explain()

    def job(reports, output_dir):
        grouped_by_minute = on_time(reports).groupBy(
            F.window("event_time", "1 minute"), "mmsi"
        )
        return [
            load_finalized_batches(
                grouped_by_minute.agg(F.max("reported_at").alias("at")),
                output_dir,
                "at",
                explain_self_join,
            )
        ]

    station.deliver(job, report(A, 0), report(B, 0), heartbeat(DAY))
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_replay_batch_count_scales_with_archive_size(spark, station, monkeypatch):
    monkeypatch.setattr(replay, "REPORTS_PER_DELIVERY", 20)
    batch_sizes = []

    def job(reports, output_dir):
        return [
            load_each_batch(
                reports.dropna(subset="mmsi"),
                output_dir,
                lambda _, batch_df: batch_sizes.append(batch_df.count()),
            )
        ]

    replay.replay_reports(
        table(spark, [report(A, seconds) for seconds in range(100)]),
        job,
        station.output_dir,
    )
    assert len(batch_sizes) == 5 and sum(batch_sizes) == 100 and max(batch_sizes) <= 25
