"""Tests for stored table state after incremental, repeated and interrupted loads."""

import shutil
from collections import defaultdict

import pytest

from crosswake import CollisionSearch
from crosswake.jobs import merge, register, track_updates
from crosswake.jobs.event_updates import EVENTS, PAIR_DAYS, PING_PAIRS, update_events
from crosswake.jobs.track_updates import TRACKS, update_tracks
from crosswake.sources.folders import Folder
from crosswake.sources.replay import loads
from crosswake.sources.store import Snapshot, TableStore
from tests.expected import assert_same_rows
from tests.rows import (
    DAY,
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


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def interrupt_before_publish(monkeypatch, job, *args):
    """Interrupt a job after it writes its data but before it publishes the commit."""

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        job(*args)


def test_loads_are_ordered_by_received_at_with_nulls_last(spark):
    rows = [report(A, -seconds, received_at=at(seconds)) for seconds in range(30)] + [
        report(A, 0, received_at=None)
    ]
    ordered_loads = loads(table(spark, rows)).values()
    received_offsets = [
        [to_offset_seconds(row["received_at"]) for row in collect_sorted_rows(load_df)]
        for load_df in ordered_loads
    ]
    assert all(received_offsets) and sum(received_offsets, []) == [*range(30), None]


def test_late_reports_remove_and_restore_first_row_of_next_day(spark, store):
    def load_and_get_offsets(load_id, *rows):
        update_tracks(store, load_id, table(spark, rows))
        return [
            to_offset_seconds(row["reported_at"])
            for row in collect_sorted_rows(store.read(TRACKS), "reported_at")
        ]

    assert load_and_get_offsets(
        "1", report(A, -100), report(A, 5), report(A, 40), report(A, DAY)
    ) == [-100, 5, 40, DAY]
    last_day_partitions = store.snapshot().folders(TRACKS, ["2024-03-11"])
    assert load_and_get_offsets("2", report(A, -50, 20)) == [-100, 40, DAY]
    assert load_and_get_offsets("3", report(A, -10), report(A, 35)) == [
        -100,
        5,
        35,
        DAY,
    ]
    assert store.snapshot().folders(TRACKS, ["2024-03-11"]) == last_day_partitions

    all_partitions = store.snapshot().folders(TRACKS)
    load_and_get_offsets("2 under another name", report(A, -50, 20))
    assert store.snapshot().folders(TRACKS) == all_partitions


def test_events_are_inserted_updated_deleted_and_restored(spark, store):
    encounter = collision(A, B, 0)
    unrelated_encounter = collision(C, D, 5 * DAY)
    second_encounter = [report(A, 2 * DAY), report(B, 2 * DAY)]
    steps = [
        (
            [row for row in encounter if row["reported_at"] <= at(0)]
            + unrelated_encounter,
            2,
        ),
        ([row for row in encounter if row["reported_at"] > at(0)], 2),
        (second_encounter, 1),
        ([report(B, 2 * DAY - 40, 20)], 2),
    ]
    loaded_rows = []
    for load_index, (rows, n_events) in enumerate(steps):
        loaded_rows += rows
        update_events(store, str(load_index), table(spark, rows))
        assert store.read(EVENTS).count() == n_events
        assert_same_rows(
            store.read(EVENTS), CollisionSearch.of(table(spark, loaded_rows)).events
        )


def test_load_prunes_historical_partitions_except_for_index(spark, store, monkeypatch):
    history = [
        row
        for day in range(4)
        for row in collision(C + 10 * day, D + 10 * day, day * DAY)
    ]
    update_events(
        store,
        "history",
        table(spark, history + collision(A, B, 1.5 * DAY) + collision(A, B, 2.5 * DAY)),
    )
    partitions_read = defaultdict(set)

    def spy_read(snapshot, stored_table, days=None, original_read=Snapshot.read):
        partitions_read[stored_table.name] |= {
            folder[-10:]
            for folder in snapshot.folders(stored_table, days)
            if stored_table.day_of
        }
        return original_read(snapshot, stored_table, days)

    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "read", spy_read)
        update_events(
            store,
            "today",
            table(spark, collision(A, B, 9.5 * DAY) + collision(A, C, 9.6 * DAY)),
        )
    assert len(partitions_read.pop(PAIR_DAYS.name)) > 4 and set().union(
        *partitions_read.values()
    ) == {"2024-03-19"}
    assert [
        row["mmsi2"]
        for row in collect_sorted_rows(store.read(EVENTS))
        if row["mmsi1"] == A
    ] == [C]


def test_new_partitions_are_written_without_diffing(spark, store, monkeypatch):
    diffed_row_counts = []

    def spy_difference(before, after, original_difference=track_updates.difference):
        diffed_row_counts.append(after.count())
        return original_difference(before, after)

    monkeypatch.setattr(track_updates, "difference", spy_difference)
    encounters = [collision(A, B, 0.5 * DAY), collision(C, D, 1.5 * DAY)]
    for load_index, rows in enumerate(encounters):
        update_events(store, str(load_index), table(spark, rows))
    assert set(diffed_row_counts) == {0}
    assert_same_rows(
        store.read(EVENTS), CollisionSearch.of(table(spark, sum(encounters, []))).events
    )


@pytest.mark.parametrize("order", [(True, False), (False, True)])
def test_new_and_stored_reports_are_paired_across_midnight(spark, store, order):
    rows = collision(A, B, 0)
    for before_midnight in order:
        update_events(
            store,
            str(before_midnight),
            table(
                spark,
                [r for r in rows if (r["reported_at"] < at(0)) == before_midnight],
            ),
        )
    search = CollisionSearch.of(table(spark, rows))
    assert store.read(EVENTS).count() == 1
    for stored_table, expected_df in (
        (TRACKS, search.tracks),
        (PING_PAIRS, search.ping_pairs),
        (EVENTS, search.events),
    ):
        assert_same_rows(store.read(stored_table), expected_df)


def test_register_is_independent_of_load_order(spark, store):
    newer = {"mmsi": A, "sent_at": at(10), "vessel_name": "", "length_m": 80}
    older = {
        "mmsi": A,
        "sent_at": at(0),
        "vessel_name": "OLD",
        "callsign": "X1",
        "length_m": 99,
    }
    for load_index, notice in enumerate(
        [newer, older, {**newer, "length_m": 70}, {"mmsi": B}]
    ):
        register.update_register(
            store, str(load_index), table(spark, [notice], "vessel_notices")
        )
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(register.read_register(store))
    ] == [(A, "", "X1", None, 80, None, None, None, at(0), at(10))]


def test_seed_archive_fails_after_merge(spark, store):
    merge.merge_reports(
        store,
        "early",
        table(spark, [report(A, 0)]).withColumnRenamed("destination", "file_name"),
    )
    with pytest.raises(ValueError, match="already holds"):
        merge.seed_archive(store, table(spark, [report(A, 0)]))
