"""Tests that table store loads are atomic and scratch space is always on shared storage."""

from types import SimpleNamespace

import pytest

from crosswake.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
)
from crosswake.sources.store import Table, TableStore
from tests.rows import DAY, at

NOTES_TABLE = Table(
    "notes", "id bigint, time timestamp, note string", key=("id",), day_of="time"
)
FIRST_DAY, SECOND_DAY = "2024-03-10", "2024-03-11"


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    store.load_once("first", add(spark, (1, at(0), "a"), (2, at(DAY), "b")))
    return store


def add(spark, *rows):
    return lambda load: load.append(
        NOTES_TABLE, spark.createDataFrame(rows, NOTES_TABLE.schema)
    )


def notes(store, days=None):
    return "".join(
        sorted(
            note for (note,) in store.read(NOTES_TABLE, days).select("note").collect()
        )
    )


def test_empty_store_returns_empty_table_with_schema(spark, tmp_path):
    empty_df = TableStore(spark, str(tmp_path)).read(NOTES_TABLE)
    assert (empty_df.dtypes, empty_df.count()) == (
        [("id", "bigint"), ("time", "timestamp"), ("note", "string")],
        0,
    )


def test_load_once_is_idempotent(spark, store):
    for index in range(9):
        assert store.load_once(f"idle/{index}", lambda load: None)
    assert not store.load_once("first", add(spark, (3, at(0), "c")))
    assert store.load_once("second", add(spark, (3, at(0), "c")))
    assert (notes(store), notes(store, [FIRST_DAY])) == ("abc", "ac")


def test_interrupted_load_commits_nothing_and_can_be_retried(spark, store):
    def fail_before_commit(load):
        load.replace(
            NOTES_TABLE, spark.createDataFrame([(3, at(0), "c")], NOTES_TABLE.schema)
        )
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.load_once("second", fail_before_commit)
    assert notes(store) == "ab"
    assert len(store.superseded_folders(NOTES_TABLE)) == 1
    store.load_once("second", add(spark, (3, at(0), "c")))
    assert notes(store) == "abc"


def test_concurrent_load_that_commits_last_fails_and_can_be_retried(spark, store):
    with pytest.raises(FileExistsError):
        store.load_once(
            "slow", lambda load: store.load_once("quick", add(spark, (3, at(0), "c")))
        )
    assert store.load_once("slow", add(spark, (4, at(0), "d")))
    assert notes(store) == "abcd"


def test_apply_changes_rewrites_only_affected_partitions_and_can_empty_one(
    spark, store
):
    initial_snapshot = store.snapshot()
    change_rows = [(2, at(DAY), "b", True), (2, at(2 * DAY), "m", False)]
    changes = spark.createDataFrame(
        change_rows, f"{NOTES_TABLE.schema}, is_removed boolean"
    )
    store.load_once("move", lambda load: load.apply_changes(NOTES_TABLE, changes))
    assert (notes(store), notes(store, [SECOND_DAY]), notes(initial_snapshot)) == (
        "am",
        "",
        "ab",
    )
    assert store.snapshot().folders(
        NOTES_TABLE, [FIRST_DAY]
    ) == initial_snapshot.folders(NOTES_TABLE, [FIRST_DAY])
    assert store.superseded_folders(NOTES_TABLE) == initial_snapshot.folders(
        NOTES_TABLE, [SECOND_DAY]
    )


def test_compaction_preserves_rows_in_fewer_folders(spark, store):
    store.load_once("second", add(spark, (3, at(0), "c")))
    store.compact(NOTES_TABLE, [FIRST_DAY])
    assert (notes(store), len(store.snapshot().folders(NOTES_TABLE))) == ("abc", 2)


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark, "test").path.startswith(f"file:{root}/")
    assert materialize(spark.range(3)).count() == 3
    assert spark.sparkContext.getCheckpointDir().startswith(f"file:{root}/")


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_auto_compaction_limits_folder_count_across_many_loads(
    spark, store, monkeypatch
):
    monkeypatch.setattr("crosswake.sources.store.MERGE_AT", 3)
    untouched_folders = store.snapshot().folders(NOTES_TABLE, [SECOND_DAY])
    folder_counts = []
    for batch_id in range(26):
        store.load_once(
            f"batch-{batch_id}", add(spark, (batch_id + 3, at(batch_id), "c"))
        )
        folder_counts.append(len(store.snapshot().folders(NOTES_TABLE, [FIRST_DAY])))
    assert (max(folder_counts), folder_counts[-1], notes(store)) == (
        6,
        1,
        "ab" + "c" * 26,
    )
    assert store.snapshot().folders(NOTES_TABLE, [SECOND_DAY]) == untouched_folders
