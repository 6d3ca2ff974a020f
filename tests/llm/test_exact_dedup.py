"""Tests for exact deduplication within a load and against earlier loads."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from crosswake.llm.definitions import EXACT_DUPLICATES_SQL
from crosswake.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
    text_digest,
)
from crosswake.llm.queries import exact_copies
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    frame,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, corpus_dir, corpus_db):
    assert_same_rows(
        exact_copies(spark, corpus_dir),
        corpus_db.sql(EXACT_DUPLICATES_SQL).to_arrow_table(),
    )


def test_keeps_longest_text_then_lowest_id_for_edge_case_rows(spark):
    rows = [
        (1, "ab"),
        (3, "a\x0bb"),
        (2, "a b"),
        (4, "a b"),
        (5, None),
        (6, ""),
        (7, "\r\n"),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (9, LONG_TEXT),
        (9, LONG_TEXT + "!"),
    ]
    documents = with_conflicting_columns(frame(spark, rows))
    marked = mark_exact_duplicates(documents, DigestIndex.temporary(spark))
    assert collect_sorted_tuples(marked, *DEDUP_COLUMNS) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 1, True),
        (9, 9, 1, True),
        (None, 8, 3, False),
        (None, None, 1, True),
    ]
    assert marked.filter("doc_id = 3").first().digest == hashlib.sha256(b"ab").digest()

    deduplicated = drop_exact_duplicates(documents, DigestIndex.temporary(spark))
    assert deduplicated.columns == documents.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (2, 4, 7, 8, 9, 9, None)
    ]


def test_earlier_loads_take_precedence_and_reloads_are_idempotent(spark, tmp_path):
    initial_index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    mark_exact_duplicates(
        frame(spark, [(n, f"text {n}") for n in range(10, 40)]), initial_index
    )
    spark.sql(f"DROP TABLE {initial_index.table}")

    reopened_index = DigestIndex(spark, str(tmp_path), n_buckets=7)
    second_load = frame(spark, [(1, "text   10"), (2, "new"), (3, "n e w")])
    for _ in range(2):
        marked = mark_exact_duplicates(second_load, reopened_index)
        assert collect_sorted_tuples(marked, *DEDUP_COLUMNS) == [
            (1, 10, 1, False),
            (2, 3, 2, False),
            (3, 3, 2, True),
        ]
        assert (reopened_index.n_buckets, reopened_index.entries().count()) == (3, 31)

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


@pytest.mark.parametrize(("n_buckets", "n_files"), [(None, 2), (5, 5)])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_entries(
    spark, tmp_path, n_buckets, n_files
):
    index = DigestIndex(spark, str(tmp_path / "old"), n_buckets=2)
    for start_id in (0, 40, 80):
        documents = spark.range(start_id, start_id + 50).selectExpr(
            "id AS keep_id", "string(id) AS text"
        )
        index.add(documents.withColumn("digest", text_digest("text")))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "new"), n_buckets)

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("new/*.parquet")
    ]
    assert len(digests_per_file) == n_files and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert (
        collect_sorted_tuples(compacted_index.entries(), "*")
        == collect_sorted_tuples(index.entries(), "*")
        and sum(map(len, digests_per_file)) == 130
    )


def test_sort_merge_join_does_not_shuffle_index(spark, tmp_path, capsys):
    documents = frame(spark, [(n, f"text {n}") for n in range(20)])
    index = DigestIndex(spark, str(tmp_path))
    mark_exact_duplicates(documents, index)
    index.unseen(documents.select(text_digest("text").alias("digest"))).explain()
    plan = capsys.readouterr().out
    assert (
        re.search("SortMergeJoin .* LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_skewed_duplicate_group(spark):
    documents = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, string(id), 'same') AS text"
    )
    marked = mark_exact_duplicates(documents, DigestIndex.temporary(spark))
    assert collect_sorted_tuples(marked.groupBy("group_size", "kept").count(), "*") == [
        (1, True, 1_000),
        (2_000, False, 1_999),
        (2_000, True, 1),
    ]
