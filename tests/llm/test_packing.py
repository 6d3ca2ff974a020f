"""Tests for bucket boundary optimality (checked by brute force) and batch packing invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosswake.llm.packing import (
    compute_optimal_buckets,
    pack_batches,
    build_padded_batches,
)
from crosswake.llm.queries import batch_plan, piece_round_trips
from tests.llm.corpus import frame, collect_sorted_tuples, with_conflicting_columns
from tests.rows import setting

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint"


def count_padding_tokens(histogram, bounds):
    return sum(
        n * (min(bound for bound in bounds if bound >= length) - length)
        for length, n in histogram.items()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    bounds = compute_optimal_buckets(histogram, n_buckets)
    assert len(bounds) <= n_buckets and bounds == sorted(set(bounds))
    assert count_padding_tokens(histogram, bounds) == min(
        count_padding_tokens(histogram, [*candidate, longest])
        for candidate in candidates
    )


def test_batches_are_full_within_budget_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    documents = frame(
        spark,
        [(n, rng.choice([64, rng.randint(1, 200)])) for n in range(900)],
        TOKEN_COUNTS_SCHEMA,
    )
    packed = pack_batches(
        documents, max_length=64, n_buckets=5, batch_tokens=500
    ).collect()
    bounds = compute_optimal_buckets(Counter(row.length for row in packed), 5)
    assert all(
        row.bucket_length == min(bound for bound in bounds if bound >= row.length)
        for row in packed
    )

    slots_by_batch = defaultdict(list)
    for row in packed:
        slots_by_batch[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, bucket_length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * bucket_length <= 500
        )
        assert (
            len(slots) == 500 // bucket_length
            or (batch_id + 1, bucket_length) not in slots_by_batch
        )

    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        assert sorted(
            pack_batches(documents.repartition(5), 64, 5, 500).collect()
        ) == sorted(packed)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [7]),
        (3, [7]),
        (None, [8, 9]),
        (4, list(range(10, 19))),
    ]
    documents = with_conflicting_columns(
        frame(spark, rows, "doc_id bigint, ids array<int>")
    )
    packed = pack_batches(documents, max_length=4, n_buckets=2, batch_tokens=12)
    assert collect_sorted_tuples(
        packed, "doc_id", "token_start", "ids", "bucket_length"
    ) == [
        (3, 0, [7], 1),
        (3, 0, [7], 1),
        (4, 0, [10, 11, 12, 13], 4),
        (4, 4, [14, 15, 16, 17], 4),
        (4, 8, [18], 1),
        (None, 0, [8, 9], 4),
    ]
    short_batch, long_batch = sorted(build_padded_batches(packed, pad_id=0).collect())
    assert sorted(short_batch.input_ids) == [[7], [7], [18]]
    assert sorted(
        zip(long_batch.input_ids, long_batch.lengths, long_batch.doc_ids, strict=True)
    ) == [
        ([8, 9, 0, 0], 2, None),
        ([10, 11, 12, 13], 4, 4),
        ([14, 15, 16, 17], 4, 4),
    ]


def test_long_document_is_split_without_truncation(spark):
    packed = pack_batches(
        frame(spark, [(1, 5_000_001), (2, None), (3, 0)], TOKEN_COUNTS_SCHEMA)
    )
    assert collect_sorted_tuples(packed.groupBy("doc_id").sum("length"), "*") == [
        (1, 5_000_001)
    ]


def test_ignores_non_token_ids_column(spark):
    packed = pack_batches(
        frame(spark, [(1, 5)], TOKEN_COUNTS_SCHEMA).withColumn("ids", F.lit(["a", "b"]))
    )
    assert (
        collect_sorted_tuples(packed, "doc_id", "length") == [(1, 5)]
        and "ids" not in packed.columns
    )


def test_batch_plan_covers_all_corpus_tokens(spark, corpus_dir):
    token_counts_df = batch_plan(spark, corpus_dir).groupBy("doc_id").sum("length")
    assert collect_sorted_tuples(token_counts_df, "*") == collect_sorted_tuples(
        piece_round_trips(spark, corpus_dir), "doc_id", "n_tokens"
    )


def test_rejects_max_length_greater_than_batch_tokens(spark):
    with pytest.raises(ValueError):
        pack_batches(
            frame(spark, [], TOKEN_COUNTS_SCHEMA), max_length=10, batch_tokens=9
        )
