"""Tests for SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from crosswake.llm.queries import near_copy_groups
from crosswake.llm.simhash import (
    generate_blocking_keys,
    build_block_masks,
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    sort_nulls_last,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, corpus_db, tmp_path):
    rows = corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()
    rows += [(doc_id + 5_000, f"{text} edited") for doc_id, text in rows[:100]]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    groups = find_components(fingerprints, find_close_pairs(fingerprints))
    assert any(
        len({fingerprints[member] for member in group}) > 1 for group in groups.values()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in groups.items()
    ]
    assert collect_sorted_tuples(
        near_copy_groups(spark, str(tmp_path)), "*"
    ) == sort_nulls_last(expected)


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one TWO",
        "É a\x0bb c",
        "a b c a b c a b c",
        "a b c d",
    ]
    fingerprints_df = frame(spark, enumerate(texts)).withColumn(
        "print", fingerprint("text")
    )
    assert [
        value % 2**64
        for _, value in collect_sorted_tuples(fingerprints_df, "doc_id", "print")
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "n_blocks", "tile_size"),
    [(3, None, 256), (3, 4, 8), (2, 5, 16), (3, 6, 2)],
)
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, max_distance, n_blocks, tile_size
):
    rng = random.Random(1)
    dense_cluster = {rng.getrandbits(18) << 20 for _ in range(300)}
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        )
    fingerprints = {value - 2**63: value for value in dense_cluster | set(chain)}

    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, n_blocks, tile_size
    ).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_block_masks_and_refinements_cover_all_three_bit_differences():
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 3)],
        np.uint64,
    )
    differences = differences.view(np.int64)[:, None]
    masks = build_block_masks(3, 6)
    assert (differences & masks == 0).any(axis=1).all()
    for mask in masks:
        differences_outside_mask = differences[differences[:, 0] & mask == 0]
        assert (
            (differences_outside_mask & build_block_masks(3, 6, mask) == 0)
            .any(axis=1)
            .all()
        )
        assert all(
            (~refined_mask % 2**64).bit_count() <= 18
            for refined_mask in build_block_masks(3, 6, mask)
        )


def test_skewed_blocking_key_is_split_into_small_buckets(spark):
    rng = random.Random(2)
    shared_mask = build_block_masks(3, 6)[0]
    fingerprints_df = frame(
        spark,
        [((rng.getrandbits(64) - 2**63) | shared_mask,) for _ in range(3_000)],
        "fingerprint bigint",
    )
    bucket_sizes_df = (
        generate_blocking_keys(fingerprints_df, 3, 6, tile_size=16)
        .groupBy("key")
        .count()
    )
    assert bucket_sizes_df.agg({"count": "max"}).first()[0] < 30


def test_block_count_must_exceed_max_distance():
    with pytest.raises(ValueError):
        build_block_masks(4, 4)


def test_deduplication_keeps_one_row_per_group_for_edge_case_rows(spark):
    text = prose(1, 4_000)
    rows = [
        (3, text),
        (2, text.upper() + " more"),
        (None, text),
        (5, None),
        (4, " "),
        (6, prose(2)),
        (6, prose(2)),
    ]
    documents = with_conflicting_columns(
        frame(spark, [*rows, (None, prose(3)), (3, prose(4))])
    )
    assert collect_sorted_tuples(
        mark_near_duplicates(documents), "doc_id", "component_id"
    ) == [
        (2, 2),
        (3, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (None, 2),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (3, prose(4)),
        (4, " "),
        (6, prose(2)),
        (None, prose(3)),
    ]
