"""Near-duplicate detection with SimHash: connected components of fingerprints within a small Hamming distance.

Candidate pairs are found by the pigeonhole principle (Manku, Jain and Das Sarma, 2007). When split into ``n_blocks``
blocks, two fingerprints at most ``max_distance`` bits apart differ in at most that many blocks, so they match in a
join on some combination of the others. Exact duplicates share a fingerprint and are deduplicated before that join.

Only ``doc_id`` and ``text`` are read, so other columns may have any name. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.functions.columns import nulls_last_key
from crosswake.functions.kernels import local_connected_components
from crosswake.llm.skew import find_hot_keys, skew_join
from crosswake.llm.survivors import filter_retained_documents, text_key
from crosswake.llm.udfs import map_values, null_to_empty
from crosswake.operators.graphs import with_component
from crosswake.operators.joins import prepare_lookup_table
from crosswake.sources.scratch import materialize_as_parquet

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_536
_PAIR_BATCH_SIZE = 250_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text: the bits set in more than half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle. Null text or
    text without words returns 0.
    """
    return map_values(
        null_to_empty(text).cast("binary"),
        partial(_compute_fingerprint, shingle_words=shingle_words),
        pa.int64(),
    )


def build_block_masks(
    max_distance: int, n_blocks: int, shared_mask: int = 0
) -> list[int]:
    """Build one signed bitmask per combination of blocks; fingerprints within the distance match under at least one.

    For fingerprints already known to match under ``shared_mask``, only the remaining bits are split into blocks.
    """
    if not 0 <= max_distance < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= max_distance < n_blocks <= {FINGERPRINT_BITS}")
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    blocks = [
        int(block.sum())
        for block in np.array_split(bits[bits & shared_mask == 0], n_blocks)
    ]
    return [
        shared_mask | sum(selected)
        for selected in combinations(blocks, n_blocks - max_distance)
    ]


def _with_blocking_key(masked: DataFrame, tile_size: int) -> DataFrame:
    """Add the blocking ``key`` for each ``fingerprint`` and ``mask``, and the key's tile count, ``n_tiles``."""
    keyed = masked.withColumn(
        "key", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    hot_keys = (
        keyed.groupBy("key")
        .agg(F.ceil(F.count("*") / tile_size).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    return keyed.join(prepare_lookup_table(hot_keys), "key", "left").fillna(
        {"n_tiles": 1}
    )


def generate_blocking_keys(
    fingerprints: DataFrame, max_distance: int, n_blocks: int, tile_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and blocking ``key``, with ``n_tiles``; near-duplicates share a key.

    When comparing all of a key's tiles would shuffle more rows than re-keying them, its unmasked bits are split
    into blocks again. With six blocks and a distance of 3, at most 18 bits remain unmasked, which bounds the work
    per fingerprint even if most of the corpus agrees on half of the bits.
    """
    masks = build_block_masks(max_distance, n_blocks)
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    coarse_keys = _with_blocking_key(masked, tile_size)
    is_oversized = F.col("n_tiles") > 2 * len(masks)

    fine_masks = pa.table(
        {
            "mask": masks,
            "finer": [
                build_block_masks(max_distance, n_blocks, mask) for mask in masks
            ],
        }
    )
    oversized = coarse_keys.filter(is_oversized).join(
        F.broadcast(fingerprints.sparkSession.createDataFrame(fine_masks)), "mask"
    )
    fine_keys = _with_blocking_key(
        oversized.select("fingerprint", F.explode("finer").alias("mask")), tile_size
    )
    return coarse_keys.filter(~is_oversized).unionByName(fine_keys).drop("mask")


def _find_close_pairs(
    left_tiles: pa.ListArray, right_tiles: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Return the pairs of distinct fingerprints within ``max_distance`` bits across each pair of tiles."""
    left = left_tiles.flatten().to_numpy()
    right = right_tiles.take(left_tiles.value_parent_indices())
    left = np.repeat(left, right.value_lengths().to_numpy())
    right = right.flatten().to_numpy()
    distance = np.bitwise_count((left ^ right).view(np.uint64))
    is_close = (distance > 0) & (distance <= max_distance)
    return np.column_stack([left[is_close], right[is_close]])


def _compute_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs and yield an edge from each fingerprint to its local root instead of every matching pair."""
    for batch in batches:
        sizes = [
            batch[name].value_lengths().to_numpy().astype(np.int64)
            for name in ("members", "partners")
        ]
        chunk_ids = np.cumsum(sizes[0] * sizes[1]) // _PAIR_BATCH_SIZE
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            pairs = _find_close_pairs(
                batch["members"].take(rows), batch["partners"].take(rows), max_distance
            )
            nodes, roots = local_connected_components(pairs)
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_blocks: int | None = None,
    tile_size: int = 256,
) -> DataFrame:
    """Build edges over distinct fingerprints, with the same components as all pairs within ``max_distance`` bits.

    By default a join key has three blocks. At a distance of 3 that gives 20 keys of 32 bits, so unrelated
    fingerprints rarely collide even among billions. Those sharing a key are hashed into tiles of about ``tile_size``,
    and each tile pair is compared independently, which spreads a hot key over many tasks without missing a match.
    """
    tiles = materialize_as_parquet(
        generate_blocking_keys(
            fingerprints, max_distance, n_blocks or max_distance + 3, tile_size
        )
        .groupBy(
            "key",
            "n_tiles",
            F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).alias("tile"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter((F.size("members") > 1) | (F.col("n_tiles") > 1)),
        "fingerprint-tiles",
    )
    left_tiles = tiles.select(
        "key",
        "members",
        F.explode(F.sequence("tile", F.col("n_tiles") - 1)).alias("partner"),
    )
    right_tiles = tiles.select(
        "key", F.col("tile").alias("partner"), F.col("members").alias("partners")
    )
    return (
        left_tiles.join(right_tiles, ["key", "partner"])
        .select("members", "partners")
        .mapInArrow(
            partial(_compute_spanning_edges, max_distance=max_distance),
            "node bigint, root bigint",
        )
        .distinct()
    )


def mark_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_blocks: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, a ``kept`` flag and ``text_key`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null ids sort last, and
    duplicate rows get identical results. Texts without words have fingerprint 0 and are matched like any other.
    """
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = materialize_as_parquet(
        documents.select("doc_id", text_key(documents).alias("text_key"), node),
        "fingerprints",
    )
    group_size = F.count("*").alias("group_size")
    nodes = fingerprints.groupBy("node").agg(
        group_size, F.min(nulls_last_key("doc_id", "text_key")).alias("first")
    )
    nodes = materialize_as_parquet(nodes, "distinct-fingerprints")

    edges = build_fingerprint_edges(
        nodes.select(F.col("node").alias("fingerprint")), max_distance, n_blocks
    )
    members = materialize_as_parquet(
        with_component(nodes.select("node", "first"), edges), "component-members"
    )
    components = materialize_as_parquet(
        members.groupBy("component").agg(group_size, F.min("first").alias("first")),
        "components",
    )
    labelled_nodes = skew_join(
        members.drop("first"), components, find_hot_keys(components, "component")
    )

    is_kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_key") == F.col("first.text_key")
    )
    return skew_join(fingerprints, labelled_nodes, find_hot_keys(nodes, "node")).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        is_kept.alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    return filter_retained_documents(
        documents, mark_near_duplicates(documents, shingle_words, max_distance)
    )
