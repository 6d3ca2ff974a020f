"""Similarity search that matches each passage to another vessel's passage along nearly the same route.

Routes are sets of grid cells, compared by Jaccard similarity. Most passages follow a few shipping lanes, so comparing
all pairs that share a cell or a hash bucket would be quadratic in traffic volume. The search uses two stages instead:

1. MinHash LSH with several band widths keeps two representatives per bucket. This bounds the number of candidates
   per passage, even in busy lanes, and almost always finds a near-optimal match.
2. Passages with no match, or one that is not provably near-optimal, run an exact search for a significantly better
   one, using prefix filtering on their rarest cells. The cost of this stage grows with traffic density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.geo import grid_cells
from crosswake.operators.joins import prepare_lookup_table
from crosswake.operators.passages import PASSAGE_KEY
from crosswake.sources.scratch import materialize

MIN_CELLS = 5
MIN_SIMILARITY = 0.5

# LSH bands over the MinHash signature: wide bands find near-duplicates, narrow bands find looser matches.
_N_HASHES = 48
_BANDS = [
    (start, width) for width in (3, 6, 12, 24) for start in range(1, _N_HASHES, width)
]
_N_CANDIDATES = 4

# Approximate number of routes per shard for each cell of the inverted index.
_SHARD_ROUTES = 512

# Prevents floating-point error from excluding a pair that is exactly at a threshold.
_EPSILON = 1e-9


def _get_bucket_representatives(members: DataFrame) -> DataFrame:
    """Return the first and last passage per ``bucket`` in hashed vessel order, from different vessels if possible."""
    sort_key = F.struct(F.xxhash64("passage.mmsi", "bucket"), "passage")
    representatives = F.array_distinct(
        F.array(F.min(sort_key)["passage"], F.max(sort_key)["passage"])
    )
    return members.groupBy("bucket").agg(representatives.alias("offers"))


def find_lsh_candidates(routes: DataFrame) -> DataFrame:
    """Return each passage's top ``_N_CANDIDATES`` candidates from other vessels, by total matching band width."""
    bands = [
        F.struct(
            F.xxhash64(F.slice("hashes", start, width)).alias("bucket"),
            F.lit(width).alias("width"),
        )
        for start, width in _BANDS
    ]
    members = routes.select("passage", F.inline(F.array(*bands)))
    return (
        members.join(
            prepare_lookup_table(_get_bucket_representatives(members)), "bucket"
        )
        .select("passage", "width", F.explode("offers").alias("other"))
        .filter(F.col("passage.mmsi") != F.col("other.mmsi"))
        .groupBy("passage", "other")
        .agg(
            F.row_number()
            .over(Window.partitionBy("passage").orderBy(-F.sum("width"), "other"))
            .alias("place")
        )
        .filter(F.col("place") <= _N_CANDIDATES)
    )


def _find_exact_candidates(routes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Use prefix filtering to pair each passage with all distinct routes whose similarity could reach its ``goal``.

    With cells ordered rarest first, the overlap of two routes is bounded by the number of cells each has
    remaining (``left``) from their first common cell onwards.
    """
    cells = routes.select(
        "passage", F.size("cells").alias("size"), F.explode("cells").alias("cell")
    )
    cell_counts = prepare_lookup_table(
        cells.groupBy("cell").agg(F.count("*").alias("n_passages"))
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("passage").orderBy(F.desc("n_passages"), "cell")
    )
    n_shards = F.ceil(F.col("n_passages") / _SHARD_ROUTES)
    prefixes = materialize(
        cells.join(cell_counts, "cell")
        .select(
            "passage",
            "size",
            n_remaining.alias("left"),
            "cell",
            n_shards.alias("shards"),
        )
        .filter(F.col("left") >= F.col("size") * MIN_SIMILARITY)
    )
    representatives = _get_bucket_representatives(
        routes.withColumnRenamed("cells", "bucket")
    ).select(F.explode("offers").alias("passage"))
    sharded = prefixes.withColumn("shards", F.pmod(F.xxhash64("passage"), "shards"))
    index = sharded.join(representatives, "passage", "left_semi").toDF(
        "other", "other_size", "other_left", "cell", "shard"
    )

    threshold = F.col("goal") - _EPSILON
    probes = prefixes.join(thresholds, "passage").filter(
        F.col("left") >= F.col("size") * threshold
    )
    can_meet_threshold = (
        F.least("left", "other_left") * (threshold + 1)
        >= (F.col("size") + F.col("other_size")) * threshold
    )
    replicated_probes = probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return replicated_probes.join(index, ["cell", "shard"]).filter(can_meet_threshold)


def _select_best_candidates(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each passage's ``best`` match from another vessel, as a struct of exact ``similarity`` and ``other``."""
    n_shared = F.size(F.array_intersect("cells", "other_cells"))
    similarity = n_shared / (F.size("cells") + F.size("other_cells") - n_shared)
    cell_sets = routes.select("passage", "cells")
    return (
        candidates.filter(F.col("passage.mmsi") != F.col("other.mmsi"))
        .select("passage", "other")
        .distinct()
        .join(cell_sets.toDF("other", "other_cells"), "other")
        .join(cell_sets, "passage")
        .groupBy("passage")
        .agg(F.max(F.struct(similarity.alias("similarity"), "other")).alias("best"))
    )


def build_passage_routes(
    passage_rows: DataFrame, config: SearchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ``cells`` and MinHash signature (``hashes``) of each ``passage`` with at least ``MIN_CELLS`` cells.

    The search area bounds the size of the ``cells`` array.
    """

    def min_hash(seed: Column) -> Column:
        return F.array_min(F.transform("cells", lambda cell: F.xxhash64(cell, seed)))

    return (
        passage_rows.groupBy(F.struct(*PASSAGE_KEY).alias("passage"))
        .agg(
            F.sort_array(F.collect_set(F.xxhash64(*grid_cells(config.cell_deg)))).alias(
                "cells"
            )
        )
        .filter(F.size("cells") >= MIN_CELLS)
        .withColumn(
            "hashes", F.transform(F.sequence(F.lit(1), F.lit(_N_HASHES)), min_hash)
        )
    )


def find_similar_passages(
    passage_rows: DataFrame,
    config: SearchConfig = DEFAULT_CONFIG,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return a match and its exact similarity for each passage with at least ``MIN_CELLS`` cells.

    Matches must reach ``MIN_SIMILARITY``. Every passage that has such a match is guaranteed to get one within
    ``tolerance`` of the best.
    """
    routes = materialize(build_passage_routes(passage_rows, config))
    lsh_matches = materialize(
        _select_best_candidates(find_lsh_candidates(routes), routes)
    )
    lsh_similarity = F.col("best.similarity")
    threshold = F.when(
        lsh_similarity >= MIN_SIMILARITY, lsh_similarity + tolerance
    ).otherwise(MIN_SIMILARITY)
    thresholds = (
        routes.join(lsh_matches, "passage", "left")
        .select("passage", threshold.alias("goal"))
        .filter(F.col("goal") < 1)
    )
    exact_search_matches = _select_best_candidates(
        _find_exact_candidates(routes, thresholds), routes
    )
    best_matches = (
        lsh_matches.unionByName(exact_search_matches)
        .groupBy("passage")
        .agg(F.max("best").alias("best"))
    )
    return (
        best_matches.filter(F.col("best.similarity") >= MIN_SIMILARITY)
        .select("passage.*", "best.other.*", "best.similarity")
        .toDF(*PASSAGE_KEY, "other_mmsi", "other_started_at", "similarity")
    )
