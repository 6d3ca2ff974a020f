"""Exact top-k maximum inner product search (MIPS) for a batch of queries, using dual cover trees.

The top level of both trees is distributed: queries and data are partitioned into cells around shared centres, and
cells are split into blocks of bounded size. Each query cell first searches its most promising data cell. Its minimum
kth score then prunes the data cells that cannot reach that score, so they are never shuffled to it. Within a pair of
blocks, a task traverses the lower levels in the same way, starting from each query's current kth score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crosswake.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    build_ball_cover,
    inner_product_error_bound,
)
from crosswake.sources.scratch import materialize_as_parquet

# Beyond this, squared distances could overflow.
MAX_COMPONENT = 1e100

# Maximum number of top-level cells, and the number of vectors sampled per cell when choosing centres.
MAX_CELLS = 512
_SAMPLE_PER_CELL = 16

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & F.forall(vector, lambda x: F.abs(x) <= MAX_COMPONENT)
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return materialize_as_parquet(
        by_id.agg(F.max(vector).alias("embedding")), "vectors"
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    points = np.zeros((len(vectors), width))
    points[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return points


@dataclass(frozen=True)
class _Cells:
    """Query or data ``rows`` with their assigned ``cell``, plus each cell's size, covering radius and block count."""

    rows: DataFrame
    size: np.ndarray
    radius: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, centres: np.ndarray, rows_per_block: int) -> _Cells:
        def find_nearest_centre(batch: pa.Array) -> pa.Array:
            points = _to_matrix(batch, centres.shape[1])
            cells = np.argmax(2 * points @ centres.T - (centres**2).sum(axis=1), axis=1)
            distances = np.linalg.norm(points - centres[cells], axis=1)
            return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

        assignment = F.arrow_udf(find_nearest_centre, "cell bigint, distance double")(
            "embedding"
        )
        rows = materialize_as_parquet(
            vectors.withColumn("place", assignment).select(*vectors.columns, "place.*"),
            "cells",
        )
        size = np.zeros(len(centres), int)
        radius = np.zeros(len(centres))
        for cell, n_rows, max_distance in (
            rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            size[cell], radius[cell] = n_rows, max_distance
        return cls(rows.drop("distance"), size, radius, -(-size // rows_per_block))

    def grouped(
        self, side: str, other_side: str, other: _Cells, meets: np.ndarray
    ) -> GroupedData:
        """Group rows by block pair, replicating each block for every block of the cells it is paired with in ``meets``."""
        cells, other_cells = np.nonzero(meets)
        cell_pairs = {
            "cell": cells,
            "n_own": self.n_blocks[cells],
            "partner": other_cells,
            "n_other": other.n_blocks[other_cells],
        }
        replicated = self.rows.join(
            F.broadcast(self.rows.sparkSession.createDataFrame(pa.table(cell_pairs))),
            "cell",
        ).select(
            *self.rows.drop("cell").columns,
            F.col("cell").alias(f"{side}_cell"),
            F.pmod(F.xxhash64("vec_id"), "n_own").alias(f"{side}_block"),
            F.col("partner").alias(f"{other_side}_cell"),
            F.explode(F.sequence(F.lit(0), F.col("n_other") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return replicated.groupBy(
            "query_cell", "query_block", "data_cell", "data_block"
        )


def _search(
    queries: _Cells, data: _Cells, meets: np.ndarray, k: int, width: int
) -> DataFrame:
    """Find each query's top ``k`` per data block for the cell pairs in ``meets``, with ``kth`` as the minimum score."""

    def build_tree(block: pa.Table) -> CoverTree:
        return CoverTree(
            block["vec_id"].to_numpy(),
            _to_matrix(block["embedding"].combine_chunks(), width),
        )

    def search_blocks(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(data_block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        result = DualTreeSearch(
            build_tree(query_block),
            build_tree(data_block),
            k,
            query_block["kth"].to_numpy(),
        ).run()
        matched = np.nonzero(result.scores > -np.inf)
        return pa.table(
            {
                "query_id": result.queries.ids[matched[0]],
                "vec_id": result.ids[matched],
                "score": result.scores[matched],
            }
        )

    query_groups = queries.grouped("query", "data", data, meets)
    data_groups = data.grouped("data", "query", queries, meets.T)
    return query_groups.cogroup(data_groups).applyInArrow(search_blocks, _MATCH_SCHEMA)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _with_kth_scores(queries: _Cells, matches: DataFrame, k: int) -> _Cells:
    """Attach each query's current ``kth`` score, or negative infinity if it has fewer than ``k`` matches."""
    kth_scores = (
        matches.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "kth")
    )
    return replace(
        queries,
        rows=queries.rows.drop("kth")
        .join(kth_scores, "vec_id", "left")
        .fillna(-math.inf, "kth"),
    )


def _min_kth_score_per_cell(queries: _Cells) -> np.ndarray:
    min_scores = dict(queries.rows.groupBy("cell").min("kth").collect())
    return np.array(
        [min_scores.get(cell, math.inf) for cell in range(len(queries.size))]
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, block_values: int = 1_000_000
) -> DataFrame:
    """Return each query's top ``k`` vectors, excluding its own id, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and a query
    gets all candidates if there are fewer than ``k``. Scores are doubles, so they are exact for integers below
    2**53. A block holds about ``block_values`` vector components, and there is one cell per block of queries.

    A row is skipped if its id or vector is null, or a component is null, non-finite or exceeds ``MAX_COMPONENT`` in
    magnitude. Rows are deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = _prepare_vectors(queries), _prepare_vectors(vectors)
    shapes = [
        side.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for side in (queries, vectors)
    ]
    (n_queries, n_vectors), widths = zip(*shapes, strict=True)
    if not n_queries or not n_vectors:
        return _select_top_k(queries.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    width = max(*widths, 1)
    rows_per_block = math.ceil(block_values / width)
    n_cells = min(math.ceil(n_queries / rows_per_block), MAX_CELLS)
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(_SAMPLE_PER_CELL * n_cells)
        .toArrow()
    )
    sample = _to_matrix(sample["embedding"].combine_chunks(), width)
    centres = sample[build_ball_cover(sample, n_cells)[0]]
    query_cells = _Cells.of(
        queries.withColumn("kth", F.lit(-math.inf)), centres, rows_per_block
    )
    data_cells = _Cells.of(vectors, centres, rows_per_block)

    centre_scores = np.where(data_cells.size > 0, centres @ centres.T, -np.inf)
    norms = np.linalg.norm(centres, axis=1)
    first_pass_mask = np.arange(len(centres)) == centre_scores.argmax(
        axis=1, keepdims=True
    )
    matches = materialize_as_parquet(
        _select_top_k(_search(query_cells, data_cells, first_pass_mask, k, width), k),
        "first-matches",
    )

    query_cells = _with_kth_scores(query_cells, matches, k)
    upper_bounds = centre_scores + inner_product_error_bound(
        norms[:, None], query_cells.radius[:, None], norms, data_cells.radius
    )
    second_pass_mask = ~first_pass_mask & (
        upper_bounds >= _min_kth_score_per_cell(query_cells)[:, None]
    )
    if not second_pass_mask.any():
        return matches
    return _select_top_k(
        matches.drop("rank").unionByName(
            _search(query_cells, data_cells, second_pass_mask, k, width)
        ),
        k,
    )
