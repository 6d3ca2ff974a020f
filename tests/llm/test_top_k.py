"""Tests for dual-tree top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from crosswake.llm import top_k
from crosswake.llm.cover_tree import LEAF_SIZE, CoverTree, DualTreeSearch
from crosswake.llm.definitions import TOP_K_VECTORS_SQL
from crosswake.llm.queries import best_matching_vectors
from crosswake.llm.top_k import top_inner_products
from tests.expected import assert_same_rows
from tests.llm.corpus import frame, collect_sorted_tuples, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_points(kind, n=3_000):
    rng = np.random.default_rng(1)
    clustered = rng.normal(0, 60, (12, 16))[rng.integers(12, size=n)] + rng.normal(
        0, 2, (n, 16)
    )
    duplicates = np.where(np.arange(n)[:, None] % 2, 5, rng.normal(0, 8, (n, 8)))
    points_by_kind = {
        "wide": rng.normal(0, 8, (n, 64)),
        "ties": rng.normal(0, 2, (n, 2)),
        "zero": np.zeros((n, 3)),
    }
    return np.floor(
        {"clustered": clustered, "copies": duplicates, **points_by_kind}[kind]
    )


def brute_force_top_k(points, query_id, k):
    scores = points @ points[query_id]
    return [
        (candidate_id, scores[candidate_id])
        for candidate_id in np.argsort(-scores, kind="stable")[: k + 1]
        if candidate_id != query_id
    ][:k]


def run_dual_tree_search(points, k):
    ids = np.arange(len(points))
    return DualTreeSearch(
        CoverTree(ids[::5], points[::5]), CoverTree(ids, points), k
    ).run()


def test_query_matches_reference_sql(spark, corpus_dir, corpus_db):
    assert_same_rows(
        best_matching_vectors(spark, corpus_dir),
        corpus_db.sql(TOP_K_VECTORS_SQL).to_arrow_table(),
    )


@pytest.mark.parametrize("kind", ["wide", "clustered", "ties", "copies", "zero"])
def test_dual_tree_search_matches_brute_force(kind):
    points = make_points(kind)
    result = run_dual_tree_search(points, 7)
    for query_id, match_ids, scores in zip(
        result.queries.ids, result.ids, result.scores, strict=True
    ):
        assert list(zip(match_ids, scores, strict=True)) == brute_force_top_k(
            points, query_id, 7
        )


def test_most_pairs_of_clustered_points_are_pruned():
    assert (
        run_dual_tree_search(make_points("clustered"), 7).n_scored < 0.15 * 600 * 3_000
    )


@pytest.mark.parametrize("kind", ["wide", "clustered", "ties", "zero"])
def test_kth_score_bound_prunes_lower_scores_but_keeps_ties(kind):
    points = make_points(kind, 1_000)
    ids = np.arange(1_000)
    lower_bounds = np.array(
        [brute_force_top_k(points, query_id, 3)[-1][1] for query_id in ids[::5]]
    )
    trees = CoverTree(ids[::5], points[::5]), CoverTree(ids, points)
    result = DualTreeSearch(*trees, 7, lower_bounds).run()
    for query_id, match_ids, scores in zip(
        result.queries.ids, result.ids, result.scores, strict=True
    ):
        expected = [
            match
            for match in brute_force_top_k(points, query_id, 7)
            if match[1] >= lower_bounds[query_id // 5]
        ]
        assert [
            match
            for match in zip(match_ids, scores, strict=True)
            if match[1] > -math.inf
        ] == expected
    assert DualTreeSearch(*trees, 7, lower_bounds + 1e9).run().n_scored == 0


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree(np.arange(3_000), make_points("clustered"))
    for node in np.arange(len(tree.radius))[:, None]:
        assert (
            np.linalg.norm(
                tree.points[tree.members(node)] - tree.centre[node], axis=1
            ).max()
            == tree.radius[node]
        )
        children = tree.children(node)
        assert (len(children) == 0) == (tree.size[node] <= LEAF_SIZE)
        if len(children):
            assert tree.members(children).tolist() == tree.members(node).tolist()
            centre_distances = np.linalg.norm(
                tree.centre[children, None] - tree.centre[children], axis=2
            )
            assert (
                centre_distances[np.triu_indices(len(children), 1)].min()
                >= tree.radius[children].max()
            )


@pytest.mark.parametrize(
    ("kind", "most_searched"), [("copies", 1.0), ("clustered", 0.25)]
)
def test_partitioned_search_matches_brute_force_and_prunes_distant_cells(
    spark, monkeypatch, kind, most_searched
):
    points = make_points(kind, 600)
    searched_fractions = []

    def search_spy(queries, data, cell_pair_mask, *args, original_search=top_k._search):
        searched_fractions.append(cell_pair_mask.mean())
        return original_search(queries, data, cell_pair_mask, *args)

    monkeypatch.setattr(top_k, "_search", search_spy)
    vectors = frame(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    matches_df = top_inner_products(
        vectors.filter("vec_id % 3 = 0"), vectors, k=4, block_values=250
    )
    assert round(sum(searched_fractions), 6) <= most_searched
    ranked = [
        (query_id, enumerate(brute_force_top_k(points, query_id, 4), 1))
        for query_id in range(0, 600, 3)
    ]
    assert collect_sorted_tuples(matches_df, "*") == [
        (query_id, rank, *match)
        for query_id, matches in ranked
        for rank, match in matches
    ]


def test_query_handles_edge_case_vectors(spark, tmp_path):
    invalid_rows = [
        (20, None),
        (40, [1, None]),
        (60, [math.nan, 1]),
        (5, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    rows = [
        (0, [1, -0.01]),
        (1, [2]),
        (1, [2]),
        (1, [1]),
        (2, []),
        (3, [0, 0, 5]),
        (4, [-3e38, 0]),
        *invalid_rows,
    ]
    with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_tuples(best_matching_vectors(spark, str(tmp_path)), "*") == [
        (0, 1, 1, 64 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, 0),
        (0, 4, 4, None),
    ]


def test_queries_without_candidates_return_no_rows(spark):
    single_vector_df = with_conflicting_columns(
        frame(spark, [(0, [1.0])], VECTORS_SCHEMA)
    )
    assert (
        top_inner_products(single_vector_df, single_vector_df).isEmpty()
        and top_inner_products(single_vector_df, single_vector_df.limit(0)).isEmpty()
    )
