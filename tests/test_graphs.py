"""Test connected components against known results and PageRank against a direct linear solve."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from crosswake.operators.graphs import connected_components, page_rank
from crosswake.operators.network import find_multi_vessel_situations
from crosswake.plans.encounters.queries import encounter_network_rank
from tests.rows import at


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_on_chains_stars_and_self_loops(spark, edges_per_task):
    shuffled = random.Random(10).sample(range(-(2**60), -(2**60) + 400), 400)
    components = [list(range(1000, 1400)), shuffled, list(range(300)), [5000]]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled),
        *((299, leaf) for leaf in range(299)),
        (5000, 5000),
        (7, 299),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    ).collect()
    assert sorted(labels) == sorted(
        (node, min(component)) for component in components for node in component
    )


def compute_expected_ranks(edge_weights):
    nodes = sorted({node for edge in edge_weights for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edge_weights.items():
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return [
        (n, w, pytest.approx(rank, rel=1e-3))
        for n, w, rank in zip(nodes, weights.sum(axis=0), ranks, strict=True)
    ]


@pytest.mark.parametrize("edges_per_task", [10_000, 100])
def test_page_rank_on_graphs_that_converge_slowly(spark, edges_per_task):
    edge_weights = (
        {(0, leaf): leaf for leaf in range(1, 200)}
        | dict.fromkeys(pairwise(range(199, 230)), 1)
        | {(-1, -2): 3}
    )
    edges = [
        (*edge, weight)
        for (a, b), weight in edge_weights.items()
        for edge in ((a, b), (b, a))
    ]
    edges_df = spark.createDataFrame(
        edges, "node bigint, neighbour bigint, weight bigint"
    )
    ranks_df = page_rank(edges_df, edges_per_task=edges_per_task)
    assert sorted(map(tuple, ranks_df.collect())) == compute_expected_ranks(
        edge_weights
    )


def test_encounter_network_rank_matches_reference_on_sample(spark, sample):
    encounter_counts = Counter(
        (row["mmsi1"], row["mmsi2"])
        for row in sample.table("encounter_episodes").to_pylist()
    )
    assert sorted(
        map(tuple, encounter_network_rank(spark, sample.data_dir).collect())
    ) == compute_expected_ranks(encounter_counts)


def test_long_episode_connects_short_episodes_hours_apart(spark):
    intervals = [
        (1, 2, 0, 20000),
        (2, 3, 100, 110),
        (2, 4, 15000, 15010),
        (1, 5, 20120, 20130),
        (5, 6, 20250.5, 20300),
    ]
    episodes_df = spark.createDataFrame(
        [(a, b, at(start), at(end), 0.1) for a, b, start, end in intervals],
        "mmsi1 bigint, mmsi2 bigint, started_at timestamp, ended_at timestamp, min_dist_km double",
    )
    assert find_multi_vessel_situations(episodes_df).select(
        "mmsi2", "n_episodes", "n_vessels"
    ).collect() == [(2, 4, 5)]
