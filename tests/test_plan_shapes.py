"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from crosswake import CollisionSearch
from crosswake.plans.catalog import catalog
from crosswake.plans.inputs import read_reports
from tests.rows import setting


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that executes a DataFrame with auto-broadcast disabled and returns its final physical plan."""

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
            yield get_executed_plan


def test_cleaning_uses_single_scan_with_filter_pushdown_and_partial_aggregation(
    spark, sample, final_plan
):
    plan = final_plan(catalog()["clean_tracks"](spark, sample.data_dir))
    [scan] = set(re.findall(r"FileScan parquet .*", plan))
    assert "ReusedExchange" in plan and "partial_min" in plan
    assert all(
        predicate in scan
        for predicate in (
            "LessThanOrEqual(latitude,56.",
            "EqualTo(type_of_mobile,Class A)",
        )
    )
    assert "destination" not in scan


def test_vessel_pair_transformations_share_one_shuffle(spark, sample, final_plan):
    plan = final_plan(
        CollisionSearch.of(read_reports(spark, sample.data_dir)).episode_events
    )
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "mmsi1",
        "spot",
        "spot",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "area_visits",
        "incident_witnesses",
        "route_encounter_rates",
        "event_map_tracks",
        "unseen_encounters",
    ],
)
def test_range_and_distance_joins_run_as_equi_joins(spark, sample, final_plan, name):
    plan = final_plan(catalog()[name](spark, sample.data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )
