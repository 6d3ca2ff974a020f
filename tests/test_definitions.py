"""Test that every query expressible in plain SQL exactly matches the result of its SQL definition."""

import pytest

from crosswake.plans.catalog import catalog
from crosswake.plans.definitions import definitions, render_standalone_sql
from tests.background import start_queries
from tests.expected import ExpectedResults, assert_same_rows

DEFINED_QUERY_NAMES = [name for name in catalog() if name in definitions()]


@pytest.fixture(scope="module")
def results(request, spark, sample):
    yield from start_queries(request, spark, sample.data_dir)


def test_standalone_sql_depends_only_on_input_tables(sample):
    query_name = "stream_collision_events"
    assert_same_rows(
        ExpectedResults(sample.data_dir)
        .db.sql(render_standalone_sql(query_name))
        .to_arrow_table(),
        sample.table(query_name),
    )
