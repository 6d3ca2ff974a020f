"""Tests that streaming and incremental job results are independent of batch boundaries and restarts.

The built-in queries split the sample into two or three batches; these tests use seven.
"""

from functools import partial

import pytest

from crosswake.plans.catalog import catalog
from crosswake.plans.incremental import queries as incremental
from crosswake.plans.live import queries as live
from tests.background import start_queries
from tests.expected import assert_same_rows

REPLAY_QUERY_NAMES = [
    name
    for name, query in catalog().items()
    if query.__module__ in (incremental.__name__, live.__name__)
]


@pytest.fixture(scope="module")
def results(request, spark, sample):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(incremental, "loads", partial(incremental.loads, n_loads=7))
        for name in ("replay_reports", "replay_files"):
            patch.setattr(
                live,
                name,
                partial(getattr(live, name), n_deliveries=7, restart_after=3),
            )
        yield from start_queries(request, spark, sample.data_dir)


@pytest.mark.parametrize("query", REPLAY_QUERY_NAMES)
def test_results_are_unchanged_with_seven_batches_and_restart(results, sample, query):
    assert_same_rows(results[query].result(), sample.table(query))
