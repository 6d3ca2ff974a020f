"""Run a test module's queries concurrently, since a single query on small tables leaves most cores idle."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from crosswake.plans.catalog import catalog


def start_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit each ``query`` used by the module's selected tests and yield the futures by name. For use in a fixture."""
    queries = catalog()
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    query_names = [case.callspec.params["query"] for case in cases]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)
