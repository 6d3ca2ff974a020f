"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from crosswake.session import build_session
from crosswake.sources.tables import SCHEMAS
from tests.expected import ExpectedResults
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Results must not depend on the session time zone. This one has a half-hour offset and a DST change in March.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Use small Arrow batches so that groups span batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("crosswake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> ExpectedResults:
    """Provide the medium sample tables with edge-case rows appended."""
    sample_dir = tmp_path_factory.mktemp("sample")
    edge_cases = generate_edge_case_tables()
    for name in SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(edge_cases[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), sample_dir / f"{name}.parquet"
        )
    return ExpectedResults(str(sample_dir))


@pytest.fixture(scope="session")
def large_sample(data_root: Path) -> ExpectedResults:
    """Provide the largest sample tables, which have enough held-out rows for model evaluation."""
    return ExpectedResults(str(data_root / "sf0.1"))
