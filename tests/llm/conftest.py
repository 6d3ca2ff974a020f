"""Shared sample corpus fixtures for the corpus tests."""

import duckdb
import pytest

from crosswake.llm.tables import TABLES
from tests.rows import setting


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def large_corpus_dir(spark, data_root):
    """Yield the sample directory with enough held-out rows for model evaluation, using the default Arrow batch size."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"):
        yield str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def corpus_db(corpus_dir):
    db = duckdb.connect()
    for name in TABLES:
        db.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return db
