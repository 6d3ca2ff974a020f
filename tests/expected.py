"""Expected results from the reference SQL definitions, and table comparison helpers."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crosswake.plans.definitions import resolve_build_order, render_step_sql
from crosswake.sources.tables import SCHEMAS


class ExpectedResults:
    """Results of the SQL definitions for one data directory, computed lazily with DuckDB."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                self.db.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def table(self, name: str) -> pa.Table:
        """Return a SQL definition's result or an input table as an Arrow table."""
        for step in resolve_build_order(name):
            self.db.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {render_step_sql(step)}"
            )
        return self.db.table(name).to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        """Return a SQL definition's result or an input table as a pandas DataFrame."""
        return self.table(name).to_pandas()


def to_pandas_utc(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with UTC timestamps, regardless of the session time zone."""
    return df.toArrow().to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-10,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(differences)} values of {name} differ, such as {differences[:3]}"
            )
