"""Holding a DataFrame to SQL that DuckDB runs on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexbeat.sources.tables import SCHEMAS


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                database.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(database.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows in any order. Doubles may differ in their last digits."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=doubles.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if name in doubles:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()
