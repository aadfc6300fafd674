"""Check that every named query runs on sample, edge-case and empty data and matches its reference SQL.

The ``shuffled`` case uses the edge-case data with broadcast joins disabled, as on a cluster whose lookup tables
are too large to broadcast.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from hexbeat.queries.catalog import catalog
from tests.awkward import write_edge_case_dataset
from tests.builders import write_data_folder
from tests.comparison import assert_tables_equal, get_physical_plan, run_duckdb_sql

QUERIES = catalog()
FORBIDDEN_PLAN_NODES = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module")
def folders(small_dir, tmp_path_factory):
    edge_case_dir = write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
    return {
        "sample": small_dir,
        "awkward": edge_case_dir,
        "shuffled": edge_case_dir,
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def checked_steps():
    """Check every checkpoint and write for forbidden plan nodes, since a query's final plan omits those steps."""

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            assert not FORBIDDEN_PLAN_NODES.search(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_check(DataFrame.checkpoint, lambda df: df),
        )
        for name in ("parquet", "text", "json", "save"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield


@pytest.fixture(scope="module")
def outcomes(spark, sharded, folders, checked_steps, request):
    """Run the selected cases concurrently; on such small inputs, running them serially would leave most cores idle."""

    def run_query(name, data):
        result_df = QUERIES[name].run(
            sharded if data == "shuffled" else spark, folders[data]
        )
        return get_physical_plan(result_df), result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "shuffled", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, data, outcomes, folders):
    plan, result = outcomes[name, data].result()
    assert not FORBIDDEN_PLAN_NODES.search(plan)
    assert (
        data != "awkward" or result.num_rows
    ), "the awkward data is made to give every query rows"
    if QUERIES[name].sql:
        assert_tables_equal(result, run_duckdb_sql(QUERIES[name].sql, folders[data]))
