"""Fixtures that run queries and provide their results to tests."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pandas as pd
import pytest
from pyspark.sql import Row

from tests.execution import assert_scalable_plan


class QueryResult(NamedTuple):
    """Column names and collected rows from running a query on a data directory."""

    columns: list[str]
    rows: list[Row]

    def table(self) -> pd.DataFrame:
        """Return the rows as a pandas DataFrame."""
        return pd.DataFrame(self.rows, columns=self.columns)

    def only(self, *columns: str) -> list[tuple]:
        """Return each row as a tuple of the given columns."""
        return [tuple(row[name] for name in columns) for row in self.rows]

    def without(self, *columns: str) -> list[tuple]:
        """Return each row as a tuple, excluding the given columns."""
        return self.only(*(name for name in self.columns if name not in columns))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize tests over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark) -> Iterator[dict[tuple, Future]]:
    """Yield futures for the module's selected queries, run concurrently since small queries mostly wait."""

    def run_query(query: Callable, input_dir: str) -> QueryResult:
        df = query(spark, input_dir)
        assert_scalable_plan(df)
        return QueryResult(df.columns, df.collect())

    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    test_params = (test.callspec.params for test in tests)
    cases = [
        (params["query"], request.getfixturevalue(params["data_dir"]))
        for params in test_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query, data_dir) -> QueryResult:
    """Wait for the test's ``query`` to finish on ``data_dir`` and return its result."""
    return running[query, data_dir].result()
