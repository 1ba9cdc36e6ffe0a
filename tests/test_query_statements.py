"""Tests that each catalog query matches its reference SQL and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketspark.queries.catalog import get_all_queries, get_reference_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield a future per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(name, data_dir):
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        return result_df, result_df.toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["market"]),
        )
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["sample_market", "awkward_market"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, request, capsys, name, market):
    data_dir = request.getfixturevalue(market)
    expected = run_sql(data_dir, get_reference_sql(QUERIES_WITH_SQL[name]))
    result_df, actual = runs[name, data_dir].result()

    assert expected.num_rows
    assert result_df.columns == expected.column_names
    assert_same_rows(actual, expected)

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
