"""Test every query with an exact result against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import queries
from tallyhouse.session import settings
from tests.support import LARGE_DATA_CONF, DEFINITIONS, assert_matches_definition, sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a future per selected comparison, run concurrently as each barely uses one core."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    selected_queries = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }

    def check_query(name):
        assert_matches_definition(queries()[name](spark, folder), name, folder)

    conf = LARGE_DATA_CONF if request.param == "awkward" else {}
    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_every_query_returns_rows_on_edge_case_data(awkward_folder):
    assert [
        name
        for name, query in DEFINITIONS.items()
        if not len(sql(awkward_folder, query))
    ] == []
