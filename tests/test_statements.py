"""Compare every query that has an exact result with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatwatch import catalog, sql
from tests.compare import assert_same_table, run_sql


def check(spark, name, data_dir):
    result = catalog.QUERIES[name](spark, data_dir)
    assert_same_table(result, run_sql(sql.load_statement(name), data_dir))


@pytest.fixture(scope="module", params=["tiny_data", "hostile_data", "empty_data"])
def checks(request, spark, configured, huge_settings):
    """Run the selected checks on one dataset concurrently, since small queries mostly wait.

    The `hostile_data` dataset uses `huge_settings` to exercise the large-scale code paths.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    ]
    with configured(huge_settings if request.param == "hostile_data" else {}):
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(check, spark, name, data_dir) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.available())
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
