"""Test that each named query with a reference SQL implementation matches its result exactly."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from ledgerflow import plans
from tests.compare import assert_same_table, run_reference_sql

QUERIES = {
    name: function
    for module in pkgutil.iter_modules(plans.__path__, "ledgerflow.plans.")
    for name, function in inspect.getmembers(importlib.import_module(module.name))
    if inspect.isfunction(function) and function.__module__ == module.name
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if resources.files(plans).joinpath("sql", f"{name}.sql").is_file()
]

# Queries whose reference SQL has a different name: (SQL name, generated columns the SQL omits).
QUERIES_WITH_SHARED_SQL = {
    "stream_quote_bars": ("quote_normalize", []),
    "stream_monthly_spending": ("monthly_spending_report", []),
    "stream_inbox_routing": ("routed_names", ["attempts"]),
    "load_lookups": ("added_lookups", ["id"]),
    "load_accounts": ("added_accounts", ["account_type_id", "currency_id"]),
    "load_balances": ("added_balances", ["id"]),
}


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(params["name"] for params in selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITH_SHARED_SQL])
def test_query_matches_reference_sql(results, data_dir, name):
    sql_name, generated_columns = QUERIES_WITH_SHARED_SQL.get(name, (name, []))
    expected = run_reference_sql(sql_name, data_dir)
    assert expected.num_rows > 0
    assert_same_table(results[name].result().drop_columns(generated_columns), expected)
