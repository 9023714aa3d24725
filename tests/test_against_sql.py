"""Check queries against their reference SQL, where available, on sample and edge-case data."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from riskloom.cli import discover_queries
from tests.support import assert_same_rows, run_sql


def find_reference_sql(name: str, query) -> str | None:
    sql_module = query.__module__.replace(".queries", ".sql")
    return find_spec(sql_module) and getattr(
        import_module(sql_module), name.upper(), None
    )


QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := find_reference_sql(name, query))
}

# Queries that use a different execution plan for skewed keys.
SKEW_AWARE_QUERIES = [
    "running_balance_alerts",
    "booking_billing_reconciliation",
    "par30_by_vintage",
    "vintage_backtest",
    "agent_productivity",
    "broken_promises",
    "crm_master_mart",
    "score_discrimination",
    "roc_pr_cap_curves",
    "model_performance_monitor",
    "score_psi_monthly",
    "woe_bins",
    "stream_promise_outcomes",
    "stream_payment_attribution",
]


def assert_matches_sql(spark, data_dir: str, name: str) -> None:
    query, sql = QUERIES_WITH_SQL[name]
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "sample": sample_dir}
    selected = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (data, name): pool.submit(assert_matches_sql, spark, data_dirs[data], name)
            for data, name in selected
        }


@pytest.mark.parametrize("data", ["odd", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_forced_skew_handling_matches_reference_sql(
    spark, odd_dir, every_group_is_heavy, name
):
    assert_matches_sql(spark, odd_dir, name)
