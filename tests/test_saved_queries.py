"""Compare each saved query with its reference SQL, where one exists, on the sample and edge-case datasets."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import marginscope
from marginscope.operators import joins
from marginscope.reports import REPORT_NAMES
from marginscope.saved import get_saved_queries
from tests.support import assert_matches_sql

QUERIES = get_saved_queries()

STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(marginscope.__path__, "marginscope.")
    if "sql" in module.name.split(".")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in QUERIES
}

ORDERED_QUERIES = {
    *REPORT_NAMES,
    "subgroup_performance_channel",
    "top_customers_filtered",
    "product_performance_search",
    "item_groups_in_report_order",
    "biggest_accounts_ever",
}

# Joins without a join key, Python UDFs, and data held on executors instead of in shared storage.
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
    "InMemoryTable",
)


def compare_with_statement(spark, folder: str, name: str) -> None:
    # The month-end close publishes its own views, so use a new session to isolate them from concurrent queries.
    result_df = QUERIES[name](
        spark.newSession() if name == "month_close_run" else spark, folder
    )
    assert_matches_sql(result_df, folder, STATEMENTS[name], name in ORDERED_QUERIES)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["hostile", "sample"])
def comparisons(request, spark, data_dir, hostile_dir):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""
    folder = hostile_dir if request.param == "hostile" else str(data_dir / "sf0.01")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare_with_statement, spark, folder, name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_approximate_queries_on_empty_input_return_no_rows_except_grand_total(
    spark, empty_dir, name
):
    expected = [("ALL", None, None, 0, 0, 0)] if name == "approx_active_counts" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected


@pytest.mark.parametrize(
    "name",
    [
        "top_customers_requests",
        "product_performance_requests",
        "account_history_requests",
    ],
)
def test_request_queries_match_reference_sql_without_broadcast(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    compare_with_statement(session, hostile_dir, name)
