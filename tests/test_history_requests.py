"""Account history requests are processed without shuffling fact rows or account name substrings."""

from __future__ import annotations

import re

import pytest

from marginscope.plans import queries as jobs
from marginscope.plans import requests
from marginscope.reports import batches, queries, sql
from tests.support import (
    assert_matches_sql,
    control,
    get_final_plan,
    rows_of,
    count_shuffled_rows,
    make_sale,
    write_input_tables,
)


@pytest.fixture
def folder(tmp_path, configure) -> str:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = [
        make_sale(day, parentname=name)
        for day in ("2025-02-03", "2026-02-03")
        for name in ("Ash", "Elm", "Oak", None)
    ]
    request_rows = [
        {
            "request_id": request_id,
            "report_name": "account_history",
            "account_name": name,
            "month_count": month_count,
        }
        for request_id, name, month_count in ((1, "ash", 24), (2, "e_m", 2), (3, "", 1))
    ]
    return write_input_tables(
        tmp_path,
        margin_fact=lines,
        report_requests=request_rows,
        report_control=[control()],
    )


def test_lines_are_aggregated_before_shuffle(spark, folder, monkeypatch):
    plans = {}
    original_publish = requests.publish_json_records

    def capture_plan_and_publish(report, parent, name):
        plans[name] = get_final_plan(report).partition("== Initial Plan ==")[0]
        original_publish(report, parent, name)

    monkeypatch.setattr(requests, "publish_json_records", capture_plan_and_publish)
    log_df = jobs.answer_report_requests(spark, folder)
    assert sorted(rows_of(log_df, "request_id", "answer_rows")) == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    plan_above_scan = re.split(r"FileScan.*sales_amt", plans["account_history"])[0]
    assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex(
        "Exchange hashpartitioning"
    )


def test_slot_collisions_do_not_mix_account_histories(spark, folder, monkeypatch):
    monkeypatch.setattr(batches, "_SLOT_BITS", 0)
    assert_matches_sql(
        queries.account_history_requests(spark, folder),
        folder,
        sql.ACCOUNT_HISTORY_REQUESTS,
    )


def test_name_substrings_are_not_shuffled(spark, folder, monkeypatch):
    plans = {}
    monkeypatch.setattr(
        batches,
        "stage",
        lambda df, purpose: plans.update({purpose: get_final_plan(df)}) or df,
    )
    queries.account_history_requests(spark, folder)
    assert "hashpartitioning(piece" not in plans["matching-names"]


def write_many_products_input(path) -> str:
    """Write inputs with two accounts buying each of 200 products twice a month, and one with no products or amounts."""
    lines = [
        make_sale(
            day,
            parentname=name,
            item_sn2=item,
            sales_amt=index - 7.25,
            cogs_amt=cost,
            customer_tier=None,
        )
        for day in ("2026-01-05", "2026-02-03")
        for name in ("Ash", "Elm")
        for cost in (0.33, None)
        for index, item in enumerate([None, "", *(f"N{code}" for code in range(199))])
    ]
    lines.append(
        make_sale(
            parentname="Oak",
            item_sn2=None,
            sales_amt=None,
            cogs_amt=None,
            sales_qty=None,
        )
    )
    request_rows = [
        {
            "request_id": request_id,
            "report_name": "account_history",
            "account_name": name,
        }
        for request_id, name in enumerate(["", "ash"])
    ]
    return write_input_tables(path, margin_fact=lines, report_requests=request_rows)


def test_products_are_not_shuffled_as_individual_rows(spark, tmp_path):
    folder = write_many_products_input(tmp_path)
    result_df = queries.account_history_requests(spark, folder)
    assert_matches_sql(result_df, folder, sql.ACCOUNT_HISTORY_REQUESTS)
    assert 0 < count_shuffled_rows(result_df) < 50


def test_large_account_products_are_counted_once_across_sets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_LINES_PER_SET", 100)
    folder = write_many_products_input(tmp_path)
    result_df = queries.account_history_requests(spark, folder)
    assert_matches_sql(result_df, folder, sql.ACCOUNT_HISTORY_REQUESTS)
    assert 50 < count_shuffled_rows(result_df) < 100
