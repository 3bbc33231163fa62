"""Tests that queries on stored buyer sets exactly match the source rows, regardless of update history."""

from __future__ import annotations

import json
import random

import pytest

from marginscope import cli
from marginscope.analytics.buyer_sets import BuyerSets
from marginscope.sources import MonthlyTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    fact_of,
    rows_of,
    make_sale,
    stop,
    tool,
    write_input_tables,
)

REGIONS = ("East", "West", None)
WINTER = ("2026-01", "2026-02")
MARCH = ("2026-03", "2026-03")


def orders(day: str, account_ids: range) -> list[dict]:
    rng = random.Random(account_ids.start)
    return [
        make_sale(
            day,
            parentname=f"Firm {account_id}",
            price_branch_region=rng.choice(REGIONS),
            master2=rng.choice("AB"),
        )
        for account_id in rng.choices(account_ids, k=400)
    ]


def get_region_buyers(lines: list[dict], region: str | None) -> set[str]:
    return {
        line["parentname"] for line in lines if line["price_branch_region"] == region
    }


def test_incremental_updates_merge_exactly_after_crash_and_retry(
    spark, tmp_path, monkeypatch
):
    january = orders("2026-01-05", range(200))
    february = orders("2026-02-05", range(90, 260))
    march = orders("2026-03-05", range(150, 400))
    superseded = orders("2026-02-05", range(500, 600))
    ignored = [
        make_sale(parentname=None),
        make_sale(period_month="2026-01 "),
        make_sale(sales_amt=-5),
        tool("2026-03-02", 50),
    ]
    BuyerSets(spark, str(tmp_path)).update(
        fact_of(spark, january + superseded + ignored)
    )
    update_args = fact_of(spark, february + march + ignored), ["2026-02", "2026-03"]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MonthlyTable, "replace", stop)
        BuyerSets(spark, str(tmp_path)).update(*update_args)
    (buyer_sets := BuyerSets(spark, str(tmp_path))).update(*update_args)

    region_buyers = [
        (
            region,
            get_region_buyers(january + february, region),
            get_region_buyers(march, region),
        )
        for region in REGIONS
    ]
    expected_counts = [
        (region, *map(len, (old, new, old & new, new - old, old - new)))
        for region, old, new in region_buyers
    ]
    assert_same_rows(
        rows_of(buyer_sets.movement(WINTER, MARCH, ["region"])), expected_counts
    )
    expected_lost = [
        (region, name) for region, old, new in region_buyers for name in old - new
    ]
    assert_same_rows(rows_of(buyer_sets.lost(WINTER, MARCH, ["region"])), expected_lost)
    all_buyers = {line["parentname"] for line in january + february + march}
    assert rows_of(buyer_sets.count(("2020-01", "2026-12"))) == [(len(all_buyers),)]


def test_empty_store_has_no_buyers_and_rejects_invalid_arguments(spark, tmp_path):
    buyer_sets = BuyerSets(spark, str(tmp_path))
    assert (
        rows_of(buyer_sets.count(WINTER)) == [(0,)]
        and buyer_sets.lost(WINTER, MARCH).isEmpty()
    )
    for month_range, group_by in (
        (WINTER[::-1], []),
        (("2026-1", "2026-02"), []),
        (WINTER, ["word"]),
    ):
        with pytest.raises(ValueError):
            buyer_sets.count(month_range, group_by)


def test_cli_queries_stored_sets_without_source_data(spark, tmp_path, capsys):
    folder = write_input_tables(
        tmp_path / "input",
        margin_fact=[make_sale(), make_sale("2026-03-02", parentname="Birch")],
    )
    output_args = ["--output", str(tmp_path / "sets")]
    cli.execute(["store-buyers", "--input", folder, *output_args], spark)
    cli.execute(
        [
            "buyers",
            *output_args,
            "--months",
            *MARCH,
            "--lost-since",
            *WINTER,
            "--by",
            "region",
        ],
        spark,
    )
    assert json.loads(capsys.readouterr().out) == {
        "REGION": "East",
        "PARENTNAME": "Alder",
    }
