"""Tests that bitmap rollups replicate bitmaps in tasks of bounded size and never shuffle the copies."""

from __future__ import annotations

import re

import pytest

from marginscope.analytics import queries
from marginscope.operators import bitmaps
from tests.support import get_final_plan, make_sale, write_input_tables


@pytest.fixture
def shuffles_by_word(spark, tmp_path, monkeypatch):
    """Provide a function that runs a query and returns the partition count of each shuffle on ``word``."""
    monkeypatch.setattr(bitmaps, "_ROWS_PER_TASK", 48, raising=False)

    def get_partition_counts(query, num_accounts: int) -> list[int]:
        folder = write_input_tables(
            tmp_path,
            margin_fact=[
                make_sale(parentname=f"Firm {i}") for i in range(num_accounts)
            ],
        )
        plan = get_final_plan(query(spark, folder)).partition("== Initial Plan ==")[0]
        return [
            int(count)
            for count in re.findall(
                r"Exchange hashpartitioning\(.*word#.*, (\d+)\)", plan
            )
        ]

    return get_partition_counts


def test_margin_cube_partition_count_scales_with_row_count(spark, shuffles_by_word):
    cores = spark.sparkContext.defaultParallelism
    assert shuffles_by_word(queries.margin_cube, 6 * cores) == [2 * cores + 1]


def test_item_group_reach_partition_count_scales_with_row_count(
    spark, shuffles_by_word
):
    cores = spark.sparkContext.defaultParallelism
    assert shuffles_by_word(queries.item_group_reach, 8 * cores) == [2 * cores + 1]
