"""Jobs that stage intermediate state return the same result after shuffle output is lost."""

from __future__ import annotations

import pytest

from marginscope.analytics import queries
from marginscope.analytics.sql import accounts, firms
from tests.losses import run_with_shuffle_loss
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.account_top_parent, firms.ACCOUNT_TOP_PARENT),
        (queries.customer_profit_concentration, accounts.CUSTOMER_PROFIT_CONCENTRATION),
    ],
    ids=["iteration", "ranges"],
)
def test_lost_shuffle_output_is_recomputed(
    spark, data_dir, configure, query, statement
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    input_dir = str(data_dir / "sf0.1")
    assert run_with_shuffle_loss(
        spark, lambda: assert_matches_sql(query(spark, input_dir), input_dir, statement)
    )
