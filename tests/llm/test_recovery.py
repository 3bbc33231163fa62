"""Test that multi-stage operators return the same result when shuffle data is lost during execution."""

from __future__ import annotations

import pytest

from marginscope.llm import queries
from marginscope.llm.chat_repair import repair_chats, repair_report
from tests.losses import run_with_shuffle_loss
from tests.support import assert_same_rows, rows_of


def periodic_runs(spark, folder):
    return queries.run_report(queries.read_table(spark, folder, "documents"))


def repaired_chats(spark, folder):
    conversations = queries.read_table(spark, folder, "conversations")
    return repair_report(repair_chats(conversations, part_turns=4), conversations)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_spans,
        queries.near_duplicates,
        queries.resembling_documents,
        queries.source_mix,
        queries.warc_round_trip,
        periodic_runs,
        repaired_chats,
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, data_dir, configure, query):
    folder = str(data_dir / "sf0.01")
    expected = rows_of(query(spark, folder))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert run_with_shuffle_loss(
        spark, lambda: assert_same_rows(rows_of(query(spark, folder)), expected)
    )
