"""Tests for chat repair. All chat turns are synthetic, and most are intentionally malformed."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from marginscope.llm.chat_repair import repair_chats, repair_report, repaired_log
from marginscope.llm.queries import read_table
from marginscope.llm.turn_alignment import align
from tests.llm import brute_force
from tests.llm.corpus import rows_in
from tests.support import assert_same_rows, rows_of, create_df

COLUMNS = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant", "user", "assistant", "system", "tool", "agent", "", None)


def brute_force_repair_reports(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        brute_force.build_repair_report(conv_id, turns)
        for conv_id, turns in conversations.items()
    ]


def make_malformed_chat(
    conv_id: int | None, n_turns: int, rng: random.Random
) -> list[tuple]:
    def random_text() -> str | None:
        return rng.choice(
            [
                None,
                " \n",
                "Again.",
                f"cut {rng.random()}",
                *[f"Line {rng.random()}? \t"] * 5,
            ]
        )

    return [
        (
            conv_id,
            rng.choice([None, *range(-3, 2 * n_turns)]),
            rng.choice(ROLES),
            random_text(),
        )
        for _ in range(n_turns)
    ]


def test_align_returns_lexicographically_first_min_cost_edit_script():
    for n_turns in range(5):
        for turns in product([*product("sua?", "-t"), "ub"], repeat=n_turns):
            templates = {"-": "{}.", "t": "{}", "b": ""}
            rows = [
                (pos, initial, templates[defect].format(pos))
                for pos, (initial, defect) in enumerate(turns)
            ]
            initials, defects = ("".join(turn[i] for turn in turns) for i in (0, 1))
            assert (
                align(initials, defects)[:2]
                == brute_force.build_repair_report(0, rows)[6:8]
            )


def test_report_matches_brute_force(spark, corpus):
    log_df = read_table(spark, corpus, "conversations")
    expected = brute_force_repair_reports(
        rows_in(corpus, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(rows_of(repair_report(repair_chats(log_df), log_df)), expected)


@pytest.mark.parametrize(("part_turns", "fan_in"), [(32, 256), (1, 7), (4, 2)])
def test_multipart_repair_is_globally_optimal(spark, configure, part_turns, fan_in):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(part_turns)
    rows = [
        row
        for conv_id in (None, *range(150))
        for row in make_malformed_chat(conv_id, rng.randint(1, 14), rng)
    ]
    rows += make_malformed_chat(900, 100, rng) + make_malformed_chat(901, 2, rng) * 30
    rng.shuffle(rows)
    log_df = create_df(spark, rows, COLUMNS)
    repaired_df = repair_chats(log_df, part_turns, fan_in)
    assert (
        max(len(row.audit.replace("I", "")) for row in repaired_df.collect())
        == part_turns
    )
    assert_same_rows(
        rows_of(repair_report(repaired_df, log_df)), brute_force_repair_reports(rows)
    )


def test_turn_numbers_are_preserved_and_null_for_inserted_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And"),
    ]
    log_df = create_df(
        spark,
        [(1, 2 * turn, *message) for turn, message in enumerate(messages)],
        COLUMNS,
    )
    [chat] = repair_chats(log_df).collect()
    assert (
        chat.gaps,
        chat.duplicate,
        chat.truncated,
        chat.illegal,
        chat.cost,
        chat.audit,
    ) == (4, 1, 1, 3, 8, "KKDIKR")
    assert list(map(tuple, chat.turns)) == [
        (0, "system", "Be brief."),
        (2, "user", "Hi!"),
        (None, "assistant", ""),
        (6, "user", "Hello."),
        (8, "assistant", "And"),
    ]


def test_reports_zeros_for_conversation_without_turns(spark):
    report_df = repair_report(
        repair_chats(create_df(spark, [], COLUMNS)),
        create_df(spark, [(3,), (3,)], "conv_id long"),
    )
    assert rows_of(report_df) == [(3, 0, 0, 0, 0, 0, 0, "", brute_force.sha256(""))]


def test_repaired_log_has_valid_role_order_and_consecutive_turns_across_parts(spark):
    rng = random.Random(5)
    rows = [
        row
        for conv_id in (None, *range(40))
        for row in make_malformed_chat(conv_id, rng.randint(1, 14), rng)
    ]
    chats = defaultdict(list)
    for turn in (
        repaired_log(repair_chats(create_df(spark, rows, COLUMNS), part_turns=4))
        .orderBy("turn")
        .collect()
    ):
        assert turn.turn == len(chats[turn.conv_id]) and (
            turn.text or turn.logged_turn is None
        )
        chats[turn.conv_id].append(turn)
    for conv_id, *_, digest in brute_force_repair_reports(rows):
        assert re.fullmatch(
            "(s?(ua)+)?", "".join(turn.role[0] for turn in chats[conv_id])
        )
        assert (
            brute_force.sha256(
                "\n".join(f"{turn.role}:{turn.text}" for turn in chats[conv_id])
            )
            == digest
        )
    assert repaired_log(repair_chats(create_df(spark, [], COLUMNS))).isEmpty()
