"""Rule-based quality filtering as a short-circuit cascade, ordered by rejections per unit of cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginscope.llm.batches import Columns, with_computed_columns
from marginscope.llm.columns import sample_texts
from marginscope.llm.text_profile import TextProfile

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextProfile], bool]


RULES = (
    Rule("too_short", lambda profile: profile.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda profile: 100 * profile.n_repeat_words
        > MAX_REPEATED_PERCENT * profile.n_words,
    ),
    Rule("repeated_lines", lambda profile: profile.dup_line_share > 0.5),
    Rule("odd_word_length", lambda profile: not 3 <= profile.mean_word_length <= 10),
    Rule("many_symbols", lambda profile: profile.symbols_per_word > 0.1),
    Rule("few_letters", lambda profile: profile.letterless_share > 0.3),
    Rule("shouting", lambda profile: profile.capital_share > 0.4),
    Rule(
        "bullet_list",
        lambda profile: profile.bullet_line_share > 0.9 and len(profile.lines) > 3,
    ),
    Rule(
        "cut_off_lines",
        lambda profile: profile.ellipsis_line_share > 0.3 and len(profile.lines) > 3,
    ),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> list[Rule]:
    """Order the rules by rejections per second, measured on at most ``sample_rows`` documents.

    Rules overlap, so each is ranked on the documents that passed the earlier ones. Rules that reject none of the
    remaining documents come last, cheapest first.
    """

    def measure_rules(texts: pa.Array) -> Columns:
        trials = [
            [_time_rule(rule, text) for rule in rules] for text in texts.to_pylist()
        ]
        return {
            "rejected": [[rejected for rejected, _ in trial] for trial in trials],
            "nanoseconds": [
                [nanoseconds for _, nanoseconds in trial] for trial in trials
            ],
        }

    schema = "rejected array<boolean>, nanoseconds array<bigint>"
    trials = (
        with_computed_columns(sample_texts(docs, sample_rows), schema, measure_rules)
        .drop("text")
        .collect()
    )
    if not trials:
        return list(rules)
    rejected = np.array([trial.rejected for trial in trials], bool)
    costs = np.mean([trial.nanoseconds for trial in trials], axis=0) + 1
    return [rules[index] for index in compute_greedy_order(rejected, costs)]


def compute_greedy_order(rejected: np.ndarray, costs: np.ndarray) -> list[int]:
    """Return rule indices in greedy order, given a document-by-rule rejection matrix and per-rule costs."""
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections_per_cost = rejected.sum(axis=0) / costs
        order.append(
            max(
                remaining, key=lambda index: (rejections_per_cost[index], -costs[index])
            )
        )
        remaining.remove(order[-1])
        rejected = rejected[~rejected[:, order[-1]]]
    return order


def _time_rule(rule: Rule, text: bytes) -> tuple[bool, int]:
    start_ns = time.thread_time_ns()
    return bool(rule.rejects(TextProfile(text))), time.thread_time_ns() - start_ns


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 1000,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Add ``rejected_by``, the first rule in the cascade that rejects the full ``text``, or null if none does.

    Sampling only affects rule order. Whether a document is rejected is deterministic, but the reported rule can vary if
    it fails several. ``counts`` lists integer ``TextProfile`` metrics to add to every row, including rejected rows.

    Null and empty texts have no words, so the default rules reject them. Rows are evaluated independently, including
    duplicates. Other columns are preserved; existing columns with the output names are overwritten. Each text must fit
    in a task's memory. Empty input produces empty output.
    """
    cascade = order_rules(docs, rules, sample_rows)

    def evaluate_batch(texts: pa.Array) -> Columns:
        results = {name: [] for name in (*counts, "rejected_by")}
        for profile in map(TextProfile, texts.to_pylist()):
            results["rejected_by"].append(
                next((rule.name for rule in cascade if rule.rejects(profile)), None)
            )
            for name in counts:
                results[name].append(getattr(profile, name))
        return results

    return with_computed_columns(
        docs,
        ", ".join([*(f"{name} long" for name in counts), "rejected_by string"]),
        evaluate_batch,
    )
