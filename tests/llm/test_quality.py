from __future__ import annotations

import math

import numpy as np
import pytest

from marginscope.llm import queries
from marginscope.llm.columns import sample_texts
from marginscope.llm.quality_model import fit_quality_model, hash_features
from marginscope.llm.quality_rules import (
    RULES,
    Rule,
    apply_rules,
    compute_greedy_order,
    order_rules,
)
from marginscope.llm.text_profile import TextProfile
from marginscope.llm.weak_labels import LABELLERS, Labeller, fit_label_model
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_prose,
    rows_in,
)
from tests.support import assert_same_rows, rows_of

CLEAN_TEXT = make_prose(200, 1)

# Each text deliberately contains the defect that its rule should detect.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(49, 1),
    "repeated_phrases": f"{make_prose(40, 1)} {make_prose(40, 1)}",
    "repeated_lines": "menu\n" * 20 + CLEAN_TEXT,
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "few_letters": CLEAN_TEXT.replace(" ", " 12.5 "),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f"• {word}" for word in CLEAN_TEXT.split()),
    "cut_off_lines": CLEAN_TEXT.replace(". ", "...\n"),
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_its_defect_and_accepts_clean_text(rule):
    assert rule.rejects(TextProfile(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(TextProfile(CLEAN_TEXT.encode()))
    assert not rule.rejects(TextProfile(make_prose(50, 1).encode()))


def test_report_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in rows_in(corpus, "documents", "doc_id", "text"):
        counts = brute_force.compute_text_stats(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        passes_all = not any(
            [rule.rejects(TextProfile((text or "").encode())) for rule in RULES]
        )
        expected.append((doc_id, *counts, failed, passes_all and not failed))
    assert_same_rows(rows_of(queries.quality_verdicts(spark, corpus)), expected)


def test_rules_agree_with_manual_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labelled_verdicts = queries.quality_verdicts(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert set(
        rows_of(labelled_verdicts.filter("NOT base_failed"), "quality", "kept")
    ) == {(1, True), (0, False)}


def test_greedy_order_accounts_for_cost_and_ignores_already_rejected_rows():
    rejected = np.array(
        [[1, 1, 0, 1, 0], [1, 1, 0, 1, 0], [0, 0, 1, 1, 0], [0, 0, 0, 0, 0]], bool
    )
    assert compute_greedy_order(rejected, np.array([2.0, 1.0, 5.0, 100.0, 0.5])) == [
        1,
        2,
        4,
        0,
        3,
    ]


def test_rule_cascade_short_circuits_on_first_rejection(spark):
    docs = create_documents_df(spark, [f"text {i}" for i in range(50)])
    sampled = {row.text.encode() for row in sample_texts(docs, 5).collect()}
    assert len(sampled) == 5
    assert sampled == {
        row.text.encode() for row in sample_texts(docs.repartition(3), 5).collect()
    }
    rules = [
        Rule(
            "fails_outside_the_sample",
            lambda profile: 1 / (profile.text in sampled) < 0,
        ),
        Rule("all", lambda _: True),
    ]
    assert [rule.name for rule in order_rules(docs, rules, 5)] == [
        "all",
        "fails_outside_the_sample",
    ]
    assert rows_of(apply_rules(docs, rules, 5), "rejected_by") == [("all",)] * 50


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.8, 0.7, 0.6, 0.85])
    y_true = rng.choice([-1, 1], (50_000, 1), p=[0.2, 0.8])
    votes = np.where(rng.random((len(y_true), 5)) < accuracies, y_true, -y_true) * (
        rng.random((len(y_true), 5)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.8, *accuracies], abs=0.02
    )


def brute_force_label_model(votes: list[list[int]]) -> list[float]:
    """Estimate the good-document prior and labeller accuracies by EM, with one posterior per document per iteration."""
    good_prior, accuracies = 0.5, [0.7] * len(votes[0])
    for _ in range(100):
        correct_counts, vote_counts, good_count = (
            [7.0] * len(accuracies),
            [10] * len(accuracies),
            5.0,
        )
        for doc_votes in votes:
            cast_votes = [(i, vote) for i, vote in enumerate(doc_votes) if vote]
            p_good, p_bad = (
                prior
                * math.prod(
                    accuracies[i] if vote == label else 1 - accuracies[i]
                    for i, vote in cast_votes
                )
                for label, prior in ((1, good_prior), (-1, 1 - good_prior))
            )
            good_count += p_good / (p_good + p_bad)
            for i, vote in cast_votes:
                correct_counts[i] += (p_good if vote == 1 else p_bad) / (p_good + p_bad)
                vote_counts[i] += 1
        good_prior, accuracies = good_count / (len(votes) + 10), [
            min(max(correct / n, 0.5), 0.99)
            for correct, n in zip(correct_counts, vote_counts)
        ]
    return [good_prior, *accuracies]


def test_model_matches_brute_force_and_downweights_noisy_labeller(
    spark, data_dir, awkward_corpus
):
    corpus_dir = str(data_dir / "sf0.01")
    labellers = [
        *LABELLERS,
        Labeller("coin", lambda profile: profile.n_words % 2, lambda _: True),
    ]
    model = fit_quality_model(
        queries.read_table(spark, corpus_dir, "documents"), labellers
    )
    profiles = [
        TextProfile(text.encode())
        for (text,) in rows_in(corpus_dir, "documents", "text")
    ]
    expected = brute_force_label_model(
        [[labeller.vote(profile) for labeller in labellers] for profile in profiles]
    )
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        expected, abs=1e-6
    )
    assert (
        model.accuracies.pop("coin")
        < 0.55
        < 0.7
        < min(model.good_share, *model.accuracies.values())
    )

    docs = queries.read_table(spark, awkward_corpus, "documents")
    for row in model.score(docs.withColumn("quality_score", docs["key"])).collect():
        features = hash_features((row.text or "").encode(), len(model.weights))
        probability = 1 / (
            1 + math.exp(-math.sumprod(features.tolist(), model.weights.tolist()))
        )
        assert row.quality_score == pytest.approx(
            probability if brute_force.split_on_whitespace(row.text) else 0, abs=1e-5
        )
        assert all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def test_classifier_agrees_with_manual_labels_on_held_out_documents(spark, data_dir):
    docs, labels = (
        queries.read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs.join(labels, "doc_id", "left_anti"))
    quality, score = np.array(
        rows_of(model.score(docs.join(labels, "doc_id")), "quality", "quality_score")
    ).T
    assert np.mean(score[quality == 1] >= 0.5) > 0.97
    assert np.mean(score[quality == 0] < 0.5) > 0.9


def test_every_row_gets_a_score(spark, corpus):
    docs = rows_in(corpus, "documents", "doc_id", "text")
    scored = rows_of(queries.quality_scores(spark, corpus))
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in docs])
    assert all(
        0 <= score <= 1 and is_kept == (score >= 0.5) for _, score, is_kept in scored
    )
    empty_doc_ids = {
        doc_id for doc_id, text in docs if not brute_force.split_on_whitespace(text)
    }
    assert all(score == 0 for doc_id, score, _ in scored if doc_id in empty_doc_ids)
