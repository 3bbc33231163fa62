"""Weak supervision: heuristic labellers and a label model that estimates their accuracies from agreement alone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from marginscope.llm.text_profile import TextProfile

GOOD, ABSTAIN, BAD = 1, 0, -1

# Initial accuracy of every labeller, also used as a prior weighted by a small pseudo-count of votes.
_PRIOR_ACCURACY = 0.7
_PRIOR_VOTES = 10
# Labellers are correlated, so agreement overstates their accuracy. This cap limits the weight of any single vote.
_MAX_ACCURACY = 0.99


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes BAD if ``looks_bad``, GOOD if ``looks_good``, and otherwise abstains.

    It also abstains below ``min_words``, because most ratios are unreliable for very short texts.
    """

    name: str
    looks_bad: Callable[[TextProfile], bool]
    looks_good: Callable[[TextProfile], bool] | None = None
    min_words: int = 20

    def vote(self, profile: TextProfile) -> int:
        if profile.n_words < self.min_words:
            return ABSTAIN
        if self.looks_bad(profile):
            return BAD
        return GOOD if self.looks_good and self.looks_good(profile) else ABSTAIN


def _is_varied(profile: TextProfile) -> bool:
    """Check that the text is not repetitive, since a repeated good sentence has the same ratios as good prose."""
    return profile.compressed_share > 0.3


LABELLERS = (
    Labeller(
        "function_words",
        lambda profile: profile.function_word_share < 0.05,
        lambda profile: profile.function_word_share > 0.12 and _is_varied(profile),
    ),
    Labeller(
        "plain_letters",
        lambda profile: profile.non_letter_share + profile.capital_share > 0.16,
        lambda profile: profile.non_letter_share + profile.capital_share < 0.1
        and _is_varied(profile),
        min_words=5,
    ),
    Labeller(
        "sentences",
        lambda profile: not 0.015 < profile.sentences_per_word < 0.4,
        lambda profile: 0.03 < profile.sentences_per_word < 0.25
        and profile.letterless_share < 0.1
        and _is_varied(profile),
    ),
    Labeller(
        "markup",
        lambda profile: profile.symbols_per_word > 0.1
        or profile.doubled_marks_per_word > 0.1,
        min_words=1,
    ),
    Labeller("dominant_word", lambda profile: profile.top_word_share > 0.25),
    Labeller("redundant", lambda profile: profile.compressed_share < 0.25),
    Labeller("repeated_lines", lambda profile: profile.dup_line_share > 0.5),
    Labeller(
        "small_vocabulary",
        lambda profile: len(profile.word_counts) < 2 * profile.n_words**0.5,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of GOOD for each row of votes, assuming independent labeller errors."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_label_model(
    votes: np.ndarray, counts: Sequence[int], max_iterations: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation.

    ``votes`` holds the distinct vote patterns, and ``counts`` the number of documents per pattern.
    """
    counts = np.asarray(counts, float)
    model = LabelModel(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
    for _ in range(max_iterations):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes == GOOD) + (
            counts - expected_good
        ) @ (votes == BAD)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != ABSTAIN) + _PRIOR_VOTES
        )
        good_share = float(
            (expected_good.sum() + _PRIOR_VOTES / 2) / (counts.sum() + _PRIOR_VOTES)
        )
        previous = model
        model = LabelModel(good_share, np.clip(accuracies, 0.5, _MAX_ACCURACY))
        if (
            max(
                abs(good_share - previous.good_share),
                *np.abs(model.accuracies - previous.accuracies),
            )
            < 1e-9
        ):
            break
    return model
