"""A weakly supervised quality classifier: logistic regression on hashed features, trained on label model posteriors."""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginscope.llm.batches import Columns, with_computed_columns
from marginscope.llm.columns import sample_texts
from marginscope.llm.text_profile import TextProfile
from marginscope.llm.weak_labels import LABELLERS, Labeller, fit_label_model, sigmoid

# n labellers produce up to 3**n vote patterns, all of which are collected to the driver.
MAX_LABELLERS = 12

_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the class prior ``good_share``, labeller ``accuracies``, and ``weights`` per hash bucket."""

    good_share: float
    accuracies: dict[str, float]
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability that the full ``text`` is high quality, without a shuffle.

        Null, empty and blank texts score 0. Each text must fit in a task's memory. Rows are scored independently,
        including duplicates. Other columns are preserved; an existing ``quality_score`` is overwritten.
        """

        def score_batch(texts: pa.Array) -> Columns:
            return {
                "quality_score": [
                    self._chance(text) if text.strip() else 0.0
                    for text in texts.to_pylist()
                ]
            }

        return with_computed_columns(docs, "quality_score double", score_batch)

    def _chance(self, text: bytes) -> float:
        return float(sigmoid(hash_features(text, len(self.weights)) @ self.weights))


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_rows: int = 5000,
    n_buckets: int = 2048,
) -> QualityModel:
    """Estimate labeller accuracies from their votes on all documents, then train the classifier on the soft labels.

    Training uses at most ``sample_rows`` documents, at ``4 * n_buckets`` bytes each. Documents on which all labellers
    abstain are excluded. A model fitted on an empty table scores every non-blank text 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")

    def compute_votes(texts: pa.Array) -> Columns:
        profiles = map(TextProfile, texts.to_pylist())
        return {
            "votes": [
                np.int8([labeller.vote(profile) for labeller in labellers]).tobytes()
                for profile in profiles
            ]
        }

    def compute_votes_and_features(texts: pa.Array) -> Columns:
        return {
            **compute_votes(texts),
            "features": [
                hash_features(text, n_buckets).tobytes() for text in texts.to_pylist()
            ],
        }

    def to_matrix(values: Sequence[bytes], dtype: type, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(values), dtype).reshape(-1, width)

    pattern_counts = sorted(
        with_computed_columns(docs.select("text"), "votes binary", compute_votes)
        .groupBy("votes")
        .count()
        .collect()
    )
    label_model = fit_label_model(
        to_matrix([votes for votes, _ in pattern_counts], np.int8, len(labellers)),
        [count for _, count in pattern_counts],
    )
    sample = with_computed_columns(
        sample_texts(docs, sample_rows),
        "votes binary, features binary",
        compute_votes_and_features,
    )
    sample = sorted(row for row in sample.drop("text").collect() if any(row.votes))
    labels = label_model.posterior(
        to_matrix([row.votes for row in sample], np.int8, len(labellers))
    )
    weights = _fit_logistic(
        to_matrix([row.features for row in sample], np.float32, n_buckets),
        labels.astype(np.float32),
    )
    accuracies = {
        labeller.name: float(value)
        for labeller, value in zip(labellers, label_model.accuracies)
    }
    return QualityModel(label_model.good_share, accuracies, weights)


def hash_features(text: bytes, n_buckets: int) -> np.ndarray:
    """Hash three bags of tokens into one vector: words, character-shape trigrams, and binned document statistics.

    Each bag uses the square roots of its relative frequencies, giving it unit L2 norm regardless of text length.
    """
    words, lines = text.split(), text.split(b"\n")
    shapes = np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8).astype(
        np.uint32
    )
    doc_features = (
        "bias",
        f"words {min(len(words).bit_length(), 8)}",
        f"distinct words {min(8 * len(set(words)) // max(len(words), 1), 4)}",
        f"distinct lines {min(4 * len(set(lines)) // len(lines), 3)}",
    )
    bags = (
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words)),
        (shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]) * np.uint32(0x9E3779B1)
        >> 12,
        np.array([zlib.crc32(feature.encode()) for feature in doc_features], np.uint32),
    )
    frequencies = (
        np.bincount(bag % n_buckets, minlength=n_buckets) / max(len(bag), 1)
        for bag in bags
    )
    return sum(map(np.sqrt, frequencies)).astype(np.float32)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    n_steps: int = 300,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Minimise the cross-entropy against soft labels using Nesterov's accelerated gradient descent."""
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    if not len(features):
        return weights
    lipschitz_bound = (
        float(np.einsum("ij,ij->", features, features)) / (4 * len(features))
        + l2_penalty
    )
    for step in range(n_steps):
        gradient = (sigmoid(features @ lookahead) - labels) @ features / len(
            features
        ) + l2_penalty * lookahead
        prev_weights = weights
        weights = lookahead - gradient / lipschitz_bound
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
