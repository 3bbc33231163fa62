"""License detection as an exact set-similarity join between text blocks and templates.

A token is a word bigram. Templates are bucketed by length, rounded up to a power of two. Each bucket uses blocks of
twice that length with 50% overlap, so any occurrence of a template fits entirely in one block, regardless of line
wrapping. A block matches a template if it contains at least the threshold fraction of the template's tokens. The length,
prefix and positional filters come from PPJoin (Xiao, Wang, Lin and Yu); they prune only pairs that cannot match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.llm.arrays import changes, segment_index_at, run_bounds
from marginscope.llm.batches import (
    Columns,
    split_batches_by_bytes,
    map_batches,
    with_computed_columns,
)
from marginscope.llm.columns import utf8
from marginscope.llm.license_templates import TEMPLATES, LicenseTemplate
from marginscope.llm.words import TokenizedTexts, lookup_word_ids, split_words

# Cap the total template size because templates are sent to every task.
MAX_TEMPLATE_WORDS = 2**20

_RESULT_SCHEMA = "n_words long, licenses array<struct<label: string, verbatim: boolean, word: bigint, containment: double>>"


class _Match(NamedTuple):
    """The token overlap between a template and the block starting at word offset ``first``."""

    template: int
    first: int
    containment: float
    shared: set[int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and the ``licenses`` detected in each full ``text``. The corpus is read twice and never shuffled.

    Each matching block and template produces one finding, with the block's starting ``word`` offset and its
    ``containment`` score. Verbatim templates produce one finding per exact occurrence instead. Word offsets are 0-based,
    and matching ignores ASCII case and punctuation. A match is dropped if another license in the same family matches an
    overlapping block better and covers all of its tokens, so a non-commercial notice is not also reported as permissive.

    Null or empty texts have no words and no findings, each text must fit in a single task, and an empty input returns
    no rows. Rows are scanned independently, including duplicates. Other columns pass through unless their names collide
    with the output columns.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0 and up to 1")
    tokens = TemplateTokens(templates)
    frequencies = _token_frequencies(docs, tokens)
    indexes = {
        stride: ContainmentIndex(
            [tokens.sets[template_id] for template_id in template_ids],
            frequencies,
            threshold,
        )
        for stride, template_ids in tokens.classes.items()
    }

    def scan_batch(texts: pa.Array) -> Columns:
        words = TokenizedTexts.split(texts)
        word_ids = lookup_word_ids(words.values, tokens.vocabulary)
        occurrences = tokens.occurrences(word_ids, words.bounds)
        matches = defaultdict(list)
        for stride, index in indexes.items():
            for doc_index, block_start, block in tokens.blocks(
                *occurrences, words.bounds, stride, index.least_overlap
            ):
                for set_id, containment in index.matches(block):
                    template_id = tokens.classes[stride][set_id]
                    matches[doc_index].append(
                        _Match(
                            template_id,
                            block_start,
                            containment,
                            tokens.sets[template_id].intersection(block),
                        )
                    )

        findings = [[] for _ in range(len(texts))]
        for doc_index, doc_matches in matches.items():
            for template_id, block_start, containment, _ in _drop_redundant_matches(
                doc_matches, templates, tokens
            ):
                template, positions = templates[template_id], [block_start]
                if template.verbatim:
                    positions = tokens.places(
                        template_id,
                        word_ids[words.bounds[doc_index] : words.bounds[doc_index + 1]],
                        block_start,
                    )
                findings[doc_index] += [
                    (template.label, template.verbatim, position, containment)
                    for position in positions
                ]
        return {"n_words": np.diff(words.bounds), "licenses": findings}

    return with_computed_columns(docs, _RESULT_SCHEMA, scan_batch)


def _drop_redundant_matches(
    matches: list[_Match], templates: Sequence[LicenseTemplate], tokens: TemplateTokens
) -> Iterator[_Match]:
    """Filter out a document's matches that are subsumed by a better match for another license in the same family."""
    by_block = defaultdict(list)
    for match in matches:
        by_block[
            templates[match.template].family,
            tokens.strides[match.template],
            match.first,
        ].append(match)

    def find_overlapping_siblings(match: _Match) -> Iterator[_Match]:
        template = templates[match.template]
        block_stop = match.first + 2 * tokens.strides[match.template]
        for stride in (
            tokens.classes if template.family and not template.verbatim else ()
        ):
            for block_start in range(
                (match.first // stride - 1) * stride, block_stop, stride
            ):
                candidates = by_block.get((template.family, stride, block_start), ())
                yield from (
                    other
                    for other in candidates
                    if templates[other.template].label != template.label
                )

    def subsumes(other: _Match, match: _Match) -> bool:
        is_better = (other.containment, len(other.shared)) > (
            match.containment,
            len(match.shared),
        )
        return is_better and match.shared <= other.shared

    return (
        match
        for match in matches
        if not any(subsumes(other, match) for other in find_overlapping_siblings(match))
    )


class TemplateTokens:
    """Assigns ids to template tokens and finds them in texts. Other tokens cannot contribute to an overlap.

    ``strides`` holds each template's block stride, and ``classes`` maps each stride to its template ids.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        phrases = [split_words(template.text) for template in templates]
        if (
            min(map(len, phrases), default=0) < 2
            or sum(map(len, phrases)) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"give templates of at least 2 words each and at most {MAX_TEMPLATE_WORDS} in all"
            )
        word_to_id = {
            word: word_id for word_id, word in enumerate(sorted(set().union(*phrases)))
        }
        self.vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._wordings = [[word_to_id[word] for word in phrase] for phrase in phrases]
        self.strides = [1 << (len(phrase) - 1).bit_length() for phrase in phrases]
        self.classes = {}
        for template_id, stride in enumerate(self.strides):
            self.classes.setdefault(stride, []).append(template_id)
        bigrams = [
            [left * len(word_to_id) + right for left, right in pairwise(phrase)]
            for phrase in self._wordings
        ]
        self._pairs = np.unique(np.concatenate(bigrams))
        self.sets = [
            set(np.searchsorted(self._pairs, template_bigrams).tolist())
            for template_bigrams in bigrams
        ]

    def __len__(self) -> int:
        return len(self._pairs)

    def occurrences(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and token id of each template token found in a batch."""
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigrams = word_ids[positions] * len(self.vocabulary) + word_ids[positions + 1]
        tokens = np.searchsorted(self._pairs, bigrams)
        is_match = (self._pairs.take(tokens, mode="clip") == bigrams) & ~np.isin(
            positions + 1, bounds, kind="table"
        )
        return positions[is_match], tokens[is_match]

    def blocks(
        self,
        positions: np.ndarray,
        tokens: np.ndarray,
        bounds: np.ndarray,
        stride: int,
        min_overlap: np.ndarray,
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the document index, starting word offset and distinct tokens of each candidate block.

        A block is a candidate if its distinct token count reaches the ``min_overlap`` of at least one of its tokens.
        """
        offsets = positions - bounds[segment_index_at(bounds, positions)]
        block_starts = positions - offsets % stride
        has_previous = offsets >= stride
        all_starts = np.concatenate([block_starts, block_starts[has_previous] - stride])
        keys = np.sort(
            all_starts * len(self) + np.concatenate([tokens, tokens[has_previous]])
        )
        all_starts, tokens = np.divmod(keys[changes(keys)], len(self))
        block_bounds = run_bounds(all_starts)
        candidates = np.flatnonzero(
            np.diff(block_bounds)
            >= np.minimum.reduceat(min_overlap[tokens], block_bounds[:-1])
        )
        for start, stop, doc_index in zip(
            block_bounds[candidates],
            block_bounds[candidates + 1],
            segment_index_at(bounds, all_starts[block_bounds[candidates]]),
        ):
            yield doc_index, int(all_starts[start] - bounds[doc_index]), tokens[
                start:stop
            ].tolist()

    def places(
        self, template_id: int, word_ids: np.ndarray, block_start: int
    ) -> list[int]:
        """Return the offsets of exact template matches starting in the block's first half, which no later block covers."""
        phrase = self._wordings[template_id]
        stride = self.strides[template_id]
        block = word_ids[block_start : block_start + 2 * stride].tolist()
        return [
            block_start + offset
            for offset in range(stride)
            if block[offset : offset + len(phrase)] == phrase
        ]


class ContainmentIndex:
    """An inverted index that finds every set whose containment in a block meets the threshold.

    Tokens are compared rarest first. ``least_overlap`` holds, for each token, the minimum number of tokens a block needs
    to match any set in that token's posting list.
    """

    def __init__(
        self, sets: Sequence[set[int]], frequencies: np.ndarray, threshold: float
    ):
        self._rank = np.argsort(np.argsort(frequencies, kind="stable")).tolist()
        self._sets = sets
        self._needed = [
            max(math.ceil(threshold * len(tokens) - 1e-9), 1) for tokens in sets
        ]
        self.least_overlap = np.full(len(frequencies), np.inf)
        # Prefix filter: if a match may miss up to k of a set's tokens, the block must contain one of the k + 1 rarest.
        self._postings = defaultdict(list)
        for set_id, (tokens, min_overlap) in enumerate(zip(sets, self._needed)):
            for position, token in enumerate(
                self._rarest_first(tokens)[: len(tokens) - min_overlap + 1]
            ):
                self._postings[token].append((set_id, len(tokens) - position))
                self.least_overlap[token] = min(self.least_overlap[token], min_overlap)

    def _rarest_first(self, tokens: Iterable[int]) -> list[int]:
        return sorted(tokens, key=self._rank.__getitem__)

    def matches(self, block: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Yield the id and containment score of each set that matches a block of distinct tokens."""
        overlaps, pruned = defaultdict(int), set()
        for position, token in enumerate(self._rarest_first(block)):
            for set_id, remaining_in_set in self._postings.get(token, ()):
                # Length filter, then positional filter: prune sets that fall short even if all remaining tokens match.
                if len(block) < self._needed[set_id]:
                    continue
                if (
                    overlaps[set_id] + min(remaining_in_set, len(block) - position)
                    < self._needed[set_id]
                ):
                    pruned.add(set_id)
                overlaps[set_id] += 1
        for set_id in sorted(overlaps.keys() - pruned):
            overlap = len(self._sets[set_id].intersection(block))
            if overlap >= self._needed[set_id]:
                yield set_id, overlap / len(self._sets[set_id])


def _token_frequencies(docs: DataFrame, tokens: TemplateTokens) -> np.ndarray:
    """Count the occurrences of each template token across the corpus."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(tokens), np.int64)
        for batch in split_batches_by_bytes(batches, 2**20):
            words = TokenizedTexts.split(batch["text"])
            np.add.at(
                counts,
                tokens.occurrences(
                    lookup_word_ids(words.values, tokens.vocabulary), words.bounds
                )[1],
                1,
            )
        yield {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(utf8().alias("text")), "token long, uses long", count_tokens
    )
    frequencies = np.zeros(len(tokens), np.int64)
    for token, count in partial_counts.groupBy("token").agg(F.sum("uses")).collect():
        frequencies[token] = count
    return frequencies
