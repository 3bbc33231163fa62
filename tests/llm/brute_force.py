"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def sliding_windows(sequence: Sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def repeated_spans(
    texts: Sequence[str | None], size: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        window_hash
        for text in encoded
        for window_hash in map(hash, sliding_windows(text, size))
    )
    result = []
    for text in encoded:
        spans = []
        for start in (
            pos
            for pos, window in enumerate(sliding_windows(text, size))
            if hash_counts[hash(window)] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + size,
                )
            )
        result.append(spans)
    return result


def outside(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    remaining_bytes = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del remaining_bytes[start:stop]
    return bytes(remaining_bytes)


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_benchmark_matches(
    text: str | None, items: Sequence[tuple], ngram_size: int
) -> tuple[set[int], list[str]]:
    """Return the matched word positions and the IDs of the benchmark items that match them."""
    words = tuple(split_normalized_words(text))
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := tuple(split_normalized_words(item_text)):
            length = min(ngram_size, len(item_words))
            item_ngrams = set(sliding_windows(item_words, length))
            for start in (
                pos
                for pos, ngram in enumerate(sliding_windows(words, length))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return matched_positions, sorted(str(item_id) for item_id in matched_ids - {None})


def remove_benchmark_matches(
    text: str, items: Sequence[tuple], ngram_size: int
) -> list[str]:
    """Repeatedly remove benchmark matches until none are left, and return the remaining words."""
    words = split_normalized_words(text)
    while matched_positions := find_benchmark_matches(
        " ".join(words), items, ngram_size
    )[0]:
        words = [word for pos, word in enumerate(words) if pos not in matched_positions]
    return words


def simhash(text: str | None) -> int:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWER))
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_by_hamming_distance(
    codes: Sequence[int], max_distance: int
) -> list[set[int]]:
    unvisited, clusters = set(codes), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                code
                for code in unvisited
                if ((code ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster.extend(neighbors)
        clusters.append(set(cluster))
    return clusters


def compute_capped_targets(
    sizes: dict, weights: dict, total: int, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = Fraction(
            total - sum(capped.values()),
            sum(weights[source] for source in uncapped) or 1,
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {
                **capped,
                **{source: scale * weights[source] for source in uncapped},
            }
        capped.update(newly_capped)


def shingle_set(text: str | None, size: int = 5) -> set[str]:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWER))
    return {
        " ".join(shingle)
        for shingle in sliding_windows(words, min(size, len(words)))
        if words
    }


def build_near_duplicate_report(
    docs: Sequence[tuple], min_jaccard_pct: int, shingle_size: int = 5
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity.

    Return each document's ID, its shingle count, the minimum ID in its cluster and whether the two IDs are equal.
    """
    shingle_sets = [shingle_set(text, shingle_size) for _, text in docs]
    unvisited, report = set(range(len(docs))), []
    while unvisited:
        cluster = [unvisited.pop()]
        for shingles in (
            shingle_sets[member] for member in cluster if shingle_sets[member]
        ):
            overlaps = {
                other: len(shingles & shingle_sets[other]) for other in unvisited
            }
            neighbors = {
                other
                for other, n in overlaps.items()
                if 100 * n
                >= min_jaccard_pct * (len(shingles) + len(shingle_sets[other]) - n)
            }
            unvisited -= neighbors
            cluster.extend(neighbors)
        min_id = min(
            (docs[member][0] for member in cluster if docs[member][0] is not None),
            default=None,
        )
        report += [
            (
                docs[member][0],
                len(shingle_sets[member]),
                min_id,
                docs[member][0] == min_id,
            )
            for member in cluster
        ]
    return report


def find_periodic_runs(
    words: Sequence[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, period, length) for each run by comparing the word sequence with itself at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[:-period] == word_ids[period:]).tobytes()
        min_run_pattern = b"\1" * (max(min_words, min_repeats * period) - period)
        stop = 0
        while (start := match_mask.find(min_run_pattern, stop)) >= 0:
            stop = (match_mask + b"\0").index(b"\0", start)
            min_periods.setdefault((start, stop + period - start), period)
    return sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )


def collapsed(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def run_report(doc_id: int | None, words: Sequence[str]) -> tuple:
    runs = find_periodic_runs(words)
    longest_run = [None] * 4
    if runs:
        start, period, length = max(runs, key=lambda run: run[2])
        longest_run = [start, length, period, 1000 * length // period]
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    )
    return (
        doc_id,
        len(runs),
        *longest_run,
        sha256(serialized_runs),
        sha256(collapsed(words, runs)),
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_repair_report(conv_id: int | None, rows: Sequence[tuple]) -> tuple:
    """Build the repair report for a conversation's (turn, role, text) rows.

    Tracks the minimum-cost edit script for every valid sequence of role initials.
    """
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_turn, turn, _, _ in rows if has_turn}
    messages = [row[2:] for row in rows]
    defects = []
    for pos, (role, text) in enumerate(messages):
        last_char = "".join(split_on_whitespace(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:pos],
            "cut": last_char not in ".!?",
        }
        defects.append(
            next((defect for defect, detected in checks.items() if detected), None)
        )

    def apply_edits(edits: list[tuple], best: dict[str, tuple]) -> dict[str, tuple]:
        next_best = {}
        for initials, (cost, edit_script, lines) in best.items():
            for op, edit_cost, role, text in edits:
                if re.fullmatch(
                    "s?(ua)*u?",
                    next_initials := initials + (role[:1] or "?" if op != "D" else ""),
                ):
                    repair = (
                        cost + edit_cost,
                        edit_script + op,
                        lines + (f"{role}:{text}",) * (op != "D"),
                    )
                    next_best[next_initials] = min(
                        next_best.get(next_initials, repair), repair
                    )
        return next_best

    def with_insertions(best: dict[str, tuple]) -> dict[str, tuple]:
        for _ in range(2):
            inserted = apply_edits(
                [("I", 2, new_role, "") for new_role in ("user", "assistant")], best
            )
            best = {
                **best,
                **{
                    key: min(repair, best.get(key, repair))
                    for key, repair in inserted.items()
                },
            }
        return best

    best = with_insertions({"": (0, "", ())})
    for (role, text), defect in zip(messages, defects):
        edits = [("D", 3, "", "")]
        if defect in (None, "cut"):
            edits += [("K", 0 + bool(defect), role, text)]
            edits += [
                ("R", 2 + bool(defect), new_role, text)
                for new_role in ("user", "assistant")
            ]
        best = with_insertions(apply_edits(edits, best))
    cost, edit_script, lines = min(
        repair
        for initials, repair in best.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au")
        for a, b in sliding_windows(messages, 2)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "cut"))
    return (
        conv_id,
        n_gaps,
        *defect_counts,
        n_illegal_transitions,
        cost,
        edit_script,
        sha256("\n".join(lines)),
    )
