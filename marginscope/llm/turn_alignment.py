"""Align a short sequence of turns with the conversation grammar: an optional system turn followed by user/assistant
pairs.

The grammar allows one or two role sequences of each length, so the turns are aligned with each feasible target using
Wagner-Fischer edit distance. The best cost so far bounds both the target lengths to try and, following Ukkonen, the
band of diagonals an alignment can reach.

Turns are passed as two strings: role initials and fault codes. A *state* is the role initial of the last repaired turn,
``START`` before the first turn, or ``END`` once the conversation is complete. An *audit* is an edit script with one
letter per operation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
SOUND = "-"
START, END = "^", "$"

EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Added for every truncated turn that is not deleted.
TRUNCATION_COST = 1

# Minimum extra cost of an insertion or deletion (a move off the diagonal) compared with keeping the turn.
_MIN_INDEL_COST = min(EDIT_COSTS[INSERT], EDIT_COSTS[DELETE] - TRUNCATION_COST)
_ROLES_BY_INITIAL = {"u": "user", "a": "assistant"}

# An alignment path over consecutive chunks of turns: the states at the chunk boundaries, and the total cost.
EditPath = tuple[str, int]


def align(
    initials: str, faults: str, start_state: str = START, end_state: str = END
) -> tuple[int, str, str] | None:
    """Return the cost, audit and repaired initials of the minimum-cost alignment between two states, or ``None``.

    Ties go to the lexicographically smallest audit. Unless ``end_state`` is ``END``, nothing is inserted after the last
    turn; those insertions are left to the next chunk.
    """
    turns = [
        (initial, fault == TRUNCATED)
        for initial, fault in zip(initials, faults)
        if fault in (TRUNCATED, SOUND)
    ]
    min_cost = TRUNCATION_COST * faults.count(TRUNCATED)
    best, edit_budget = None, 0
    while (
        best is None
        and edit_budget < EDIT_COSTS[DELETE] * len(turns) + 3 * EDIT_COSTS[INSERT]
    ):
        edit_budget = 2 * edit_budget + EDIT_COSTS[INSERT]
        best = _find_best_alignment(
            turns, start_state, end_state, min_cost, min_cost + edit_budget
        )
    if best is None:
        return None
    cost, audit, target = best
    return (
        cost + EDIT_COSTS[DELETE] * (len(faults) - len(turns)),
        _with_required_deletions(audit, faults),
        target,
    )


def _find_best_alignment(
    turns: Sequence[tuple[str, bool]],
    start_state: str,
    end_state: str,
    min_cost: int,
    max_cost: int,
) -> tuple[int, str, str] | None:
    best = None
    lengths = range(len(turns) + (max_cost - min_cost) // _MIN_INDEL_COST + 1)
    for length in sorted(lengths, key=lambda length: abs(length - len(turns))):
        remaining_indels = (max_cost - min_cost) // _MIN_INDEL_COST - abs(
            length - len(turns)
        )
        if remaining_indels < 0:
            break
        for target in _enumerate_targets(start_state, end_state, length):
            table = _BandedCostTable(
                turns, target, remaining_indels // 2, may_append=end_state == END
            )
            if table.cost <= max_cost:
                best = min(filter(None, [best, (table.cost, table.audit(), target)]))
                max_cost = table.cost
    return best


def _enumerate_targets(start_state: str, end_state: str, length: int) -> set[str]:
    """Return the role sequences of the given length that the grammar allows between two states."""
    prefixes = {START: ("", "s"), "u": ("a",)}.get(start_state, ("",))
    allowed_ends = (START, "a") if end_state == END else (end_state,)
    candidates = ((prefix + "ua" * length)[:length] for prefix in prefixes)
    return {
        target for target in candidates if (start_state + target)[-1] in allowed_ends
    }


class _BandedCostTable:
    """Edit costs between suffixes of the turns and of the target, within a band of ``slack`` extra diagonals."""

    def __init__(
        self,
        turns: Sequence[tuple[str, bool]],
        target: str,
        slack: int,
        may_append: bool,
    ):
        self._turns = turns
        self._target = target
        self._may_append = may_append
        self._corner = (len(turns), len(target))
        self._rest = costs = {self._corner: 0}
        shift = len(target) - len(turns)
        for row in reversed(range(len(turns) + 1)):
            band = range(
                max(row + min(shift, 0) - slack, 0),
                min(row + max(shift, 0) + slack, len(target)) + 1,
            )
            for column in reversed(band):
                if totals := [total for total, _, _ in self._edits(row, column)]:
                    costs[row, column] = min(totals)
        self.cost = costs.get((0, 0), math.inf)

    def _edits(
        self, row: int, column: int
    ) -> Iterator[tuple[int, str, tuple[int, int]]]:
        """Yield the total cost, operation and next cell for each edit that can lead to a complete alignment."""
        costs = self._rest
        expected = self._target[column : column + 1]
        if (cell := (row + 1, column)) in costs:
            yield EDIT_COSTS[DELETE] + costs[cell], DELETE, cell
        if (
            (cell := (row, column + 1)) in costs
            and expected in _ROLES_BY_INITIAL
            and (self._may_append or row < len(self._turns))
        ):
            yield EDIT_COSTS[INSERT] + costs[cell], INSERT, cell
        if (cell := (row + 1, column + 1)) in costs:
            initial, is_truncated = self._turns[row]
            if initial == expected or expected in _ROLES_BY_INITIAL:
                edit = KEEP if initial == expected else REROLE
                yield EDIT_COSTS[edit] + TRUNCATION_COST * is_truncated + costs[
                    cell
                ], edit, cell

    def audit(self) -> str:
        """Return the lexicographically smallest minimum-cost edit script.

        The table is filled backwards, so it is enough to pick the smallest letter among the cheapest edits at each step.
        """
        edits, cell = [], (0, 0)
        while cell != self._corner:
            _, edit, cell = min(self._edits(*cell))
            edits.append(edit)
        return "".join(edits)


def _with_required_deletions(audit: str, faults: str) -> str:
    """Add deletions for blank and duplicate turns to the audit, as early as possible since ``DELETE`` sorts first."""
    edits, pending = [], iter(audit)
    for fault in faults:
        if fault in (BLANK, DUPLICATE):
            edits.append(DELETE)
        else:
            while (edit := next(pending)) == INSERT:
                edits.append(edit)
            edits.append(edit)
    return "".join([*edits, *pending])


def repaired_turns(audit: str, target: str) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's source index (``None`` if inserted) and new role (``None`` if unchanged)."""
    turns, source_index = [], 0
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else _ROLES_BY_INITIAL[target[len(turns)]]
            turns.append((None if edit == INSERT else source_index, role))
        source_index += edit != INSERT
    return turns


def ways_through(
    initials: str, faults: str, is_first: bool, is_last: bool
) -> list[EditPath]:
    """Return the minimum-cost path through one conversation chunk for each feasible state pair, sorted by audit."""
    states = START + "sua"
    state_pairs = [
        start + end
        for start in (START if is_first else states)
        for end in (END if is_last else states)
    ]
    alignments = [
        (best[1], pair, best[0])
        for pair in state_pairs
        if (best := align(initials, faults, *pair))
    ]
    return [(pair, cost) for _, pair, cost in sorted(alignments)]


def chained(pieces: Iterable[Sequence[EditPath]]) -> list[EditPath]:
    """Combine the paths of consecutive chunks, keeping the minimum-cost path for each start and end state.

    Ties are broken by path order, which is a proxy for audit order.
    """
    paths, *remaining_chunks = pieces
    for next_paths in remaining_chunks:
        candidates = [
            (states + tail[1:], cost + tail_cost)
            for states, cost in paths
            for tail, tail_cost in next_paths
            if tail[0] == states[-1]
        ]
        best_ranks = {}
        for rank, (states, _) in sorted(
            enumerate(candidates), key=lambda item: item[1][1]
        ):
            best_ranks.setdefault(states[0] + states[-1], rank)
        paths = [candidates[rank] for rank in sorted(best_ranks.values())]
    return list(paths)
