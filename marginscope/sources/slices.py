"""Split a warehouse table into slices of roughly equal size, each defined by a SQL predicate and read by one task.

Every row matches exactly one predicate, regardless of its values or whether it existed when the rows were counted.
The counts only determine the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

# Some databases reject longer IN lists.
_MAX_IN_LIST_SIZE = 1000

END_MARKER = "|"

# Row counts by ISO date. Rows with a null date are counted under ``None``.
DayCounts = Mapping[str | None, int]


@dataclass(frozen=True)
class Slice:
    condition: str
    expected_rows: int


@dataclass(frozen=True)
class SliceOptions:
    """Options for splitting a table into slices.

    Each month is split into ``slices_per_month`` slices, or more if needed to cap each at about ``max_slice_rows``.
    Slices are date ranges. A day too large for one slice is bucketed by a modulo of ``id_column``, if set.
    """

    slices_per_month: int = 4
    max_slice_rows: int = 5_000_000
    month_column: str = "period_month"
    date_column: str = "txn_date"
    id_column: str | None = "line_id"

    def __post_init__(self):
        if min(self.slices_per_month, self.max_slice_rows) < 1:
            raise ValueError("slices_per_month and max_slice_rows must be positive")

    def of_months(self, counts: Mapping[str, DayCounts]) -> list[Slice]:
        """Return the slices for the given valid months."""
        slices = []
        for month, days in sorted(counts.items()):
            slices += self._cut(
                f"{self.month_column} = '{month}'",
                days,
                sum(days.values()) / self.slices_per_month,
            )
        return slices

    def of_table(self, counts: Mapping[str | None, DayCounts]) -> list[Slice]:
        """Return slices covering the whole table.

        Rows outside the valid months are counted under ``None`` and split using the slice size of an average month.
        """
        months = {month: days for month, days in counts.items() if month}
        others = counts.get(None, {})
        avg_rows = (
            sum(sum(days.values()) for days in counts.values())
            / max(len(counts), 1)
            / self.slices_per_month
        )
        return [
            *self.of_months(months),
            *self._cut(_not_in_predicate(self.month_column, months), others, avg_rows),
        ]

    def besides(self, months: Iterable[str]) -> str:
        """Build a predicate for rows whose month does not exactly match any of the given valid months."""
        return _not_in_predicate(
            append_end_marker(self.month_column),
            (month + END_MARKER for month in months),
        )

    def _cut(
        self, month_predicate: str, day_counts: DayCounts, desired_rows: float
    ) -> Iterator[Slice]:
        target_rows = max(min(desired_rows, self.max_slice_rows), 1)
        ranges = _split_day_ranges(day_counts, target_rows)
        day_predicates = _range_predicates(
            self.date_column, [f"{{d '{start_day}'}}" for start_day, _ in ranges[1:]]
        )
        for day_predicate, (_, row_count) in zip(day_predicates, ranges):
            num_buckets = (
                max(round(row_count / target_rows), 1) if self.id_column else 1
            )
            for id_predicate in _modulo_predicates(self.id_column, num_buckets):
                yield Slice(
                    " AND ".join(
                        filter(None, [month_predicate, day_predicate, id_predicate])
                    ),
                    math.ceil(row_count / num_buckets),
                )


def append_end_marker(column: str) -> str:
    """Build SQL that appends ``END_MARKER`` so that no database can ignore trailing spaces. Nulls stay null."""
    return f"CASE WHEN {column} IS NOT NULL THEN {{fn CONCAT({column}, '{END_MARKER}')}} END"


def _not_in_predicate(expr: str, values: Iterable[str]) -> str:
    in_lists = (
        ", ".join(f"'{value}'" for value in chunk)
        for chunk in batched(sorted(values), _MAX_IN_LIST_SIZE)
    )
    not_in = (
        " AND ".join(f"{expr} NOT IN ({in_list})" for in_list in in_lists) or "1 = 1"
    )
    return f"({expr} IS NULL OR {not_in})"


def _split_day_ranges(
    day_counts: DayCounts, target_rows: float
) -> list[tuple[str | None, int]]:
    """Group days into ranges and return the start day and row count of each.

    A day is merged into the previous range if that brings the range closer to ``target_rows``.
    """
    ranges = [(None, day_counts.get(None, 0))]
    for day in sorted(filter(None, day_counts)):
        start_day, row_count = ranges[-1]
        if not row_count or row_count + day_counts[day] / 2 < target_rows:
            ranges[-1] = (start_day, row_count + day_counts[day])
        else:
            ranges.append((day, day_counts[day]))
    return ranges


def _range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build disjoint, exhaustive range predicates split at ``bounds``. Nulls fall in the first range."""
    if not bounds:
        return [""]
    between = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"({column} IS NULL OR {column} < {bounds[0]})",
        *between,
        f"{column} >= {bounds[-1]}",
    ]


def _modulo_predicates(column: str | None, num_buckets: int) -> list[str]:
    """Build disjoint, exhaustive modulo predicates on an integer column. Nulls fall in the first bucket.

    Uses JDBC escape syntax, which the driver translates into its own dialect.
    """
    if num_buckets == 1:
        return [""]
    remainder = f"{{fn ABS({{fn MOD({column}, {num_buckets})}})}}"
    return [
        f"({column} IS NULL OR {remainder} = 0)",
        *(f"{remainder} = {bucket}" for bucket in range(1, num_buckets)),
    ]
