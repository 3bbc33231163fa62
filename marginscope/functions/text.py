"""Name matching and text search. Search text is always passed as a value, never interpolated into SQL."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    concat,
    length,
    like,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from marginscope.functions.columns import ColumnOrName, as_column


def fold_case(text: ColumnOrName) -> Column:
    """Uppercase text for case-insensitive comparison. Query results keep the original casing."""
    return upper(text)


def equals_ignoring_case(column: ColumnOrName, value: str) -> Column:
    return fold_case(column) == fold_case(lit(value))


def matches_known_spellings(
    column: ColumnOrName, value: str, known_values: Iterable[str]
) -> Column:
    """Test case-insensitive equality on a column whose distinct values are all known.

    Spark constant-folds this into an IN list, which can be pushed down to Parquet, unlike ``equals_ignoring_case``.
    """
    matches = (
        when(equals_ignoring_case(lit(text), value), text).otherwise(value)
        for text in sorted(known_values)
    )
    return as_column(column).isin(lit(value), *matches)


def search_pattern(search: ColumnOrName) -> Column:
    """Build a LIKE pattern for a substring search. ``%`` and ``_`` remain wildcards; backslashes are escaped."""
    escaped = replace(fold_case(search), lit("\\"), lit("\\\\"))
    return concat(lit("%"), escaped, lit("%"))


def contains_search(column: ColumnOrName, search: str) -> Column:
    return like(fold_case(column), search_pattern(lit(search)))


def prepare_search(search: ColumnOrName) -> Column:
    """Precompute a search column's LIKE pattern and longest literal substring for ``matches_prepared``."""
    literals = split(fold_case(search), "[%_]")
    longest = array_max(
        transform(
            literals, lambda literal: struct(length(literal), literal.alias("text"))
        )
    )
    return struct(
        search_pattern(search).alias("pattern"),
        longest["text"].alias("literal"),
        (size(literals) == 1).alias("is_plain"),
    )


def matches_prepared(folded_text: ColumnOrName, search: ColumnOrName) -> Column:
    """Match case-folded text against the output of ``prepare_search``.

    Spark recompiles a non-literal pattern for every row, so a cheap substring check runs first. LIKE is evaluated
    only for rows that pass the check and whose search contains wildcards.
    """
    text = as_column(folded_text)
    search = as_column(search)
    return text.contains(search["literal"]) & (
        search["is_plain"] | like(text, search["pattern"])
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces. Other characters are unchanged."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowered, " +", " "))


def normalize_name(name: ColumnOrName) -> Column:
    """Apply ``normalize_text`` to a name, returning null if the result is empty."""
    return null_if_empty(normalize_text(name))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))
