"""Preprocess JSON objects so that Spark's reader returns each value's raw text, regardless of size or structure.

The reader parses unquoted numbers as doubles, reformats nested values, and fails on very long keys and very deep
nesting. Each rewrite applies only to valid syntax, so malformed objects stay malformed and valid ones stay valid.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    regexp_replace,
    transform,
    when,
)

_WHITESPACE = r"[ \t\n\r]*+"
_STRING_CHAR = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SKIPPED_STRING = r'"(?:[^"\\]++|\\.)*+"'

_HAS_NESTED_VALUE = rf'\A{_WHITESPACE}\{{(?:{_SKIPPED_STRING}|[^"\[{{]++)*+[\[{{]'
_MAY_HOLD_BARE_NUMBER = rf":{_WHITESPACE}[-0-9]"
# Captures the text before the next number outside a string, then the number, if a comma or closing brace follows it.
_NEXT_BARE_NUMBER = (
    rf'\G((?:{_SKIPPED_STRING}|[^"0-9-]++)*+)({_NUMBER})(?={_WHITESPACE}[,}}])'
)
# Captures the text before the next bracket outside a string, then the bracket.
_NEXT_BRACKET = re.compile(rf'((?:{_SKIPPED_STRING}|[^"\[\]{{}}]++)*+)([\[\]{{}}])')


def quote_json_values(json_col: Column, longest_key: int) -> Column:
    """Quote a JSON object's numbers and nested values, and blank out keys longer than ``longest_key`` characters."""
    is_nested = json_col.rlike(_HAS_NESTED_VALUE)
    # Wrap the text in a single-element array so each step can reference its input repeatedly but evaluate it once.
    wrapped = array(coalesce(_quote_nested_values(when(is_nested, json_col)), json_col))
    for step in (lambda flat: _blank_long_keys(flat, longest_key), _quote_numbers):
        wrapped = transform(wrapped, step)
    return wrapped[0]


def _quote_numbers(flat: Column) -> Column:
    quoted = regexp_replace(flat, _NEXT_BARE_NUMBER, '$1"$2"')
    return when(flat.rlike(_MAY_HOLD_BARE_NUMBER), quoted).otherwise(flat)


def _blank_long_keys(flat: Column, longest_key: int) -> Column:
    long_key_regex = rf'"{_STRING_CHAR}{{{longest_key + 1},}}+"(?={_WHITESPACE}:)'
    return regexp_replace(
        flat,
        rf'\G((?:(?!{long_key_regex}){_SKIPPED_STRING}|[^"]++)*+){long_key_regex}',
        '$1""',
    )


def _quote_nested_values(json_col: Column) -> Column:
    """Encode nested arrays and objects as JSON strings, returning an empty string for a malformed object.

    Spark's reader does not parse the quoted content, so it is validated here. Only objects with nested values are
    processed in Python. Each array and object is parsed separately, with its nested values replaced by null, so
    parsing takes linear time and has no depth limit.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def quote_record(record: str, decoder: json.JSONDecoder) -> str:
        chunks, stack, copied_to, pos = [], [[]], 0, 0
        while match := _NEXT_BRACKET.match(record, pos):
            (prefix, bracket), pos = match.groups(), match.end()
            stack[-1].append(prefix)
            if bracket in "[{":
                stack.append([bracket])
                if len(stack) == 3:
                    chunks.append(record[copied_to : (copied_to := pos - 1)])
                continue
            decoder.decode("".join([*stack.pop(), bracket]))
            stack[-1].append(" null ")
            if len(stack) == 2:
                chunks.append(
                    json.dumps(
                        record[copied_to : (copied_to := pos)], ensure_ascii=False
                    )
                )
            if len(stack) == 1:
                return "".join([*chunks, record[copied_to:]])
        raise ValueError("the object does not end")

    def quote_batch(batch: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        results = []
        for record in batch.to_pylist():
            try:
                results.append(
                    record and quote_record(record.decode(errors="replace"), decoder)
                )
            except ValueError:
                results.append("")
        return pa.array(results, pa.string())

    return arrow_udf(quote_batch, "string")(json_col.cast("binary"))
