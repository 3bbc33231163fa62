"""Parsing of typed SQL parameter bindings from strings."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal
from typing import Any

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse_long(text: str) -> int:
    if not -(2**63) <= int(text) < 2**63:
        raise ValueError("it does not fit into 64 bits")
    return int(text)


# Maps each type name to its validation regex and parser.
PARAMETER_TYPES = {
    "text": ("(?s).*", str),
    "integer": ("-?[0-9]+", _parse_long),
    "decimal": (r"-?[0-9]{1,20}(\.[0-9]{1,18})?", Decimal),
    "boolean": ("true|false", "true".__eq__),
    "date": (_DATE_PATTERN, date.fromisoformat),
    "timestamp": (
        f"{_DATE_PATTERN}[ T][0-9:.]+(Z|[+-][0-9:]+)",
        datetime.fromisoformat,
    ),
    "null": ("", lambda _: None),
}


def parse_binding(binding: str) -> tuple[str, Any]:
    """Parse ``NAME:TYPE=TEXT`` into a name and value. The type defaults to text, and ``NAME:null`` needs no value."""
    parameter, separator, text = binding.partition("=")
    name, _, type_name = parameter.partition(":")
    type_name = type_name or "text"
    if (
        not name
        or type_name not in PARAMETER_TYPES
        or not (separator or type_name == "null")
    ):
        raise ValueError(
            f"{binding!r} is not of the form NAME[:TYPE]=VALUE with a type among {', '.join(PARAMETER_TYPES)}"
        )
    pattern, parse = PARAMETER_TYPES[type_name]
    try:
        if not re.fullmatch(pattern, text):
            raise ValueError("it is not written as one")
        return name, parse(text)
    except ValueError as error:
        raise ValueError(
            f"{text!r}, the value of {name}, is no {type_name}: {error}"
        ) from None
