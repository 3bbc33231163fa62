"""Parsing and validation of JSON extract records. Every record gets a status, and invalid records never fail the job."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import ArrayType, DataType

from marginscope.functions.columns import evaluate_once
from marginscope.functions.json_text import quote_json_values
from marginscope.functions.months import is_valid_month
from marginscope.sources.schemas import (
    AMOUNT,
    BUSINESS_COLUMNS,
    FLAG,
    TEXT,
    build_schema,
)

LOADED = "LOADED"

# Validation runs on the raw text, so every field is first read as a string.
PAYLOAD_SCHEMA = build_schema(**{name.upper(): TEXT for name in BUSINESS_COLUMNS})

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_extract(extract: DataFrame) -> DataFrame:
    """Parse the ``payload`` column, adding ``status`` and the typed business columns.

    The status is the first validation error, or LOADED. The business columns are null unless the status is LOADED.
    Missing keys and JSON nulls are valid nulls, and unknown keys are ignored. Nested values are treated as strings.
    """
    parsed = extract.withColumn(
        "_parsed", evaluate_once(_parse_with_sentinel(col("payload")))
    )
    record = get("_parsed", 0)
    sentinel = get("_parsed", 1)["ITEM_NAME"]
    is_single_object = record.isNotNull() & sentinel.eqNullSafe(
        _hash_payload(col("payload"))
    )

    def has_invalid_field(data_type: DataType, is_valid) -> Column:
        names = [
            name.upper()
            for name, declared_type in BUSINESS_COLUMNS.items()
            if declared_type == data_type
        ]
        return reduce(operator.or_, (~is_valid(record[name]) for name in names))

    status = (
        when(~is_single_object, "BAD_JSON")
        .when(~is_valid_month(record["PERIOD_MONTH"]), "BAD_PERIOD")
        .when(
            record["TXN_DATE"].isNotNull() & ~_is_valid_date(record["TXN_DATE"]),
            "BAD_DATE",
        )
        .when(
            has_invalid_field(AMOUNT, lambda text: text.rlike(_AMOUNT_PATTERN)),
            "BAD_AMOUNT",
        )
        .when(
            has_invalid_field(FLAG, lambda text: text.isin("true", "false")), "BAD_FLAG"
        )
        .otherwise(LOADED)
    )
    validated = parsed.withColumn("status", status).withColumn(
        "_parsed", when(col("status") == LOADED, record)
    )
    cast_exprs = [
        f"try_cast(_parsed.{name.upper()} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in BUSINESS_COLUMNS.items()
    ]
    return validated.selectExpr("*", *cast_exprs).drop("_parsed")


def _parse_with_sentinel(payload: Column) -> Column:
    """Parse ``[payload, sentinel]`` as a JSON array.

    Spark's JSON reader ignores anything after the first value, so a sentinel object containing the payload's hash is
    appended. The sentinel is parsed as the second element only if the payload is exactly one value.
    """
    quoted = quote_json_values(payload, longest_key=max(map(len, PAYLOAD_SCHEMA.names)))
    json_array = concat(
        lit("["), quoted, lit(',{"ITEM_NAME":"'), _hash_payload(payload), lit('"}]')
    )
    return from_json(json_array, ArrayType(PAYLOAD_SCHEMA), _STRICT_JSON_OPTIONS)


def _hash_payload(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def _is_valid_date(text: Column) -> Column:
    return (
        text.rlike(_DATE_PATTERN)
        & ~text.startswith("0000")
        & text.try_cast("date").isNotNull()
    )
