"""JSON Lines report I/O, with uppercase keys, explicit nulls, and decimals, dates and timestamps as lossless strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    json_object_keys,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marginscope.sources.files import OwnedFolder, SharedPath
from marginscope.sources.schemas import TEXT, build_schema

_STRING_ENCODED_TYPES = (DecimalType, DateType, TimestampType, TimestampNTZType)


def to_json_lines(report: DataFrame) -> DataFrame:
    """Serialise each row as a JSON object in a ``value`` column."""
    record = struct(*map(_to_json_field, report.schema))
    return report.select(to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def write_json_records(report: DataFrame, path: str) -> None:
    """Write a report to a new directory. Reading the files in name order preserves the report's row order."""
    report.select(*map(_to_json_field, report.schema)).write.json(
        path, ignoreNullFields=False
    )


def publish_json_records(report: DataFrame, parent: SharedPath, name: str) -> None:
    """Write a report to a staging directory and rename it to ``name`` once complete. Requires an atomic rename."""
    staging_dir = OwnedFolder(parent, f"_{name}-")
    try:
        write_json_records(report, str(staging_dir))
        staging_dir.path.publish_as(parent / name)
    finally:
        staging_dir.remove()


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a report with the given schema as a downstream consumer would, adding each record's ``key_count``."""
    json_schema = build_schema(
        **{
            field.name.upper(): (
                TEXT
                if isinstance(field.dataType, _STRING_ENCODED_TYPES)
                else field.dataType
            )
            for field in schema
        }
    )
    parsed_df = read_json_lines(spark, path).select(
        from_json("value", json_schema).alias("record"),
        size(json_object_keys("value")).alias("key_count"),
    )
    return parsed_df.select("record.*", "key_count").toDF(*schema.names, "key_count")


def _to_json_field(field: StructField) -> Column:
    column = col("`" + field.name.replace("`", "``") + "`")
    value = (
        column.cast("string")
        if isinstance(field.dataType, _STRING_ENCODED_TYPES)
        else column
    )
    return value.alias(field.name.upper())
