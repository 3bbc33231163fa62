"""Inspect Parquet file schemas on the executors without reading row data."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    replace,
    sort_array,
    struct,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from marginscope.sources.schemas import (
    AMOUNT,
    DAY,
    FLAG,
    ID,
    TIMESTAMP_NTZ,
    TEXT,
    build_schema,
)

LISTING_SCHEMA = build_schema(path=TEXT, length=ID, modified=ID)

# Layout markers for files that pyarrow cannot access and files with no Parquet footer, respectively.
UNREACHED, UNREADABLE = "unreached", "unreadable"

# Hash used to prune a scan to specific files. Files with the same size and modification time are read together.
FILE_FINGERPRINT = "xxhash64(length, modified)"

_MAX_CONCURRENT_FOOTER_READS = 8

# Extreme values for each type, chosen so that row group statistics rule out a match.
_SENTINEL_LITERALS = {
    ID: "-9223372036854775807L",
    IntegerType(): "-2147483647",
    TEXT: "'\U0010ffff'",
    DAY: "DATE '9876-05-04'",
    AMOUNT: "-9999999999999999.99BD",
}
# Arbitrary values for the types that cannot be pruned by row group statistics in this way.
_PLACEHOLDER_LITERALS = {
    FLAG: "true",
    TIMESTAMP_NTZ: "TIMESTAMP_NTZ '2000-01-01 00:00:00'",
}


def file_metadata_columns() -> list[Column]:
    """Return the source file metadata of a scanned row as ``LISTING_SCHEMA`` columns."""
    return [
        _decode_file_path("_metadata.file_path"),
        col("_metadata.file_size").alias("length"),
        unix_millis("_metadata.file_modification_time").alias("modified"),
    ]


def has_fingerprint(fingerprints: Collection[int]) -> Column:
    """Build a predicate on the source file's ``FILE_FINGERPRINT``, so Spark prunes files before any task starts.

    Uses a SQL expression because ``isin`` makes one JVM call per value.
    """
    fingerprint_sql = (
        "xxhash64(_metadata.file_size, unix_millis(_metadata.file_modification_time))"
    )
    return expr(
        f"{fingerprint_sql} IN ({', '.join(f'{value}L' for value in sorted(fingerprints))})"
        if fingerprints
        else "false"
    )


def collect_fingerprints(files_df: DataFrame) -> list[int]:
    """Collect the distinct file fingerprints. Costs eight bytes per file; the driver already holds the full listing."""
    return files_df.agg(collect_set(expr(FILE_FINGERPRINT))).first()[0]


def with_layouts(files_df: DataFrame, declared: StructType) -> DataFrame:
    """Add a ``layout`` schema signature to a listing. Files that store the declared columns identically share one."""
    column_names = declared.names

    def read_footers(batches: Iterable) -> Iterator:
        from pyarrow import ArrowInvalid, array, fs, parquet, string

        @cache
        def resolve_filesystem(dir_uri: str) -> tuple:
            try:
                return fs.FileSystem.from_uri(
                    quote(dir_uri.replace("s3a://", "s3://", 1), safe="/:@")
                )
            except (OSError, ValueError, NotImplementedError):
                return None, None

        def read_layout(path: str) -> str:
            dir_uri, _, file_name = path.rpartition("/")
            filesystem, dir_path = resolve_filesystem(dir_uri)
            try:
                schema = filesystem and parquet.read_schema(
                    f"{dir_path}/{file_name}", filesystem=filesystem
                )
            except ArrowInvalid:
                return UNREADABLE
            except OSError:
                schema = None
            if schema is None:
                return UNREACHED
            actual_types = {field.name.lower(): str(field.type) for field in schema}
            return repr(
                [
                    f"/{name}=" in dir_uri.lower() or actual_types.get(name)
                    for name in column_names
                ]
            )

        # Read footers concurrently: on an object store, fetching one takes far longer than parsing it.
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            for batch in batches:
                yield batch.append_column(
                    "layout",
                    array(pool.map(read_layout, batch["path"].to_pylist()), string()),
                )

    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(
        read_footers, StructType([*LISTING_SCHEMA, *build_schema(layout=TEXT)])
    )


def find_files_missing_columns(
    spark: SparkSession,
    location: str,
    declared: StructType,
    fingerprints: Collection[int],
) -> DataFrame:
    """Return ``path`` and ``fault`` for non-empty files that match ``fingerprints`` and are missing declared columns.

    Works on any file system Spark supports. The Parquet reader fills missing columns with the schema's defaults, so
    filtering on sentinel defaults finds the affected files and skips the rest using footer statistics alone. Boolean
    and timestamp columns are small, so their non-null counts are compared with and without a default instead.

    Only counting is done per row. Decoding paths and listing column names cost far more, so they run once per file.
    """

    def scan_with_defaults(defaults: dict) -> DataFrame:
        metadata_by_type = {
            data_type: {"EXISTS_DEFAULT": value}
            for data_type, value in defaults.items()
        }
        fields = [
            StructField(
                field.name,
                field.dataType,
                metadata=metadata_by_type.get(field.dataType),
            )
            for field in declared
        ]
        df = (
            spark.read.schema(StructType(fields))
            .option("recursiveFileLookup", True)
            .parquet(location)
        )
        return df.filter(has_fingerprint(fingerprints)).select(
            "*", "_metadata.file_path"
        )

    def count_by_file(
        df: DataFrame, columns: dict[str, Column], alias: str
    ) -> DataFrame:
        counts = struct(
            *(count(column).alias(name) for name, column in columns.items())
        )
        return df.groupBy("file_path").agg(counts.alias(alias))

    def explode_matching_names(conditions: dict[str, Column]) -> Column:
        return explode(
            F.array(
                lit(None),
                *(when(condition, name) for name, condition in conditions.items()),
            )
        ).alias("name")

    sentinel_checks = {
        f.name: col(f.name) == expr(_SENTINEL_LITERALS[f.dataType])
        for f in declared
        if f.dataType in _SENTINEL_LITERALS
    }
    has_sentinel = reduce(operator.or_, sentinel_checks.values(), lit(False))
    matches = {
        name: when(condition, True) for name, condition in sentinel_checks.items()
    }
    match_counts_df = count_by_file(
        scan_with_defaults(_SENTINEL_LITERALS).filter(has_sentinel), matches, "found"
    )
    missing_df = match_counts_df.select(
        "file_path",
        explode_matching_names(
            {name: col("found")[name] > 0 for name in sentinel_checks}
        ),
    )

    if count_columns := {
        field.name: col(field.name)
        for field in declared
        if field.dataType in _PLACEHOLDER_LITERALS
    }:
        raw_df = count_by_file(scan_with_defaults({}), count_columns, "plain")
        filled_df = count_by_file(
            scan_with_defaults(_PLACEHOLDER_LITERALS), count_columns, "filled"
        )
        count_mismatches = {
            name: col("plain")[name] != col("filled")[name] for name in count_columns
        }
        missing_df = missing_df.union(
            raw_df.join(filled_df, "file_path").select(
                "file_path", explode_matching_names(count_mismatches)
            )
        )

    missing_df = missing_df.select(_decode_file_path("file_path"), "name")
    is_partition_column = lower("path").contains(concat(lit("/"), "name", lit("=")))
    errors = sort_array(collect_set(concat("name", lit(" is missing"))))
    return (
        missing_df.filter(~is_partition_column)
        .groupBy("path")
        .agg(array_join(errors, "; ").alias("fault"))
    )


def _decode_file_path(url_column: str) -> Column:
    """Decode a scan's URL-encoded file path to match the unencoded path in a file listing."""
    return url_decode(replace(url_column, lit("+"), lit("%2B"))).alias("path")
