"""Per-file schema validation for Parquet tables. Spark inspects one file and reads columns missing from others as null.

Results are cached by file path, size and modification time, so reopening a table, in this application or a later one,
only validates new or modified files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, nullif, struct, when
from pyspark.sql.types import StructType

from marginscope.sources.files import SharedPath
from marginscope.sources.footers import (
    LISTING_SCHEMA,
    UNREACHED,
    UNREADABLE,
    find_files_missing_columns,
    collect_fingerprints,
    with_layouts,
)
from marginscope.sources.records import FileMetadataCache
from marginscope.sources.schemas import (
    TEXT,
    SchemaMismatch,
    enforce_schema,
    find_schema_mismatches,
    build_schema,
)
from marginscope.sources.scratch import can_stage, stage

_RECORD = StructType([*LISTING_SCHEMA, *build_schema(fault=TEXT)])
_RETYPED = re.compile(r"PARQUET_COLUMN_DATA_TYPE_MISMATCH\].* file (\S+)\. ")

# Validating a single-file table is faster than reading the persistent cache, so these results are cached in memory.
_validated_file_cache: set[tuple] = set()


def read_validated_file(
    spark: SparkSession, location: str, declared: StructType
) -> DataFrame:
    """Read a single Parquet file after validating it against the declared schema."""
    if (
        cache_key := (SharedPath(spark, location).fingerprint(), declared.json())
    ) not in _validated_file_cache:
        enforce_schema(spark.read.parquet(location), declared, location)
        _validated_file_cache.add(cache_key)
    return spark.read.schema(declared).parquet(location)


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the location of a Parquet catalog table, or ``None`` for views, other formats and missing directories."""
    description_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    )
    details = {row.col_name: row.data_type for row in description_df.collect()}
    is_parquet = details.get("Provider", "").lower() == "parquet"
    return (
        details["Location"]
        if is_parquet and SharedPath(spark, details["Location"]).exists()
        else None
    )


class ValidatedFiles:
    """A directory's current file listing, with cached schema validation results for each file.

    The number of Spark jobs scales with the number of distinct layouts, not the number of files.
    """

    def __init__(self, spark: SparkSession, location: str, declared: StructType):
        self._spark = spark
        self._location = location
        self._declared = declared
        listing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(location)
        )
        listing_df = listing_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
        # Coalesce because Spark would otherwise partition by file size, even though the contents are never read.
        self.listing = listing_df.coalesce(spark.sparkContext.defaultParallelism)
        self._record = FileMetadataCache(spark, location, declared.toDDL(), _RECORD)

    def read(self) -> DataFrame:
        """Validate and read the directory. Every file must have each declared column as a data or partition column."""
        # Spark only raises on an empty directory when no schema is supplied.
        reader = (
            self._spark.read.schema(self._declared)
            if self.check()
            else self._spark.read
        )
        return reader.parquet(self._location)

    def check(self) -> int:
        """Validate the files and return their count. Raises ``SchemaMismatch`` for the first invalid file."""
        first_error = F.min(when(col("fault") != "", struct("path", "fault")))
        invalid_file, file_count, cached_count = (
            self._with_faults().agg(first_error, count("*"), count("fault")).first()
        )
        if cached_count < file_count and not invalid_file:
            with self._naming_retyped_columns():
                invalid_file = self._inspect_new_files().agg(first_error).first()[0]
        if invalid_file:
            raise _schema_mismatch_error(*invalid_file)
        return file_count

    def audit(self) -> DataFrame:
        """Return each file's ``path``, ``length``, ``modified`` (epoch ms), ``fault`` (null if valid) and ``is_new``."""
        results_df = (
            self._with_faults()
            .filter("fault IS NOT NULL")
            .withColumn("is_new", lit(False))
        )
        if not self._unchecked().isEmpty():
            with self._naming_retyped_columns():
                results_df = results_df.unionByName(
                    self._inspect_new_files().withColumn("is_new", lit(True))
                )
        return results_df.withColumn("fault", nullif("fault", lit("")))

    def _with_faults(self) -> DataFrame:
        """Join the listing to cached results. ``fault`` is empty for valid files and null for uncached files."""
        return self.listing.join(
            self._record.read().dropDuplicates(LISTING_SCHEMA.names),
            LISTING_SCHEMA.names,
            "left",
        )

    def _unchecked(self) -> DataFrame:
        return self._with_faults().filter("fault IS NULL").drop("fault")

    def _inspect_new_files(self) -> DataFrame:
        files_df = with_layouts(self._unchecked(), self._declared)
        if can_stage(self._spark):
            files_df = stage(files_df, "layouts")
        sample_paths = dict(files_df.groupBy("layout").agg(F.min("path")).collect())
        errors = {UNREACHED: "", UNREADABLE: "it is no complete Parquet file"}
        errors |= {
            layout: self._fault_of(path)
            for layout, path in sample_paths.items()
            if layout not in errors
        }
        error_map = create_map(
            *(lit(text) for entry in errors.items() for text in entry)
        )
        results_df = files_df.filter(col("layout") != UNREACHED).withColumn(
            "fault", error_map[col("layout")]
        )
        if UNREACHED in sample_paths:
            results_df = results_df.unionByName(
                self._probed(files_df.filter(col("layout") == UNREACHED))
            )
        return self._record.add(results_df.drop("layout"))

    def _probed(self, files_df: DataFrame) -> DataFrame:
        """Add ``fault`` for files that pyarrow cannot access by probing them with a Spark scan."""
        missing_df = find_files_missing_columns(
            self._spark, self._location, self._declared, collect_fingerprints(files_df)
        )
        return files_df.join(missing_df, "path", "left").fillna({"fault": ""})

    @contextmanager
    def _naming_retyped_columns(self) -> Iterator[None]:
        """Raise ``SchemaMismatch`` when the probe fails because Spark cannot widen a column to its declared type."""
        try:
            yield
        except (Py4JJavaError, PySparkException) as exc:
            if match := _RETYPED.search(str(exc)):
                raise _schema_mismatch_error(
                    unquote(match[1]), self._fault_of(unquote(match[1]))
                ) from exc
            raise

    def _fault_of(self, path: str) -> str:
        data_schema = StructType(
            [field for field in self._declared if f"/{field.name}=" not in path.lower()]
        )
        return "; ".join(
            find_schema_mismatches(self._spark.read.parquet(path).schema, data_schema)
        )


def _schema_mismatch_error(path: str, fault: str) -> SchemaMismatch:
    return SchemaMismatch(f"{path} does not match its declared schema: {fault}")
