"""A data-skipping index of the months and sale dates in each margin file, so that reports can prune historical files.

Files written in load order contain a few months each. Parquet min/max statistics cannot identify those months, because
a single empty or malformed value widens the range to cover all others, and reading them requires opening the file
anyway. The index lists the exact months in each file. It is stored next to the cache of validated files and keyed by
path, size and modification time, so files added or modified since the last update are always scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from marginscope.functions.months import is_valid_month
from marginscope.sources.footers import (
    LISTING_SCHEMA,
    FILE_FINGERPRINT,
    file_metadata_columns,
    has_fingerprint,
    collect_fingerprints,
)
from marginscope.sources.records import FileMetadataCache
from marginscope.sources.schemas import DAY, ID, TEXT, build_schema

INDEXED_COLUMNS = frozenset({"period_month", "txn_date"})

_INDEX_SCHEMA = StructType(
    [
        *LISTING_SCHEMA,
        *build_schema(period_month=TEXT, row_count=ID, days=ArrayType(DAY)),
    ]
)


class MonthIndex:
    """A month index over the ``files`` of one folder listing. Only a fingerprint per file is collected to the driver."""

    def __init__(self, location: str, files: DataFrame):
        self._files = files
        self._record = FileMetadataCache(
            files.sparkSession, location, "months", _INDEX_SCHEMA
        )

    def update(self, rows: DataFrame, multipart: bool = False) -> DataFrame:
        """Index any unindexed files by scanning their two indexed columns from the folder's ``rows``.

        Returns the ``files``, ``new_files``, ``row_count`` and ``selling_days`` counts for each month.
        With ``multipart``, part files are indexed individually, and the parts in one subfolder count as one file.
        """
        if not self._record.is_kept:
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder, in which the index can be kept"
            )
        new_files = (
            self._entries().filter("row_count IS NULL").select(*LISTING_SCHEMA.names)
        )
        if fingerprints := collect_fingerprints(new_files):
            # The full ``_metadata`` struct includes the row index, so grouping by it would create one group per row.
            file_metadata = struct(
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.file_modification_time",
            )
            grouped = rows.filter(has_fingerprint(fingerprints)).groupBy(
                file_metadata.alias("_metadata"), "period_month"
            )
            partial_stats = grouped.agg(
                count("*").alias("row_count"), collect_set("txn_date").alias("days")
            )
            file_stats = partial_stats.groupBy(
                *file_metadata_columns(), "period_month"
            ).agg(
                F.sum("row_count").alias("row_count"),
                array_distinct(flatten(collect_list("days"))).alias("days"),
            )
            empty_files = new_files.join(
                file_stats, ["length", "modified"], "left_anti"
            ).withColumn("row_count", lit(0))
            self._record.add(
                file_stats.unionByName(empty_files, allowMissingColumns=True)
            )

        entries = self._entries().filter("row_count > 0")
        flagged = entries.join(
            new_files.withColumn("is_new", lit(True)), LISTING_SCHEMA.names, "left"
        )
        exploded = flagged.select("*", posexplode_outer("days").alias("place", "day"))
        is_first_position = coalesce("place", lit(0)) == 0
        file_key = regexp_replace("path", "/[^/]*$", "") if multipart else col("path")
        return exploded.groupBy("period_month").agg(
            count_distinct(file_key).alias("files"),
            count_distinct(when(col("is_new"), file_key)).alias("new_files"),
            F.sum(when(is_first_position, col("row_count"))).alias("row_count"),
            count_distinct("day").alias("selling_days"),
        )

    def may_hold(self, month_predicate: Column) -> Column:
        """Return a row filter that prunes files in which no ``period_month`` matches ``month_predicate``."""
        if not self._record.exists():
            return lit(True)
        fingerprint = expr(FILE_FINGERPRINT)
        is_candidate = isnull("row_count") | month_predicate
        aggregates = (
            collect_set(when(is_candidate, fingerprint)),
            size(collect_set(fingerprint)),
            F.max("modified"),
        )
        candidates, file_count, max_modified = self._entries().agg(*aggregates).first()
        is_newer_than_listing = (
            unix_millis("_metadata.file_modification_time") > max_modified
        )
        return (
            lit(True)
            if len(candidates) == file_count
            else has_fingerprint(candidates) | is_newer_than_listing
        )

    def selling_days(self) -> dict[str, int]:
        """Return the number of distinct sale dates per valid month, or an empty dict if any file is unindexed."""
        if not self._record.exists():
            return {}
        entries = self._entries().filter(isnull("row_count") | is_valid_month())
        exploded = entries.select("period_month", explode_outer("days").alias("day"))
        days_by_month = dict(
            exploded.groupBy("period_month").agg(count_distinct("day")).collect()
        )
        return {} if None in days_by_month else days_by_month

    def _entries(self) -> DataFrame:
        """Return one row per listed file and month. An unindexed file has a single row with a null ``row_count``."""
        entries = self._record.read().dropDuplicates(
            [*LISTING_SCHEMA.names, "period_month"]
        )
        return self._files.join(entries, LISTING_SCHEMA.names, "left")
