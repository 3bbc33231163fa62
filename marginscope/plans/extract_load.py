"""Load valid JSON extract records into a month-partitioned table and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marginscope.operators.shaping import union_all
from marginscope.sources import MonthlyTable, StoredTable
from marginscope.sources.extracts import LOADED, parse_extract
from marginscope.sources.schemas import BUSINESS_COLUMNS, ID, TEXT, build_schema
from marginscope.sources.scratch import staged_briefly

LOADED_SCHEMA = build_schema(record_id=ID, file_name=TEXT, **BUSINESS_COLUMNS)
QUARANTINE_SCHEMA = build_schema(
    record_id=ID, file_name=TEXT, payload=TEXT, status=TEXT
)


class ExtractStore:
    """The ``loaded`` and ``quarantine`` tables under one base path. Each record is written once, to exactly one."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.loaded = MonthlyTable(spark, f"{base_path}/loaded", LOADED_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{base_path}/quarantine", QUARANTINE_SCHEMA, col("status")
        )

    def load(self, extract: DataFrame) -> None:
        """Ingest records whose ``record_id`` is not yet in either table. Rerunning resumes an interrupted load."""
        # Parsing costs far more than reading, so repartition to parallelise it even when there are few input files.
        new_records = extract.repartition("record_id").join(
            self.records().select("record_id"), "record_id", "left_anti"
        )
        with staged_briefly(parse_extract(new_records), "parsed-extract") as parsed:
            self.loaded.append(parsed.filter(col("status") == LOADED))
            self.quarantine.append(parsed.filter(col("status") != LOADED))

    def records(self) -> DataFrame:
        """Return all ingested records with their ``status``."""
        return union_all(
            [
                self.loaded.read().withColumn("status", lit(LOADED)),
                self.quarantine.read(),
            ]
        )
