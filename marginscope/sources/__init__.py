"""Data I/O: declared schemas, input folders, stored tables, JSON records, extracts and JDBC."""

from marginscope.sources.schemas import SchemaMismatch
from marginscope.sources.stored import MonthlyTable, StoredTable
from marginscope.sources.tables import Tables

__all__ = ["MonthlyTable", "SchemaMismatch", "StoredTable", "Tables"]
