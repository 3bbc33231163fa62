"""Column expressions for document tables, which have at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marginscope.sources.scratch import stage


def utf8(column: str = "text") -> Column:
    """Cast the column to binary, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key() -> Column:
    """Build a document key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, avoiding name collisions with internal columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the rest into a ``row`` struct so added columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def unpack_columns(docs: DataFrame) -> DataFrame:
    """Restore the columns passed to ``pack_columns``, using the current value of ``text``."""
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def sample_texts(docs: DataFrame, rows: int) -> DataFrame:
    """Sample the ``text`` of at most ``rows`` distinct documents, deterministically regardless of partitioning.

    The documents with the smallest hashes are selected. One scan oversamples by about 2x, and then only the hashes are
    sorted, so no single task has to hold the whole sample.
    """
    hash_range = 2**62
    candidates = docs.select(
        "text", pmod(xxhash64("doc_id", "text"), lit(hash_range)).alias("draw")
    )
    cutoff = min(hash_range * (2 * rows + 20) // max(docs.count(), 1), hash_range)
    candidates = stage(candidates.filter(col("draw") < cutoff).distinct(), "sample")
    sampled_hashes = candidates.select("draw").orderBy("draw").limit(rows)
    return candidates.join(broadcast(sampled_hashes), "draw", "left_semi").select(
        "text"
    )
