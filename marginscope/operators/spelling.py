"""Fuzzy matching of strings at edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    overlay,
    right,
    sequence,
    sqrt,
    substring,
    xxhash64,
)


def one_edit_pairs(texts: DataFrame, min_block_size: int = 64) -> DataFrame:
    """Return all pairs of distinct ``text`` values at Levenshtein distance 1, as ``text_a`` and ``text_b``.

    Candidates come from hashing every single-character deletion of each string, so only near-certain matches are
    compared. Equal deletion hashes at the same position indicate a substitution, and a deletion hash equal to a
    full-string hash indicates an insertion. Candidate generation shuffles only hashes, and a common prefix or suffix
    alone creates no candidates. Each pair appears once, in arbitrary order.

    Spark estimates one hash per string, although there is one per character. On that estimate it would compute them in
    one task and collect them on the driver for a broadcast, hence the explicit repartition and sort-merge join hints.
    """
    texts = texts.select(xxhash64("text").alias("id"), "text")
    texts = texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    deletions = (
        _blocks(texts.filter("text != ''"), length("text"), min_block_size)
        .withColumn("within", explode(sequence(lit(1), length("block"))))
        .select(
            "id",
            expr("start + within"),
            xxhash64("surroundings", _delete_char_at("block", "within")),
        )
        .toDF("id_a", "position", "rest")
        .hint("merge")
    )
    originals = _blocks(texts, length("text") + 1, min_block_size).select(
        "id", xxhash64("surroundings", "block")
    )

    substitutions = deletions.join(
        deletions.toDF("id_b", "position", "rest"), ["position", "rest"]
    ).filter("id_a < id_b")
    insertions = deletions.join(originals.toDF("id_b", "rest"), "rest")
    candidates = (
        substitutions.unionByName(insertions)
        .groupBy("id_a", "id_b")
        .agg(F.min("position").alias("position"))
    )
    return (
        candidates.join(texts.toDF("id_a", "text_a").hint("merge"), "id_a")
        .join(texts.toDF("id_b", "text_b").hint("merge"), "id_b")
        .filter(
            _delete_char_at("text_a", "position").isin(
                col("text_b"), _delete_char_at("text_b", "position")
            )
        )
        .select("text_a", "text_b")
    )


def _blocks(texts: DataFrame, longer_length: Column, min_block_size: int) -> DataFrame:
    """Split each string at the block boundaries of a pair's longer string, and hash the text around each block.

    Hashing a string of length n at every position is O(n^2). With blocks of size sqrt(n), only one block is hashed per
    position. Block ends are measured from the end of the string, so deleting a character shortens its block by one and
    leaves the surrounding prefix and suffix unchanged.
    """
    block_size = greatest(ceil(sqrt(longer_length)).cast("int"), lit(min_block_size))
    start = col("start")
    suffix_length = greatest(longer_length - start - block_size, lit(0))
    return texts.withColumn(
        "start", explode(sequence(lit(0), longer_length - 1, block_size))
    ).select(
        "id",
        "start",
        xxhash64(
            longer_length, start, left("text", start), right("text", suffix_length)
        ).alias("surroundings"),
        substring("text", start + 1, length("text") - start - suffix_length).alias(
            "block"
        ),
    )


def _delete_char_at(text_col: str, position_col: str) -> Column:
    return overlay(text_col, lit(""), position_col, 1)
