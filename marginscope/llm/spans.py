"""Merge and remove text spans, stored as sorted arrays of disjoint ``start`` and ``stop`` byte offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    lit,
    sort_array,
)

from marginscope.llm.arrays import sizes_to_bounds
from marginscope.llm.batches import Columns, list_array, with_computed_columns

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, num_texts: int
) -> pa.Array:
    """Build one span list for each of ``num_texts`` texts. The input must be sorted by ``text_indices``."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["start", "stop"]
    )
    return list_array(
        spans, sizes_to_bounds(np.bincount(text_indices, minlength=num_texts))
    )


def merge_spans_per_key(spans: DataFrame) -> DataFrame:
    """Merge rows of ``key``, ``start`` and ``stop`` into one row per key holding the union of its ``spans``."""
    endpoints = spans.select("key", "start", "stop").distinct().groupBy("key")
    endpoints = endpoints.agg(
        *(
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("start", "stop")
        )
    )
    # With starts and stops sorted independently, the union has a gap exactly where a start exceeds the previous stop.
    return endpoints.selectExpr(
        "key",
        "filter(starts, (start, i) -> i = 0 OR start > get(stops, i - 1)) AS start",
        "filter(stops, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)) AS stop",
    ).select("key", arrays_zip("start", "stop").cast(SPANS_TYPE).alias("spans"))


def covered_bytes(spans: str) -> Column:
    """Return the total length of the spans in bytes."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def with_kept_bytes(docs: DataFrame, spans: str) -> DataFrame:
    """Add ``kept_bytes``, the exact bytes outside the spans, even if a span splits a multi-byte character."""

    def compute_kept_bytes(texts: pa.Array, span_lists: pa.Array) -> Columns:
        return {
            "kept_bytes": [
                b"".join(outside(*row))
                for row in zip(texts.to_pylist(), span_lists.to_pylist())
            ]
        }

    return with_computed_columns(
        docs, "kept_bytes binary", compute_kept_bytes, col(spans)
    )


def remove_spans(docs: DataFrame, spans: str) -> DataFrame:
    """Remove the spans from ``text``. Partially covered characters are dropped entirely, and nulls are preserved."""

    def remove_from_batch(
        texts: pa.Array, span_lists: pa.Array, null_mask: pa.Array
    ) -> Columns:
        segments = map(outside, texts.to_pylist(), span_lists.to_pylist())
        cleaned_texts = [
            "".join(segment.decode(errors="ignore") for segment in row)
            for row in segments
        ]
        return {
            "text": pa.array(
                cleaned_texts,
                pa.string(),
                mask=null_mask.to_numpy(zero_copy_only=False),
            )
        }

    return with_computed_columns(
        docs, "text string", remove_from_batch, col(spans), col("text").isNull()
    )


def outside(text: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the spans."""
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return [text[start:stop] for start, stop in zip(starts, stops)]
