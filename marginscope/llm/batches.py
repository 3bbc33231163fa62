"""Helpers for running vectorized code on size-limited Arrow batches of text in Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginscope.llm.arrays import bounded_ranges, run_starts
from marginscope.llm.columns import utf8

Columns = Mapping[str, Any]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``text_buffer``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: Any, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values``, using ``bounds`` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    typed = [
        a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, f.type)
        for a, f in zip(arrays, schema)
    ]
    return pa.RecordBatch.from_arrays(typed, schema=schema)


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    *extra_cols: Column,
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Compute and add the columns in ``schema``, replacing existing columns with the same names.

    ``compute`` receives a batch of texts as bytes, followed by ``extra_cols``. A batch holds at most ``batch_bytes``
    of text unless a single text is larger. No other columns are transferred out of the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_in_batches(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        ranges = bounded_ranges(np.diff(text_buffer(texts)[1]), batch_bytes)
        results = (
            compute(*(column[start:stop] for column in (texts, *extra_arrays)))
            for start, stop in ranges
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its output.
    compute_udf = arrow_udf(compute_in_batches, spark_schema).asNondeterministic()
    struct_col = f"computed_{uuid.uuid4().hex}"
    computed = df.withColumn(struct_col, compute_udf(utf8(), *extra_cols))
    return computed.withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    ).drop(struct_col)


def map_batches(
    df: DataFrame,
    schema: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields name-to-column mappings. Missing columns are null-filled."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(out, arrow_schema) for out in transform(batches)
        ),
        spark_schema,
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for start, stop in bounded_ranges(
            np.diff(text_buffer(batch["text"])[1]), max_bytes
        ):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_col: str, size_col: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group_col`` so that no group is split and ``size_col`` sums to at most ``limit``.

    An oversized group gets its own batch, so the caller must limit group sizes.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = run_starts(rows[group_col].to_numpy())
        for start_group, stop_group in bounded_ranges(
            np.add.reduceat(rows[size_col].to_numpy(), starts)[:-1], limit
        ):
            yield rows[starts[start_group] : starts[stop_group]]
        pending = [rows[starts[-1] :]]
    yield from pending
