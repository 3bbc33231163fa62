"""Index a benchmark of any size for n-gram search and distribute it to tasks in size-limited blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, octet_length

from marginscope.llm.arrays import changes, concat_ranges
from marginscope.llm.batches import Columns, list_array, map_batches, rebatch_by_group
from marginscope.llm.columns import utf8
from marginscope.llm.staging import repartition_work_items
from marginscope.llm.words import TokenizedTexts
from marginscope.operators.ranking import running_totals
from marginscope.sources.scratch import stage

_INT_ARRAY_FIELDS = ("words", "starts", "lengths", "items", "item_bounds")
_BLOCK_SCHEMA = "item_ids array<string>, vocabulary array<binary>, " + ", ".join(
    f"{name} array<int>" for name in _INT_ARRAY_FIELDS
)


@dataclass(frozen=True)
class WindowBlock:
    """Inverted index from a block's distinct windows (word n-grams) to the benchmark items that contain them.

    Windows are stored as ranges of the dictionary-encoded ``words`` array.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> WindowBlock:
        tokenized = TokenizedTexts.split(texts)
        encoded = tokenized.values.dictionary_encode()
        words = encoded.indices.to_numpy()
        sizes = np.diff(tokenized.bounds)
        counts = np.maximum(sizes - window + 1, sizes > 0)
        items = np.repeat(np.arange(len(sizes)), counts)
        starts = concat_ranges(tokenized.bounds[:-1], counts)
        lengths = np.minimum(sizes, window)[items]
        columns = [
            np.where(offset < lengths, words.take(starts + offset, mode="clip"), -1)
            for offset in range(window)
        ]
        order = np.lexsort(columns)
        group_starts = np.flatnonzero(changes(*(column[order] for column in columns)))
        distinct = order[group_starts]
        item_bounds = np.append(group_starts, len(order))
        return cls(
            item_ids,
            encoded.dictionary,
            words,
            starts[distinct],
            lengths[distinct],
            items[order],
            item_bounds,
        )

    def item_ids_of(self, window_indices: np.ndarray) -> list[str]:
        item_starts = self.item_bounds[window_indices]
        items = self.items[
            concat_ranges(
                item_starts, self.item_bounds[window_indices + 1] - item_starts
            )
        ]
        return self.item_ids.take(np.unique(items)).drop_null().to_pylist()


def benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Callable[[], Iterable[WindowBlock]]:
    """Return a function that tasks call to iterate over window blocks, each covering up to ``block_bytes`` plus one item.

    A benchmark that fits in one block is broadcast. Otherwise, blocks are built in parallel and staged, and tasks
    stream them from the shared directory, which must be readable by PyArrow.
    """
    items = benchmark.select(
        col("item_id").cast("string"), utf8().alias("text")
    ).filter("length(text) > 0")
    items = items.withColumn(
        "bytes", length("text") + coalesce(octet_length("item_id"), lit(0))
    )
    if (items.agg(F.sum("bytes")).first()[0] or 0) <= block_bytes:
        rows = items.collect()
        item_ids = [row.item_id for row in rows]
        texts = [row.text for row in rows]
        single_block = WindowBlock.of(
            pa.array(item_ids, pa.string()), pa.array(texts, pa.large_binary()), window
        )
        broadcast_blocks = benchmark.sparkSession.sparkContext.broadcast([single_block])
        return lambda: broadcast_blocks.value

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in rebatch_by_group(batches, "block", "bytes", 0):
            block_fields = vars(WindowBlock.of(block["item_id"], block["text"], window))
            yield {
                name: list_array(values, [0, len(values)])
                for name, values in block_fields.items()
            }

    assigned = running_totals(
        items.distinct(), [], [col("item_id"), col("text")], ["bytes"]
    )
    assigned = assigned.withColumn(
        "block", expr(f"(running_bytes - bytes) div {int(block_bytes)}")
    )
    blocks = map_batches(
        repartition_work_items(assigned, "block").sortWithinPartitions("block"),
        _BLOCK_SCHEMA,
        build_blocks,
    )
    return partial(_stream_blocks, stage(blocks, "benchmark").inputFiles())


def _stream_blocks(files: Iterable[str]) -> Iterator[WindowBlock]:
    for uri in files:
        with pq.ParquetFile(
            uri.replace("s3a://", "s3://", 1), buffer_size=2**20
        ) as file:
            for row in file.iter_batches(batch_size=1):
                int_arrays = (
                    row[name].flatten().to_numpy().astype(np.int64)
                    for name in _INT_ARRAY_FIELDS
                )
                yield WindowBlock(
                    row["item_ids"].flatten(),
                    row["vocabulary"].flatten().cast(pa.large_binary()),
                    *int_arrays,
                )
