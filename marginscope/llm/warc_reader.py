"""Read WARC archives in parallel byte-range splits, verifying record boundaries.

A payload can contain well-formed records, so a task that starts mid-file cannot identify true record boundaries. Each
task therefore lists candidate records with the offsets of their successors. The true records form the chain starting
at offset 0, which is resolved by pointer jumping: first within each split, then across the splits of a file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marginscope.llm.arrays import find_roots
from marginscope.llm.batches import Columns, map_batches
from marginscope.llm.staging import repartition_work_items
from marginscope.llm.warc_format import ArchiveRange
from marginscope.sources.scratch import IterationState, stage_with_metrics

DAMAGED = "damaged"

_RECORD_SCHEMA = "path string, offset long, record_type string, fields map<string, string>, payload binary"
_PAYLOAD_BATCH_BYTES = 2**22


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files in a folder."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path", "length")


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Spark-formatted URI to a file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def read_warc(
    archives: DataFrame, split_bytes: int = 2**22, max_block_bytes: int = 2**28
) -> DataFrame:
    """Read the records of the plain or gzipped archives listed by ``path`` and ``length``.

    Each row has ``path``, ``offset``, ``record_type``, ``fields`` (keyed by lowercase name) and ``payload``. If the
    record chain breaks before the end of a file, a row of type "damaged" reports the offset and the rest of the file is
    skipped. Empty files and null paths produce no rows, and duplicate paths are read once.

    Gzip members are decompressed incrementally. A multi-record member, as in a file gzipped as a whole, is not
    splittable and is streamed by a single task; its records all share the member's offset. Records larger than
    ``max_block_bytes`` are returned with their fields and a null payload.
    """
    files = (
        archives.filter("path IS NOT NULL AND length > 0")
        .select("path", "length")
        .distinct()
    )
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    splits = repartition_work_items(
        splits.withColumn("stop", col("start") + split_bytes), "path", "start"
    )
    entry_offsets = _resolve_split_offsets(
        map_batches(splits, "path string, offset long, exit long", _find_exit_offsets),
        split_bytes,
    )
    ranges = entry_offsets.join(files, "path").selectExpr(
        "path",
        "offset AS start",
        f"least((offset div {split_bytes} + 1) * {split_bytes}, length) AS stop",
    )
    ranges = repartition_work_items(ranges.filter("start < stop"), "path", "start")
    return map_batches(
        ranges,
        _RECORD_SCHEMA,
        partial(_read_record_batches, max_block_bytes=max_block_bytes),
    )


def _resolve_split_offsets(candidates: DataFrame, split_bytes: int) -> DataFrame:
    """For each ``path`` and split, return the ``offset`` where the record chain enters the split or ends."""
    candidates, metrics = stage_with_metrics(
        candidates, "candidates", last=F.max("offset")
    )
    file_starts = candidates.filter("offset = 0").select("path", "offset")
    entry_offsets = file_starts.unionByName(
        candidates.selectExpr("path", "exit AS offset")
    ).distinct()
    state = IterationState("record-chain")
    nodes, _ = state.save(
        entry_offsets.join(candidates, ["path", "offset"], "left").selectExpr(
            "path", "offset", "coalesce(exit, offset) AS jump", "offset = 0 AS reached"
        )
    )
    # Each jump exits a split, and each iteration doubles both the jump length and the reached prefix of the chain.
    for _ in range(((metrics["last"] or 0) // split_bytes + 1).bit_length()):
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS next")
        reached_targets = (
            nodes.filter("reached")
            .selectExpr("path", "jump AS offset", "true AS landed")
            .distinct()
        )
        joined = nodes.join(next_jumps, ["path", "jump"]).join(
            reached_targets, ["path", "offset"], "left"
        )
        nodes, _ = state.save(
            joined.selectExpr(
                "path",
                "offset",
                "next AS jump",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    by_split = nodes.filter("reached").groupBy(
        "path", expr(f"offset div {split_bytes}")
    )
    return by_split.agg(F.min("offset").alias("offset")).select("path", "offset")


@contextmanager
def _opened(path: str, start: int, stop: int) -> Iterator[ArchiveRange]:
    filesystem, fs_path = resolve_path(path)
    with filesystem.open_input_file(fs_path) as file:
        yield ArchiveRange(file, start, stop)


def _find_exit_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """For each candidate record, find the offset where its successor chain exits the split or breaks."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        # Always include offset 0. If it is not a valid record, it is its own successor.
        successors = {} if split["start"] else {0: 0}
        with _opened(**split) as archive:
            for offset in archive.magic_offsets():
                records = archive.records_at(offset, max_block_bytes=0)
                successors.update(
                    (offset, record.successor) for record in records if record.successor
                )
        indices = {offset: index for index, offset in enumerate(successors)}
        pointers = np.array(
            [
                indices.get(target, indices[offset])
                for offset, target in successors.items()
            ],
            np.int64,
        )
        exits = np.array(list(successors.values()), np.int64)[find_roots(pointers)]
        yield {
            "path": [split["path"]] * len(exits),
            "offset": list(successors),
            "exit": exits,
        }


def _read_record_batches(
    batches: Iterable[pa.RecordBatch], max_block_bytes: int
) -> Iterator[Columns]:
    column_names = ("path", "offset", "record_type", "fields", "payload")
    rows = []
    buffered_bytes = 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for offset, record_type, fields, payload in _iter_range_records(
            **split, max_block_bytes=max_block_bytes
        ):
            rows.append((split["path"], offset, record_type, fields, payload))
            buffered_bytes += len(payload or b"") + sum(
                map(len, [*fields, *fields.values()])
            )
            if buffered_bytes > _PAYLOAD_BATCH_BYTES:
                yield dict(zip(column_names, zip(*rows)))
                rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))


def _iter_range_records(
    path: str, start: int, stop: int, max_block_bytes: int
) -> Iterator[tuple]:
    """Yield the offset, type, fields and payload of consecutive records from the start of a byte range."""
    with _opened(path, start, stop) as archive:
        offset = start
        while offset < stop:
            successor = None
            for record in archive.records_at(offset, max_block_bytes):
                yield offset, record.fields.get(
                    "warc-type"
                ), record.fields, record.payload
                successor = record.successor
            if not successor:
                yield offset, DAMAGED, {}, None
                return
            offset = successor
