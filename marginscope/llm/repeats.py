"""Exact-substring deduplication: find every passage that occurs more than once in a corpus.

A window is a substring of ``min_bytes`` bytes, and a stretch is a range of consecutive windows with the same anchor.
The pipeline has three steps, each staged in shared storage.

1. Pack texts into fixed-size shards, co-locating similar texts so that most duplicates fall within one shard.
2. Build a suffix array and LCP array per shard to get its duplicate windows and its distinct windows in sorted order.
   A window whose anchor occurs only once in the corpus is unique, so its suffix is not sorted.
3. Merge sorted windows across shards by binary search. Equal windows have equal anchors, so each shard's array is
   split into one run per stretch, only runs with the same anchor are merged, and runs whose anchor is in no other
   shard are not shuffled. The cost is linear in corpus size, whereas an all-pairs shard search would be quadratic.

An anchor with many runs is merged in several parts. The distinct windows of those parts then go through a tree merge,
where each is represented by a 128-bit digest and hash-partitioned into slices. Every merge takes a bounded number of
runs, so even a window shared by all texts never has all its occurrences sent to one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from marginscope.llm import anchors
from marginscope.llm.arrays import (
    sizes_to_bounds,
    changes,
    merge_spans,
    segment_index_at,
    run_bounds,
    concat_ranges,
)
from marginscope.llm.batches import (
    Columns,
    binary_array,
    split_batches_by_bytes,
    list_array,
    map_batches,
    text_buffer,
    rebatch_by_group,
)
from marginscope.llm.columns import keyed_rows, row_key, utf8
from marginscope.llm.sorted_runs import merge_runs
from marginscope.llm.spans import SPANS_TYPE, merge_spans_per_key
from marginscope.llm.staging import releasing_shuffles
from marginscope.llm.suffix_array import MAX_SYMBOLS, compute_lcp_array, suffix_array
from marginscope.operators.joins import lookup_join
from marginscope.operators.shaping import union_all
from marginscope.sources.scratch import stage, staged_briefly

_CHUNKS = "signature long, key string, start long, text binary"
_SHARDS = """
    compressed binary, lengths array<int>, owners array<struct<chunk: int, key: string, start: bigint>>,
    stretches array<struct<anchor: bigint, first: int, size: int>>, recurring array<struct<first: int, size: int>>
"""
_SPANS = "key string, start long, stop long"
_SPANS_AND_RUNS = (
    f"{_SPANS}, shard long, anchor long, parts long, passage binary, offsets binary"
)
_SPANS_AND_DIGESTS = f"""
    {_SPANS}, anchor long, part long, parts long, slice long, digests binary, keys array<string>, starts array<bigint>
"""

# Partition later merges this many times more finely than the first, so even a single hot anchor uses all tasks.
_SLICES_PER_PART = 16
_DIGEST_BYTES = 16
_HASHED_BYTES = 2**18
_MERGED_BYTES = 2**23


def mark_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**18, fan_in: int = 256
) -> DataFrame:
    """Add ``repeated_spans``: the byte ranges of ``text`` covered by a ``min_bytes`` substring that occurs elsewhere.

    Every occurrence is marked, including those within one text, overlapping, or in duplicate rows. Matches never cross
    text boundaries. Null, empty and short texts have no spans, and ids may be null or duplicated. Other columns are
    preserved; an existing ``repeated_spans`` is overwritten. Empty input produces empty output. Use
    ``spans.remove_spans`` to remove the marked spans.

    Each task indexes ``shard_bytes`` at a time, so long texts are split into overlapping chunks. A task merges about
    ``fan_in`` runs per anchor. Windows are compared byte by byte unless an anchor has more runs than that, in which
    case windows from different merges are compared by 128-bit digest. This causes no false negatives, and the
    probability of a false positive is below 1 in 10**14 even for a trillion windows with the same anchor.
    """
    if not 0 < 2 * min_bytes <= shard_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"min_bytes must be positive, and shard_bytes between twice that and {MAX_SYMBOLS}"
        )
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    with releasing_shuffles(docs.sparkSession), ExitStack() as stack:

        def stage_temp(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(staged_briefly(df, label))

        shards = stage_temp(_build_shards(docs, min_bytes, shard_bytes), "shards")
        shard_results = stage_temp(_search_shards(shards, min_bytes, fan_in), "runs")
        levels = [
            shard_results,
            _merge_by_anchor(shard_results.filter("stop IS NULL"), min_bytes),
        ]
        max_parts = shard_results.agg(F.max("parts")).first()[0] or 1
        while max_parts > 1:
            levels[-1] = stage_temp(levels[-1], "merged")
            levels.append(
                _merge_parts(levels[-1].filter("stop IS NULL"), min_bytes, fan_in)
            )
            max_parts = math.ceil(max_parts / fan_in)
        spans_by_level = [
            level.filter("stop IS NOT NULL").select("key", "start", "stop")
            for level in levels
        ]
        spans = stage(merge_spans_per_key(union_all(spans_by_level)), "spans")
    docs_with_spans = keyed_rows(docs).join(spans, "key", "left")
    spans_or_empty = coalesce("spans", F.array().cast(SPANS_TYPE))
    return docs_with_spans.select(
        col("row").withField("repeated_spans", spans_or_empty).alias("row")
    ).select("row.*")


def _build_shards(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    texts = docs.select(row_key().alias("key"), utf8().alias("text")).filter(
        length("text") >= window
    )
    chunk_bytes = max(shard_bytes // 16, 2 * window)
    chunks = map_batches(
        texts,
        _CHUNKS,
        partial(_split_into_chunks, window=window, chunk_bytes=chunk_bytes),
    )
    # Unlike repartition, rebalance splits a skewed group of duplicates across several tasks.
    clustered_chunks = chunks.hint("rebalance", "signature").sortWithinPartitions(
        "signature"
    )
    shards = map_batches(
        clustered_chunks,
        _SHARDS,
        partial(_pack_shards, window=window, shard_bytes=shard_bytes),
    )
    return shards.withColumn("shard", monotonically_increasing_id())


def _search_shards(shards: DataFrame, window: int, fan_in: int) -> DataFrame:
    stretches = shards.select("shard", inline("stretches"))
    shared_anchors = (
        stretches.groupBy("anchor")
        .agg(
            ceil(count("*") / fan_in).alias("parts"),
            (F.min("shard") < F.max("shard")).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    shared_stretches = (
        lookup_join(stretches, shared_anchors, ["anchor"], "inner")
        .groupBy("shard")
        .agg(collect_list(struct("anchor", "parts", "first", "size")).alias("wanted"))
    )
    shards_to_index = shards.drop("stretches").join(shared_stretches, "shard", "left")
    return map_batches(
        shards_to_index, _SPANS_AND_RUNS, partial(_index_shards, window=window)
    )


def _merge_by_anchor(runs: DataFrame, window: int) -> DataFrame:
    salted = runs.withColumn(
        "part", pmod(xxhash64("shard", "key", "start"), "parts")
    ).drop("shard")
    grouped = salted.withColumns(
        {"group": xxhash64("anchor", "part"), "size": length("offsets")}
    )
    grouped = grouped.repartition("group").sortWithinPartitions("group")
    return map_batches(
        grouped, _SPANS_AND_DIGESTS, partial(_merge_windows, window=window)
    )


def _merge_parts(runs: DataFrame, window: int, fan_in: int) -> DataFrame:
    """Run one level of the tree merge, combining every ``fan_in`` parts of an anchor into one within each slice."""
    reassigned = runs.drop("key", "start", "stop").withColumns(
        {
            "part": expr(f"part div {fan_in}"),
            "parts": expr(f"(parts + {fan_in - 1}) div {fan_in}"),
        }
    )
    grouped = reassigned.withColumns(
        {"group": xxhash64("anchor", "part", "slice"), "size": size("starts")}
    )
    grouped = grouped.repartition("group").sortWithinPartitions("group")
    return map_batches(
        grouped, _SPANS_AND_DIGESTS, partial(_merge_digests, window=window)
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], window: int, chunk_bytes: int
) -> Iterator[Columns]:
    """Split texts into chunks that overlap by ``window - 1`` bytes, so each window falls in exactly one chunk."""
    stride = chunk_bytes - window + 1
    for batch in split_batches_by_bytes(batches, _HASHED_BYTES):
        texts = batch["text"].to_pylist()
        positions = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text) - window + 1, stride)
        ]
        rows, starts = np.array(positions).T
        chunks = pa.array(
            [texts[row][start : start + chunk_bytes] for row, start in positions],
            pa.large_binary(),
        )
        chunk_batch = pa.record_batch(
            {"key": batch["key"].take(rows), "start": starts, "text": chunks}
        )
        for sub_batch in split_batches_by_bytes([chunk_batch], 2 * _HASHED_BYTES):
            signatures = anchors.min_anchors(*text_buffer(sub_batch["text"]), window)
            yield {
                "signature": signatures,
                "key": sub_batch["key"],
                "start": sub_batch["start"],
                "text": sub_batch["text"],
            }


def _pack_shards(
    batches: Iterable[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield one row per shard. Duplicate chunks within a shard are stored once, with one owner per occurrence."""
    for batch in split_batches_by_bytes(batches, shard_bytes):
        chunks = batch["text"].dictionary_encode()
        data, bounds = text_buffer(chunks.dictionary)
        owners = pa.StructArray.from_arrays(
            [chunks.indices, batch["key"], batch["start"]], ["chunk", "key", "start"]
        )
        anchor, starts, sizes = anchors.stretches(data, bounds, window)
        stretches = pa.StructArray.from_arrays(
            [anchor, starts, sizes], ["anchor", "first", "size"]
        )
        is_recurring = anchors.recurring(data, anchor, window)
        recurring = pa.StructArray.from_arrays(
            [starts[is_recurring], sizes[is_recurring]], ["first", "size"]
        )
        yield {
            "compressed": [zstandard.compress(data.tobytes(), 1)],
            "lengths": [np.diff(bounds).tolist()],
            "owners": list_array(owners, [0, len(owners)]),
            "stretches": list_array(stretches, [0, len(stretches)]),
            "recurring": list_array(recurring, [0, len(recurring)]),
        }


def _index_shards(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard = _IndexedShard(row, window)
            yield shard.repeated_spans()
            if row["wanted"].is_valid:
                yield shard.sorted_runs(
                    *(field.to_numpy() for field in row["wanted"].values.flatten())
                )


class _IndexedShard:
    """A shard's duplicate and distinct windows, computed from its suffix array."""

    def __init__(self, row: pa.StructScalar, window: int):
        self.number = row["shard"].as_py()
        self.window = window
        self.data = np.frombuffer(
            zstandard.decompress(row["compressed"].as_py()), np.uint8
        )
        self.bounds = sizes_to_bounds(row["lengths"].values.to_numpy())
        chunk_ids, self.owner_keys, starts = (
            row["owners"].values.sort(by="chunk").flatten()
        )
        self.owner_starts = starts.to_numpy()
        self.copies = np.bincount(chunk_ids.to_numpy())
        self.first_owner = sizes_to_bounds(self.copies)

        candidates = [
            row[name].values for name in ("recurring", "wanted") if row[name].is_valid
        ]
        stretch_starts, sizes = (
            np.concatenate([array.field(name).to_numpy() for array in candidates])
            for name in ("first", "size")
        )
        order, is_new = self._sorted_windows(stretch_starts, sizes)
        self.distinct = order[is_new]
        is_window_start = anchors.window_start_mask(self.bounds, window)
        self.repeated = is_window_start & np.repeat(
            self.copies > 1, np.diff(self.bounds)
        )
        duplicate_ranks = np.flatnonzero(~is_new)
        self.repeated[order[duplicate_ranks]] = self.repeated[
            order[duplicate_ranks - 1]
        ] = True

    def _sorted_windows(
        self, stretch_starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stretches' window offsets in suffix order, and whether each window differs from the previous."""
        starts, stops = merge_spans(
            stretch_starts, stretch_starts + sizes + self.window - 1
        )
        positions = concat_ranges(starts, stops - starts)
        passages = self.data[positions]
        order = suffix_array(passages)
        content_ids = np.cumsum(
            compute_lcp_array(passages, order, self.window) < self.window,
            dtype=np.int32,
        )
        is_candidate = np.zeros(len(self.data), bool)
        is_candidate[concat_ranges(stretch_starts, sizes)] = True
        order = positions[order]
        keep_mask = is_candidate[order]
        return order[keep_mask], changes(content_ids[keep_mask])

    def repeated_spans(self) -> Columns:
        """Return the spans that are duplicated within the shard, once per owner."""
        positions = np.flatnonzero(self.repeated)
        span_bounds = run_bounds(
            positions - np.arange(len(positions)),
            segment_index_at(self.bounds, positions),
        )
        shard_offsets = positions[span_bounds[:-1]]
        lengths = np.diff(span_bounds) + self.window - 1
        chunk_ids = segment_index_at(self.bounds, shard_offsets)
        n_copies = self.copies[chunk_ids]
        owners = concat_ranges(self.first_owner[chunk_ids], n_copies)
        starts = self.owner_starts[owners] + np.repeat(
            shard_offsets - self.bounds[chunk_ids], n_copies
        )
        return {
            "key": self.owner_keys.take(owners),
            "start": starts,
            "stop": starts + np.repeat(lengths, n_copies),
        }

    def sorted_runs(
        self,
        anchor: np.ndarray,
        parts: np.ndarray,
        stretch_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Columns:
        """Return each stretch's bytes and the offsets of its distinct windows in suffix order.

        Only one owner is emitted, since a window with several owners is already marked as a duplicate.
        """
        stretch_id_at = np.full(len(self.data), -1, np.int32)
        stretch_id_at[concat_ranges(stretch_starts, sizes)] = np.repeat(
            np.arange(len(stretch_starts)), sizes
        )
        positions = self.distinct[stretch_id_at[self.distinct] >= 0]
        positions = positions[np.argsort(stretch_id_at[positions], kind="stable")]
        stretch_ids = stretch_id_at[positions]
        stretch_bounds = run_bounds(stretch_ids)
        emitted_ids = stretch_ids[stretch_bounds[:-1]]
        chunk_ids = segment_index_at(self.bounds, stretch_starts[emitted_ids])
        owners = self.first_owner[chunk_ids]
        lengths = sizes[emitted_ids] + self.window - 1
        return {
            "key": self.owner_keys.take(owners),
            "start": self.owner_starts[owners]
            + stretch_starts[emitted_ids]
            - self.bounds[chunk_ids],
            "shard": np.full(len(emitted_ids), self.number),
            "anchor": anchor[emitted_ids],
            "parts": parts[emitted_ids],
            "passage": binary_array(
                self.data[concat_ranges(stretch_starts[emitted_ids], lengths)],
                sizes_to_bounds(lengths),
            ),
            "offsets": binary_array(
                (positions - stretch_starts[stretch_ids]).astype(np.uint8),
                stretch_bounds,
            ),
        }


def _merge_windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for runs in rebatch_by_group(batches, "group", "size", _MERGED_BYTES // window):
        group_ids, sizes, passage_starts, parts = (
            runs[name].to_numpy() for name in ("group", "size", "start", "parts")
        )
        (passages, bounds), (offsets, _) = text_buffer(runs["passage"]), text_buffer(
            runs["offsets"]
        )
        run_ids = np.repeat(np.arange(len(runs)), sizes)
        windows = sliding_window_view(passages, window)[bounds[run_ids] + offsets]
        starts = passage_starts[run_ids] + offsets
        is_repeated, is_first = merge_runs(windows, sizes, group_ids)
        yield _windows_to_spans(
            runs["key"], run_ids[is_repeated], starts[is_repeated], window
        )

        rows = np.flatnonzero(is_first & (parts[run_ids] > 1))
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, windows[rows])), ">u8"
        ).reshape(-1, 2)
        run_ids = run_ids[rows]
        slices = (digests[:, 1] >> 1).astype(np.int64) % (
            _SLICES_PER_PART * parts[run_ids]
        )
        yield _build_digest_runs(
            runs, run_ids, slices, digests, runs["key"].take(run_ids), starts[rows]
        )


def _merge_digests(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for runs in rebatch_by_group(
        batches, "group", "size", _MERGED_BYTES // (4 * _DIGEST_BYTES)
    ):
        group_ids, sizes, slices, parts = (
            runs[name].to_numpy() for name in ("group", "size", "slice", "parts")
        )
        digests = text_buffer(runs["digests"])[0].reshape(-1, _DIGEST_BYTES)
        keys = runs["keys"].flatten()
        starts = runs["starts"].flatten().to_numpy()
        is_repeated, is_first = merge_runs(digests, sizes, group_ids)
        owners = keys.filter(is_repeated).dictionary_encode()
        yield _windows_to_spans(
            owners.dictionary, owners.indices.to_numpy(), starts[is_repeated], window
        )

        rows = np.flatnonzero(is_first & np.repeat(parts > 1, sizes))
        run_ids = np.repeat(np.arange(len(runs)), sizes)[rows]
        yield _build_digest_runs(
            runs,
            run_ids,
            slices[run_ids],
            digests[rows].view(">u8"),
            keys.take(rows),
            starts[rows],
        )


def _build_digest_runs(
    runs: pa.RecordBatch,
    run_ids: np.ndarray,
    slices: np.ndarray,
    digests: np.ndarray,
    keys: pa.Array,
    starts: np.ndarray,
) -> Columns:
    """Sort window digests into one run per anchor, part and slice. ``run_ids`` maps each to its row in ``runs``."""
    anchor, part, parts = (
        runs[name].to_numpy()[run_ids] for name in ("anchor", "part", "parts")
    )
    order = np.lexsort((digests[:, 1], digests[:, 0], slices, part, anchor))
    bounds = run_bounds(anchor[order], part[order], slices[order])
    first_rows = order[bounds[:-1]]
    return {
        "anchor": anchor[first_rows],
        "part": part[first_rows],
        "parts": parts[first_rows],
        "slice": slices[first_rows],
        "digests": binary_array(
            digests[order].ravel().view(np.uint8), bounds * _DIGEST_BYTES
        ),
        "keys": list_array(keys.take(order), bounds),
        "starts": list_array(starts[order], bounds),
    }


def _windows_to_spans(
    keys: pa.Array, owners: np.ndarray, starts: np.ndarray, window: int
) -> Columns:
    """Merge each owner's consecutive windows into spans."""
    order = np.lexsort((starts, owners))
    owners, starts = owners[order], starts[order]
    bounds = run_bounds(owners, starts - np.arange(len(starts)))
    return {
        "key": keys.take(owners[bounds[:-1]]),
        "start": starts[bounds[:-1]],
        "stop": starts[bounds[1:] - 1] + window,
    }
