"""Detect and collapse periodic runs of words, such as the repetition loops produced by text generators.

Each text is exploded into overlapping tiles for every doubling range of periods. The tiles are distributed across the
cluster and processed independently. Their fragments are then shuffled by document and period, and merged into maximal
runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from marginscope.llm.arrays import sizes_to_bounds
from marginscope.llm.batches import (
    Columns,
    split_batches_by_bytes,
    list_array,
    map_batches,
    with_computed_columns,
)
from marginscope.llm.columns import row_key, pack_columns, unpack_columns, utf8
from marginscope.llm.staging import releasing_shuffles, repartition_work_items
from marginscope.llm.z_tiles import Tile, cut_tiles, find_matched_fragments
from marginscope.sources.scratch import stage

RUNS_TYPE = "array<struct<start: bigint, period: bigint, length: bigint>>"

_TILE_SCHEMA = "key string, least_period long, stride long, origin long, first long, last long, words array<int>"
_FRAGMENT_SCHEMA = "key string, period long, start long, stop long"
_TILE_BATCH_SIZE = 64

_Tiler = Callable[[np.ndarray, np.ndarray], Iterator[Tile]]


def mark_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, tile_words: int = 4096
) -> DataFrame:
    """Add ``runs``, the periodic runs in each full ``text``, sorted by ``start``, ``period`` and ``length`` in words.

    In a run, words one period apart are identical, the period is minimal, and the run cannot be extended in either
    direction. Its length is at least ``min_words`` and at least ``min_repeats`` times its period. Runs may overlap and
    nest. Words are split on ASCII whitespace and indexed from 0.

    A null or empty text has no runs, and empty input yields no rows. Rows are marked independently, even with null or
    duplicate ids. Other columns pass through; an existing ``runs`` column is replaced. A very long text is split in one
    task, then processed in tiles of about ``tile_words`` words or a few periods. Tile size does not affect the result.

    Texts with no tile that could contain a run, such as ordinary prose, are neither staged nor shuffled.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    cut = partial(
        cut_tiles, min_repeats=min_repeats, min_words=min_words, tile_words=tile_words
    )

    def flag_candidates(texts: pa.Array) -> Columns:
        return {
            "is_tiled": np.isin(
                np.arange(len(texts)),
                [tile.text for tile in cut(*_encode_words(texts))],
            )
        }

    flagged = with_computed_columns(
        pack_columns(docs), "is_tiled boolean", flag_candidates
    )
    with releasing_shuffles(docs.sparkSession):
        candidates = stage(
            flagged.filter("is_tiled").withColumn("key", row_key()), "tiled-texts"
        )
        tiles = map_batches(
            candidates.select("key", utf8().alias("text")),
            _TILE_SCHEMA,
            partial(_build_tile_rows, cut=cut),
        )
        fragments = map_batches(
            repartition_work_items(tiles, "key", "least_period", "first"),
            _FRAGMENT_SCHEMA,
            _find_tile_fragments,
        )
        runs = stage(_merge_fragments(fragments, min_repeats, min_words), "runs")
    marked_docs = candidates.join(runs, "key", "left").unionByName(
        flagged.filter("NOT is_tiled"), allowMissingColumns=True
    )
    runs_or_empty = coalesce("runs", array().cast(RUNS_TYPE))
    return unpack_columns(
        marked_docs.withColumn("row", col("row").withField("runs", runs_or_empty))
    )


def collapse_runs(marked_docs: DataFrame) -> DataFrame:
    """Collapse the ``runs`` in ``text`` to their first period, removing each later word and its leading whitespace.

    Everything else is unchanged, including texts that are null or have no runs.
    """
    # With starts and stops sorted independently, the words to keep are the gaps between each stop and the next start.
    retained_sql = """zip_with(
        array_prepend(sort_array(transform(runs, run -> run.start + run.length)), 0L),
        array_append(sort_array(transform(runs, run -> run.start + run.period)), bigint(size(words))),
        (first, stop) -> slice(words, first + 1, greatest(stop - first, 0)))"""
    words_sql = r"regexp_extract_all(text, r'\s*+\S++|\s++', 0)"
    collapsed_sql = f"transform(array({words_sql}), words -> array_join(flatten({retained_sql}), ''))[0]"
    return marked_docs.withColumn(
        "text", expr(f"if(size(runs) > 0, {collapsed_sql}, text)")
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode all words, returning a flat array of word ids and each text's bounds in that array."""
    tokens = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    word_ids = tokens.flatten().dictionary_encode().indices.filter(is_word).to_numpy()
    return (
        word_ids,
        sizes_to_bounds(is_word.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ],
    )


def _build_tile_rows(
    batches: Iterable[pa.RecordBatch], cut: _Tiler
) -> Iterator[Columns]:
    """Split texts into tile rows. Rows with the same id and text share a key and are deduplicated within each batch."""
    for batch in split_batches_by_bytes(batches, 2**20):
        batch = batch.take(
            np.unique(
                batch["key"].dictionary_encode().indices.to_numpy(), return_index=True
            )[1]
        )
        word_ids, bounds = _encode_words(batch["text"])
        for tiles in batched(cut(word_ids, bounds), _TILE_BATCH_SIZE):
            text_index, min_period, stride, start, first, last, stop = np.array(tiles).T
            tile_word_ids = np.concatenate(
                [word_ids[tile.start : tile.stop] for tile in tiles]
            )
            yield {
                "key": batch["key"].take(text_index),
                "least_period": min_period,
                "stride": stride,
                "origin": start - bounds[text_index],
                "first": first - bounds[text_index],
                "last": last - bounds[text_index],
                "words": list_array(tile_word_ids, sizes_to_bounds(stop - start)),
            }


def _find_tile_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        for tile, word_ids in zip(
            batch.drop_columns("words").to_pylist(), batch["words"]
        ):
            offset = tile["origin"]
            boundaries = range(
                tile["first"] - offset, tile["last"] - offset, tile["stride"]
            )
            fragments = find_matched_fragments(
                word_ids.values.to_numpy().tolist(), boundaries, tile["least_period"]
            )
            rows += [
                (tile["key"], period, offset + start, offset + stop)
                for period, start, stop in fragments
            ]
        if rows:
            yield dict(zip(("key", "period", "start", "stop"), zip(*rows)))


def _merge_fragments(
    fragments: DataFrame, min_repeats: int, min_words: int
) -> DataFrame:
    """Merge overlapping or adjacent fragments, extend them by the trailing period, and collect the ``runs`` per key."""
    window = Window.partitionBy("key", "period").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        fragments.withColumn(
            "opening",
            when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start")),
        )
        .withColumn(
            "start",
            F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("key", "period", "start")
        .agg((F.max("stop") + col("period") - col("start")).alias("length"))
        .filter(col("length") >= greatest(lit(min_words), min_repeats * col("period")))
    )
    return runs.groupBy("key").agg(
        sort_array(collect_list(struct("start", "period", "length"))).alias("runs")
    )
