"""Detect benchmark contamination in training documents, using one FM-index per corpus shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from marginscope.llm.arrays import merge_spans, segment_index_at, run_starts
from marginscope.llm.batches import Columns, with_computed_columns
from marginscope.llm.benchmark_blocks import WindowBlock, benchmark_blocks
from marginscope.llm.columns import pack_columns, unpack_columns
from marginscope.llm.fm_index import FMIndex
from marginscope.llm.spans import SPANS_TYPE, outside, build_span_lists
from marginscope.llm.suffix_array import MAX_SYMBOLS
from marginscope.llm.words import TokenizedTexts, lookup_word_ids

_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hit_items array<string>, hit_spans {SPANS_TYPE}, contaminated boolean"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_words: int = 2**19,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and a benchmark of ``item_id`` and ``text``.

    Searches for every n-gram of ``window`` words in each benchmark item; shorter items must match in full. Matching
    ignores ASCII case and punctuation. Adds ``n_words``, ``n_hit`` (words covered by any match), ``hit_items`` (matched
    item ids as sorted distinct strings), ``hit_spans`` (merged byte ranges, for ``spans.remove_spans``) and
    ``contaminated`` (true if there are matches and they cover at least ``min_percent`` of the words).

    Null and empty texts in either table have no words, and either table may be empty. An item with a null id still
    matches but is omitted from ``hit_items``. Duplicate items count once, while duplicate documents are annotated
    independently. Other columns pass through, except that those named like an output column are overwritten.

    The corpus is read once and never shuffled or staged. Each task indexes ``shard_words`` words at a time, splitting
    longer texts into overlapping shards. The full benchmark is streamed against each index in ``block_bytes`` blocks.
    """
    matcher = _BenchmarkMatcher(
        benchmark, window, min_percent, shard_words, block_bytes
    )
    return with_computed_columns(
        docs, _CONTAMINATION_SCHEMA, matcher.mark, batch_bytes=4 * shard_words
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_words: int = 2**19,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Drop documents that ``mark_contamination`` flags, and remove all matched spans from the ``text`` of the rest.

    Removing a span can join the surrounding words into a new match, so edited texts are searched again until no matches
    remain. ``n_cut`` counts the removed words. Texts without matches (including nulls) and other columns are unchanged.
    """
    matcher = _BenchmarkMatcher(
        benchmark, window, min_percent, shard_words, block_bytes
    )
    schema = "contaminated boolean, n_cut long, cut binary"
    clean_docs = with_computed_columns(
        pack_columns(docs), schema, matcher.cut, batch_bytes=4 * shard_words
    ).filter("NOT contaminated")
    text = coalesce(col("cut").cast("string"), "text")
    row = col("row").withField("n_cut", col("n_cut"))
    return unpack_columns(clean_docs.withColumns({"text": text, "row": row}))


class _BenchmarkMatcher:
    """Matches batches of documents against the full benchmark."""

    def __init__(
        self,
        benchmark: DataFrame,
        window: int,
        min_percent: int,
        shard_words: int,
        block_bytes: int,
    ):
        if not 0 < window <= shard_words < MAX_SYMBOLS:
            raise ValueError(
                f"the window must be positive, and shard_words between it and {MAX_SYMBOLS}"
            )
        self._window = window
        self._min_percent = min_percent
        self._shard_words = shard_words
        self._blocks = benchmark_blocks(benchmark, window, block_bytes)

    def mark(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.split(texts)
        hit_items = [set() for _ in range(len(texts))]
        starts = stops = np.zeros(0, np.int64)
        for block, window_ids, positions in self._occurrences(words):
            doc_indices = segment_index_at(words.bounds, positions)
            ends = positions + block.lengths[window_ids]
            valid_hits = np.flatnonzero(ends <= words.bounds[doc_indices + 1])
            valid_hits = valid_hits[np.argsort(doc_indices[valid_hits])]
            for doc_hits in np.split(valid_hits, run_starts(doc_indices[valid_hits]))[
                1:
            ]:
                hit_items[doc_indices[doc_hits[0]]].update(
                    block.item_ids_of(np.unique(window_ids[doc_hits]))
                )
            # Offset spans by their document index so spans from adjacent documents are never merged.
            positions = (positions + doc_indices)[valid_hits]
            ends = (ends + doc_indices)[valid_hits]
            starts, stops = merge_spans(
                np.append(starts, positions), np.append(stops, ends)
            )

        doc_indices = segment_index_at(
            words.bounds + np.arange(len(words.bounds)), starts
        )
        starts = starts - doc_indices
        stops = stops - doc_indices
        n_words = np.diff(words.bounds)
        n_hit = np.bincount(doc_indices, stops - starts, len(texts)).astype(np.int64)
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "hit_items": list(map(sorted, hit_items)),
            "hit_spans": build_span_lists(
                doc_indices, words.starts[starts], words.stops[stops - 1], len(texts)
            ),
            "contaminated": (n_hit > 0) & (100 * n_hit >= self._min_percent * n_words),
        }

    def cut(self, texts: pa.Array) -> Columns:
        matches = self.mark(texts)
        doc_indices = np.arange(len(texts))
        contaminated = matches["contaminated"]
        n_cut = np.zeros(len(texts), np.int64)
        cleaned_texts = {}
        hit_rows = np.flatnonzero((matches["n_hit"] > 0) & ~contaminated)
        while len(hit_rows):
            fragments = map(
                outside,
                texts.take(hit_rows).to_pylist(),
                matches["hit_spans"].take(hit_rows).to_pylist(),
            )
            doc_indices = doc_indices[hit_rows]
            texts = pa.array(map(b"".join, fragments), pa.large_binary())
            n_cut[doc_indices] += matches["n_hit"][hit_rows]
            cleaned_texts.update(zip(doc_indices.tolist(), texts.to_pylist()))
            matches = self.mark(texts)
            hit_rows = np.flatnonzero(matches["n_hit"])
        return {
            "contaminated": contaminated,
            "n_cut": n_cut,
            "cut": list(map(cleaned_texts.get, range(len(n_cut)))),
        }

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[WindowBlock, np.ndarray, np.ndarray]]:
        """Yield the block, matched window ids and starting word positions for each shard and benchmark block."""
        for shard_start in range(
            0, len(words.values), self._shard_words - self._window + 1
        ):
            shard = words.values[
                shard_start : shard_start + self._shard_words
            ].dictionary_encode()
            index = FMIndex(shard.indices.to_numpy())
            for block in self._blocks():
                symbols = lookup_word_ids(block.vocabulary, shard.dictionary)[
                    block.words
                ]
                window_ids, positions = index.find(symbols, block.starts, block.lengths)
                yield block, window_ids, shard_start + positions
