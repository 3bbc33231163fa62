"""Near-duplicate detection using SimHash fingerprints.

Fingerprints within Hamming distance d match on at least k of any d + k bit blocks. Distinct fingerprints are therefore
replicated once per combination of k blocks, sorted by the Gray rank of the masked bits and then of the full value, and
split into pages. Each page is self-joined through a Gray-order index. When a bucket of fingerprints with equal masked
bits spans several pages, those pages are compared pairwise, unless their common bit patterns already exceed the
distance. Each page emits a spanning forest instead of all matches, so a dense group of n fingerprints costs n edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from marginscope.llm.arrays import run_bounds
from marginscope.llm.batches import Columns, map_batches, with_computed_columns
from marginscope.llm.columns import keyed_rows, row_key
from marginscope.llm.gray_index import GrayIndex, label_components, common_bit_pattern
from marginscope.llm.staging import repartition_work_items
from marginscope.operators.components import connected_components
from marginscope.operators.joins import latest_per_key, lookup_join
from marginscope.sources.scratch import stage, stage_with_metrics

_SEED = 42
_HASH_BATCH_SIZE = 2**15
# Each mask covers enough blocks that at most about this many unrelated fingerprints collide in a bucket.
_RANDOM_COLLISIONS = 256

_EDGE_SCHEMA = "a long, b long"
_EDGE_AND_BOUNDARY_SCHEMA = f"{_EDGE_SCHEMA}, chosen long, bucket long, mask long, pattern long, members array<bigint>"


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit SimHash, overwriting any existing column of that name.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates. Words
    are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(docs, "fingerprint long", fingerprint_batch)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_rows: int = 2**13,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, and ``component_id``, the minimum id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. ``key`` and
    ``component_key`` are the ``row_key`` of the document and of its group's representative, which disambiguate
    documents that share an id.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. Null ids
    sort last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored, each text
    must fit in a task's memory, and empty input produces empty output. Each task indexes ``page_rows`` fingerprints at
    a time, which does not affect the result.
    """
    fingerprints = with_fingerprints(
        docs.select("doc_id", "text", row_key().alias("key")), shingle_words
    ).drop("text")
    fingerprints = stage(fingerprints, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_fingerprints, metrics = stage_with_metrics(
        distinct_fingerprints, "distinct-fingerprints", rows=F.count("*")
    )

    edges = build_fingerprint_edges(
        distinct_fingerprints, metrics["rows"], max_distance, page_rows
    )
    components = distinct_fingerprints.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    components = stage(
        components.withColumn("component", coalesce("component", "fingerprint")),
        "linked-fingerprints",
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    groups = lookup_join(components.drop("first"), representatives, ["component"]).drop(
        "component"
    )
    return lookup_join(fingerprints, groups, ["fingerprint"]).selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key",
        "first.key AS component_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, the one with the minimum id, with all its columns.

    Ties are broken by the smallest ``row_key``, then by the greatest JSON representation.
    """
    representative_keys = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .selectExpr("component_key AS key")
        .distinct()
    )
    keyed_docs = keyed_rows(docs).withColumn(
        "rest", to_json(col("row").dropFields("text"))
    )
    return (
        latest_per_key(keyed_docs, ["key"], ["rest"])
        .join(representative_keys, "key")
        .select("row.*")
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, rows: int, max_distance: int, page_rows: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all fingerprint pairs within ``max_distance``.

    ``rows`` is the approximate number of fingerprints and only determines the number of bit blocks.
    """
    block_masks = array(
        *(lit(mask).cast("bigint") for mask in build_block_masks(rows, max_distance))
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(block_masks).alias("chosen")
    ).select(
        "chosen",
        gray_rank(col("fingerprint").bitwiseAND(col("chosen"))).alias("bucket"),
        gray_rank(col("fingerprint")).alias("rank"),
        "fingerprint",
    )
    sort_cols = ["chosen", "bucket", "rank"]
    pages = (
        bucketed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("rank")
    )
    page_results = map_batches(
        pages,
        _EDGE_AND_BOUNDARY_SCHEMA,
        partial(_search_pages, max_distance=max_distance, rows=page_rows),
    )
    page_results = stage(
        page_results.withColumn("rim", monotonically_increasing_id()), "pages"
    )

    boundaries = page_results.filter("chosen IS NOT NULL")
    left, right = (
        boundaries.select(
            "chosen", "bucket", struct("rim", "mask", "pattern").alias(side)
        )
        for side in "lr"
    )
    candidates = left.join(right, ["chosen", "bucket"]).filter(
        f"l.rim < r.rim AND bit_count((l.pattern ^ r.pattern) & l.mask & r.mask) <= {int(max_distance)}"
    )
    pairs = (
        candidates.selectExpr("chosen", "l.rim AS asking", "r.rim AS indexed")
        .join(boundaries.selectExpr("rim AS asking", "members AS queries"), "asking")
        .join(boundaries.selectExpr("rim AS indexed", "members"), "indexed")
    )
    pairs = repartition_work_items(pairs, "asking", "indexed")
    cross_page_edges = map_batches(
        pairs, _EDGE_SCHEMA, partial(_search_across_pages, max_distance=max_distance)
    )
    return (
        page_results.filter("chosen IS NULL")
        .select("a", "b")
        .unionByName(cross_page_edges)
        .distinct()
    )


def build_block_masks(rows: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    blocks_per_mask = next(
        k
        for k in count(1)
        if rows <= _RANDOM_COLLISIONS * 2 ** (64 * k / (max_distance + k))
    )
    n_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, offset so that signed values sort in that order."""
    shifts = array(*(lit(2**step) for step in range(6)))
    rank = aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(lit(-(2**63)))


def _split_into_pages(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input into pages of at most ``rows`` fingerprints with the same block mask."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        bounds = run_bounds(combined["chosen"].to_numpy())
        page_ranges = [
            (i, min(i + rows, stop))
            for start, stop in zip(bounds, bounds[1:])
            for i in range(start, stop, rows)
        ]
        *complete_pages, last_page = (
            combined[start:stop] for start, stop in page_ranges
        )
        yield from complete_pages
        pending = [last_page]
    yield from pending


def _search_pages(
    batches: Iterable[pa.RecordBatch], max_distance: int, rows: int
) -> Iterator[Columns]:
    """Yield each page's edges and its boundary buckets (first and last), which may continue on other pages."""
    for page in _split_into_pages(batches, rows):
        block_masks, buckets, members = (
            page[name].to_numpy() for name in ("chosen", "bucket", "fingerprint")
        )
        codes = members.view(np.uint64)
        edges = GrayIndex(codes).search(
            codes, max_distance, block_masks.view(np.uint64)[0], np.arange(len(codes))
        )
        yield _build_spanning_forest(members, edges)
        for bucket in np.unique(buckets[[0, -1]]):
            boundary = members[buckets == bucket]
            mask, pattern = common_bit_pattern(boundary)
            yield {
                "chosen": block_masks[:1],
                "bucket": [bucket],
                "mask": [mask],
                "pattern": [pattern],
                "members": [boundary],
            }


def _search_across_pages(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        for block_mask, *sides in zip(
            batch["chosen"].to_numpy().view(np.uint64),
            batch["queries"],
            batch["members"],
        ):
            queries, members = (side.values.to_numpy() for side in sides)
            edges = GrayIndex(members.view(np.uint64)).search(
                queries.view(np.uint64), max_distance, block_mask
            )
            yield _build_spanning_forest(
                np.concatenate([queries, members]),
                ((a, b + len(queries)) for a, b in edges),
            )


def _build_spanning_forest(
    fingerprints: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    """Return edges linking the minimum fingerprint of each connected component to its other fingerprints."""
    roots = label_components(len(fingerprints), edges)
    component_min = fingerprints.copy()
    np.minimum.at(component_min, roots, fingerprints)
    needs_edge = fingerprints != component_min[roots]
    return {"a": component_min[roots][needs_edge], "b": fingerprints[needs_edge]}
