"""Near-duplicate detection by the Jaccard similarity of word shingles.

Each distinct text is a node, with MinHash LSH band keys and an odd sketch. Nodes that share a band key are candidates.
Candidates that pass the sketch filter form a cluster identified by its minimum node, so the many bands of a family of
similar texts mostly yield one cluster. Only then is text fetched: within a cluster, every edge is verified against the
full shingle sets.

Candidate pairs are never materialized, and bucket sizes are not capped. Buckets and clusters are searched tile by tile.
In a bucket that spans many pages, each node is first compared with a single hub, which connects near duplicates at one
comparison each and leaves only the unmatched nodes to the tiled search. Buckets that remain oversized hold texts that
are similar but below the threshold. There, counting each text's private shingles prunes most pairs at no per-pair cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from marginscope.llm.arrays import sizes_to_bounds, concat_ranges
from marginscope.llm.batches import (
    Columns,
    list_array,
    map_batches,
    with_computed_columns,
)
from marginscope.llm.columns import keyed_rows, row_key, utf8
from marginscope.llm.odd_sketch import Sketcher, hamming_distances
from marginscope.llm.private_shingles import (
    slacks,
    filter_link_candidates,
    with_comparison_sides,
)
from marginscope.llm.staging import releasing_shuffles, repartition_work_items
from marginscope.llm.tiling import MatchPredicate, search_tiles, with_pages
from marginscope.operators.components import connected_components
from marginscope.operators.joins import (
    latest_per_key,
    lookup_join,
    prefilter_by_join_keys,
)
from marginscope.operators.shaping import union_all
from marginscope.sources.scratch import stage, stage_with_metrics

# Fixed weight added to each node's shingle count, which bounds the number of very short texts on a page.
_NODE_WEIGHT = 64
# The tiled search reads a bucket once per mixed page. Up to this threshold, that is cheaper than trying hubs first.
_IS_CROWDED = "mixed_pages > 6"

_MEMBER = ("node", "component", "weight", "key", "sketch")


@dataclass(frozen=True)
class SimilarityRule:
    """Links texts whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` yields one shingle.
    There are no false positives. The false negative rate at the threshold is ``sketch_miss`` plus the probability of
    sharing no band: about 1 in 3 million at 85 percent and 1 in 7,000 at 80, and far lower above the threshold.
    """

    min_percent: int = 80
    shingle_words: int = 5
    sketcher: Sketcher = Sketcher()
    sketch_miss: float = 1e-7

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be between 1 and 100, and a shingle needs a word"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def sign(self, texts: pa.Array) -> Columns:
        signatures = [
            (len(shingles), self.sketcher.minima(shingles))
            for shingles in map(self.shingles, texts.to_pylist())
        ]
        sizes, minhashes = zip(*signatures)
        bands, sketches = (
            list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
            for matrix in self.sketcher.fold(np.array(minhashes))
        )
        return {"n_shingles": sizes, "bands": bands, "sketch": sketches}

    def by_sketch(self, nodes: pa.RecordBatch) -> MatchPredicate:
        """Return a predicate that matches nodes whose sketches differ in at most ``max_distance`` bits."""
        sketches = nodes["sketch"].flatten().to_numpy().reshape(len(nodes), -1)
        return lambda node, others: others[
            hamming_distances(sketches[others], sketches[node]) <= self.max_distance
        ]

    def by_shingles(self, nodes: pa.RecordBatch) -> MatchPredicate:
        """Return a predicate that matches nodes passing both the sketch filter and the exact Jaccard check."""
        shingle_sets = [
            pa.array(list(self.shingles(text)), pa.large_binary())
            for text in nodes["text"].to_pylist()
        ]
        shingle_ids = (
            pa.concat_arrays(shingle_sets).dictionary_encode().indices.to_numpy()
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketch_filter = self.by_sketch(nodes)
        bounds = sizes_to_bounds(sizes)
        owner = np.full(len(shingle_ids), -1, np.int32)

        def find_matches(node: int, others: np.ndarray) -> np.ndarray:
            if not len(others := sketch_filter(node, others)):
                return others
            owner[shingle_ids[bounds[node] : bounds[node + 1]]] = node
            is_shared = (
                owner[shingle_ids[concat_ranges(bounds[others], sizes[others])]] == node
            )
            overlaps = np.add.reduceat(
                is_shared, sizes_to_bounds(sizes[others])[:-1], dtype=np.int64
            )
            return others[self._suffices(overlaps, sizes[node] + sizes[others])]

        return find_matches

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Keep the edges ``a``, ``b`` whose ``text`` and ``hub_text`` meet the similarity threshold."""
        hub_shingles = lru_cache(8)(self.shingles)
        for batch in batches:
            pairs = zip(batch["text"], batch["hub_text"])
            set_pairs = (
                (self.shingles(text.as_py()), hub_shingles(hub_text.as_py()))
                for text, hub_text in pairs
            )
            is_match = pa.array(
                [
                    self._suffices(len(doc & hub), len(doc) + len(hub))
                    for doc, hub in set_pairs
                ],
                pa.bool_(),
            )
            yield {endpoint: batch[endpoint].filter(is_match) for endpoint in "ab"}

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance allowed between the sketches of a candidate pair."""
        min_estimate = self.sketcher.least_estimate(
            self.min_percent / 100, self.sketch_miss
        )
        return int(
            np.flatnonzero(
                self.sketcher.similarity(np.arange(self.sketcher.bits + 1))
                >= min_estimate
            )[-1]
        )

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.min_percent * (total_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), page_shingles: int = 2**17
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Groups are the connected components of the similarity graph. ``component_id`` is the minimum id in the group, and a
    document is kept if it has that id.

    A null or wordless text has no shingles and forms its own group. Duplicate rows each get a row, and rows that share
    the minimum id are all kept. Null ids sort last, so ``component_id`` is null only if all ids in the group are null.
    A very long text is compared whole and must fit in one task. Other columns are ignored, and empty input yields no
    rows. A task holds two pages of about ``page_shingles`` at a time; this setting does not affect the result.
    """
    signed, assignments = _assign_components(docs, rule, page_shingles)
    min_ids = assignments.groupBy("component").agg(F.min("doc_id").alias("first"))
    groups = lookup_join(
        assignments.select("digest", "component"), min_ids, ["component"]
    )
    return signed.join(groups, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS component_id",
        "doc_id <=> coalesce(first, doc_id) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), page_shingles: int = 2**17
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the minimum id, with all its columns.

    Ties are broken by the minimum ``row_key``, then by the maximum JSON representation. Null and wordless texts are
    therefore kept too, once per distinct id and text.
    """
    signed, assignments = _assign_components(docs, rule, page_shingles)
    first_docs = assignments.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
    )
    retained_keys = first_docs.select("first.key").union(
        signed.filter("n_shingles = 0").select("key").distinct()
    )
    rows = keyed_rows(docs).withColumn("rest", to_json(col("row").dropFields("text")))
    return (
        latest_per_key(rows, ["key"], ["rest"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, rule: SimilarityRule, page_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their text ``digest``, and the first document per digest with its ``component``."""
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    with releasing_shuffles(docs.sparkSession):
        signed = with_computed_columns(
            docs,
            "n_shingles long, bands array<bigint>, sketch array<bigint>",
            rule.sign,
        )
        signed = stage(
            signed.withColumn("digest", unhex(sha2(utf8(), 256))).drop("text"),
            "signatures",
        )
        nodes = stage(_distinct_texts(signed), "distinct-texts")
        components = connected_components(
            _find_edges(nodes, docs, rule, page_weight)
        ).toDF("node", "component")
        assignments = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        return signed, stage(
            assignments.select("digest", "doc_id", "key", "component"), "linked-texts"
        )


def _find_edges(
    nodes: DataFrame, docs: DataFrame, rule: SimilarityRule, page_weight: int
) -> DataFrame:
    """Return verified edges ``a``, ``b`` that yield the same components as comparing all candidate pairs would."""
    members, edges, has_oversized = _reduce_oversized_buckets(
        _build_lsh_buckets(nodes, page_weight), docs, rule, page_weight
    )
    clusters = search_tiles(
        members.filter(f"NOT {_IS_CROWDED}"), page_weight, rule.by_sketch, *_MEMBER
    )
    clusters = with_pages(
        stage(clusters.withColumnRenamed("root", "group"), "clusters"), page_weight
    )
    clusters, metrics = stage_with_metrics(
        clusters, "paged-clusters", crowded=count_if(expr(_IS_CROWDED))
    )
    if not (has_oversized or metrics["crowded"]):
        return union_all(
            [*edges, _verify_candidates(clusters, docs, rule, page_weight)]
        )

    # Connect near duplicates first; otherwise the shingles they share would not count as private.
    edges.append(
        _verify_candidates(clusters.filter("mixed_pages = 1"), docs, rule, page_weight)
    )
    known_edges = stage(
        connected_components(union_all(edges)).toDF("a", "b"), "known-links"
    )
    large_groups = members.filter(_IS_CROWDED), clusters.filter("mixed_pages > 1")
    families = _relabel_components(
        union_all(df.select("group", *_MEMBER) for df in large_groups), known_edges
    )
    return union_all(
        [
            known_edges,
            *_large_group_edges(stage(families, "families"), docs, rule, page_weight),
        ]
    )


def _large_group_edges(
    members: DataFrame, docs: DataFrame, rule: SimilarityRule, page_weight: int
) -> Iterator[DataFrame]:
    """Yield the edges within large groups. Each step is exact and passes only unresolved candidates to the next."""
    nodes = members.selectExpr(
        "node", "component", "key", f"weight - {_NODE_WEIGHT} AS n_shingles"
    ).distinct()
    node_slacks = slacks(
        nodes,
        repartition_work_items(_fetch_member_texts(members, docs), "key"),
        rule.shingles,
        rule.min_percent,
    )
    members = stage(
        filter_link_candidates(members.join(stage(node_slacks, "slacks"), "node")),
        "prospects",
    )

    # The member with the highest slack is the most likely to match any other.
    hub_edges = _find_hub_edges(members, -col("slack"), docs, rule)
    yield (
        hub_components := stage(
            connected_components(hub_edges).toDF("a", "b"), "central-links"
        )
    )
    members = _relabel_components(members, hub_components)
    unresolved = with_pages(
        with_comparison_sides(members).withColumn("weight", lit(_NODE_WEIGHT)),
        page_weight,
        "side",
    )
    unresolved, metrics = stage_with_metrics(unresolved, "undecided", rows=F.count("*"))
    if not metrics["rows"]:
        return

    # The groups overlap, so merge the candidates that pass the sketch filter before copying any text into tiles.
    candidate_edges = search_tiles(
        unresolved, page_weight, rule.by_sketch, "node", side="side"
    ).toDF("a", "b")
    merged = connected_components(candidate_edges).toDF("node", "group")
    merged = stage(
        with_comparison_sides(members.drop("group").distinct().join(merged, "node")),
        "merged-families",
    )
    yield _verify_candidates(
        with_pages(merged, page_weight, "side"), docs, rule, page_weight, "side"
    )


def _verify_candidates(
    paged_members: DataFrame,
    docs: DataFrame,
    rule: SimilarityRule,
    page_weight: int,
    side: str = "component",
) -> DataFrame:
    with_texts = paged_members.join(_fetch_member_texts(paged_members, docs), "key")
    return search_tiles(
        with_texts, page_weight, rule.by_shingles, "component", side=side
    ).toDF("a", "b")


def _relabel_components(members: DataFrame, components: DataFrame) -> DataFrame:
    merged = lookup_join(members, components.toDF("component", "merged"), ["component"])
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _distinct_texts(signed: DataFrame) -> DataFrame:
    """Return the first document per distinct text that has shingles, adding a ``node`` id and a ``weight``."""
    weight = (col("n_shingles") + _NODE_WEIGHT).alias("weight")
    doc_struct = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "key", weight, "bands", "sketch"
    )
    deduplicated = (
        signed.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(doc_struct).alias("first"))
    )
    return deduplicated.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _build_lsh_buckets(nodes: DataFrame, page_weight: int) -> DataFrame:
    """Return the members of multi-node LSH buckets, each as its own component. Identical buckets are deduplicated."""
    node_bands = nodes.select("node", "weight", explode("bands").alias("group"))
    bucket_stats = node_bands.groupBy("group").agg(
        F.max("node").alias("heaviest"),
        bit_xor(xxhash64("node")).alias("contents"),
        ceil(F.sum("weight") / page_weight).alias("mixed_pages"),
    )
    buckets = bucket_stats.filter("contents != xxhash64(heaviest)").groupBy(
        "heaviest", "contents", "mixed_pages"
    )
    buckets = stage(
        buckets.agg(F.min("group").alias("group")).drop("contents"), "band-keys"
    )
    members = prefilter_by_join_keys(
        node_bands.drop("weight"), buckets, ["group"]
    ).join(buckets, "group")
    members = members.join(nodes, "node").withColumn("component", col("node"))
    return members.selectExpr(
        "group", *_MEMBER, "heaviest", "0L AS own_pages", "mixed_pages"
    )


def _reduce_oversized_buckets(
    members: DataFrame, docs: DataFrame, rule: SimilarityRule, page_weight: int
) -> tuple[DataFrame, list[DataFrame], bool]:
    """Match members against hubs for as long as each round at least halves the tile rows of oversized buckets.

    Returns the members, the verified edges, and whether any bucket is still oversized.
    """
    edges, prev_tile_rows = [], math.inf
    tile_rows = F.sum(when(expr(_IS_CROWDED), col("mixed_pages")))
    for attempt in count():
        members, metrics = stage_with_metrics(members, "buckets", tile_rows=tile_rows)
        if not metrics["tile_rows"] or 2 * metrics["tile_rows"] > prev_tile_rows:
            return members, edges, bool(metrics["tile_rows"])
        random_rank = when(expr("component = heaviest"), xxhash64("node", lit(attempt)))
        hub_edges = _find_hub_edges(
            members.filter(_IS_CROWDED), random_rank, docs, rule
        )
        edges.append(stage(connected_components(hub_edges).toDF("a", "b"), "hub-links"))
        merged = _relabel_components(members.select("group", *_MEMBER), edges[-1])
        members = with_pages(merged, page_weight)
        prev_tile_rows = metrics["tile_rows"]


def _find_hub_edges(
    members: DataFrame, rank: Column, docs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Pick each group's hub by lowest non-null ``rank``, and verify each node against its nearest hub."""
    hub_struct = struct(rank.alias("rank"), "key", "component", "sketch")
    hubs = (
        members.filter(rank.isNotNull())
        .groupBy("group")
        .agg(F.min(hub_struct).alias("hub"))
    )
    distance = expr(
        "aggregate(zip_with(sketch, hub.sketch, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)"
    )
    nearest_hubs = (
        lookup_join(members, hubs, ["group"], "inner")
        .filter("component != hub.component")
        .groupBy("key", col("component").alias("a"))
        .agg(
            F.min(struct(distance.alias("distance"), "hub.key", "hub.component")).alias(
                "hub"
            )
        )
        .filter(col("hub.distance") <= rule.max_distance)
        .selectExpr("key", "a", "hub.key AS hub", "hub.component AS b")
    )
    texts = _fetch_member_texts(members, docs)
    pairs = lookup_join(
        nearest_hubs.join(texts, "key"), texts.toDF("hub", "hub_text"), ["hub"], "inner"
    )
    pairs = repartition_work_items(pairs, "key").select("a", "b", "text", "hub_text")
    return map_batches(pairs, "a long, b long", rule.confirm).distinct()


def _fetch_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``text`` per member ``key``. Most other documents are filtered out before the shuffle."""
    texts = prefilter_by_join_keys(
        docs.select("key", utf8().alias("text")), members, ["key"]
    )
    return latest_per_key(texts, ["key"], ["key"])
