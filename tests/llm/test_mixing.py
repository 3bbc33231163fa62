from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from marginscope.llm import queries
from marginscope.llm.mixing import named_weights, permute_index, plan_mix
from tests.llm.brute_force import split_on_whitespace, compute_capped_targets
from tests.llm.corpus import rows_in
from tests.support import assert_same_rows, get_final_plan, rows_of, create_df


def test_report_meets_source_targets(spark, corpus):
    docs = [
        (i, len(split_on_whitespace(text)), s)
        for i, text, s in rows_in(corpus, "documents", "doc_id", "text", "source")
    ]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_capped_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        sizes.total(),
        3,
    )

    actual = queries.source_mix(spark, corpus).collect()
    words_per_source = Counter()
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        words_per_source[row.source] += row.taken
        epochs = targets[row.source] / (sizes[row.source] or 1)
        assert row.size * int(epochs) <= row.taken <= row.size * min(int(epochs) + 1, 3)
    assert all(
        abs(words_per_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_permute_index_is_bijective_for_any_size_and_depends_on_key(spark):
    indexes = create_df(
        spark,
        [(size, i) for size in (1, 2, 7, 1000) for i in range(size)],
        "size long, i long",
    )
    rows = rows_of(
        indexes.select(
            "size",
            "i",
            *(permute_index(col("i"), col("size"), lit(key)) for key in (1, 2)),
        )
    )
    for column in (2, 3):
        assert sorted((row[0], row[column]) for row in rows) == sorted(
            row[:2] for row in rows
        )
    assert sum(len(set(row[1:])) < 3 for row in rows) < 30


@pytest.fixture(scope="module")
def numbered_docs(spark):
    """Return documents skewed toward one source, with each word prefixed by its document ID."""
    sources = ["web"] * 6 + ["code", "code", None, "unwanted"]
    rows = [
        (n, "\t".join(f"{n}.{i}" for i in range(n % 37)), sources[n % 10])
        for n in range(400)
    ]
    return create_df(spark, rows, "doc_id long, text string, source string")


def plan_small_mix(docs):
    return plan_mix(
        docs,
        named_weights({"web": 1, "code": 1, None: 6}),
        block_words=8,
        shard_blocks=100,
    )


def test_blocks_match_planned_usage(spark, numbered_docs, configure):
    mix = plan_small_mix(numbered_docs)
    result = mix.blocks()
    blocks = sorted(result.collect())
    assert not any(
        operator in get_final_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    assert sum(row.n_words < 8 for row in blocks) <= 6

    words_per_doc = Counter()
    epoch_word_counts = Counter()
    per_shard = defaultdict(Counter)
    for row in blocks:
        words = row.text.split(" ")
        word_doc_ids = [
            doc_id
            for doc_id, count in zip(row.doc_ids, row.doc_words)
            for _ in range(count)
        ]
        assert (
            len(words) == row.n_words
            and [int(word.split(".")[0]) for word in words] == word_doc_ids
        )
        words_per_doc.update(word_doc_ids)
        epoch_word_counts.update((row.epoch, word) for word in words)
        per_shard[row.shard][row.source] += 1
    assert set(epoch_word_counts.values()) == {1}
    assert words_per_doc == Counter(dict(rows_of(mix.usage(), "doc_id", "taken")))

    targets = dict(rows_of(mix.sources, "source", "target"))
    assert targets["unwanted"] == 0 and targets["web"] == targets["code"]
    for counts in (counts for counts in per_shard.values() if counts.total() == 100):
        assert all(
            abs(counts[source] - 100 * target / words_per_doc.total()) < 20
            for source, target in targets.items()
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        sorted(plan_small_mix(numbered_docs.repartition(5)).blocks().collect())
        == blocks
    )
