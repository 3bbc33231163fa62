from __future__ import annotations

from collections import Counter

import corpus_pipeline
from marginscope.llm.queries import read_table
from marginscope.sources.scratch import stage
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_prose,
    rows_in,
)


def meets_min_word_count(text: str) -> bool:
    return len(brute_force.split_on_whitespace(text)) >= 50


def test_each_stage_processes_previous_stage_output(spark, awkward_corpus):
    docs = read_table(spark, awkward_corpus, "documents")
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        result = stage(apply_stage(spark, docs, awkward_corpus), "test")
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(docs.collect())
        assert all(
            row[name] == "mine"
            for row in stage_outputs[-1]
            for name in CONFLICTING_COLUMNS
        )
    filtered, deduplicated, trimmed, decontaminated = stage_outputs

    assert all(
        meets_min_word_count(row.text) and "|" not in row.text for row in filtered
    )

    groups = brute_force.cluster_by_hamming_distance(
        [brute_force.simhash(row.text) for row in filtered], 4
    )
    fingerprints = [brute_force.simhash(row.text) for row in deduplicated]
    assert len(deduplicated) < len(filtered)
    assert [
        sum(fingerprint in group for fingerprint in fingerprints) for group in groups
    ] == [1] * len(groups)

    spans = brute_force.repeated_spans([row.text for row in deduplicated], 200)
    remaining_texts = [
        brute_force.outside(row.text, doc_spans).decode(errors="ignore")
        for row, doc_spans in zip(deduplicated, spans)
    ]
    expected = [
        (text, len(text) if doc_spans else row.n_chars)
        for row, text, doc_spans in zip(deduplicated, remaining_texts, spans)
    ]
    assert any(spans)
    assert Counter((row.text, row.n_chars) for row in trimmed) == Counter(
        pair for pair in expected if meets_min_word_count(pair[0])
    )

    items = rows_in(awkward_corpus, "benchmark", "item_id", "text")
    match_counts = [
        len(brute_force.find_benchmark_matches(row.text, items, 13)[0])
        for row in trimmed
    ]
    uncontaminated = Counter(
        row for row, count in zip(trimmed, match_counts) if not count
    )
    lightly_contaminated = [
        row.text
        for row, count in zip(trimmed, match_counts)
        if 0 < 20 * count < len(brute_force.split_normalized_words(row.text))
    ]
    changed = list((Counter(decontaminated) - uncontaminated).elements())
    assert lightly_contaminated and len(uncontaminated) + len(
        lightly_contaminated
    ) == len(decontaminated) < len(trimmed)
    assert sorted(
        brute_force.split_normalized_words(row.text) for row in changed
    ) == sorted(
        brute_force.remove_benchmark_matches(text, items, 13)
        for text in lightly_contaminated
    )
    assert all(row.n_chars == len(row.text) for row in changed)
    assert all(
        meets_min_word_count(row.text)
        and not brute_force.find_benchmark_matches(row.text, items, 13)[0]
        for row in decontaminated
    )

    blocks = corpus_pipeline.mix_into_blocks(spark, docs, awkward_corpus).collect()
    total_words = sum(
        len(brute_force.split_on_whitespace(row.text)) for row in decontaminated
    )
    assert abs(sum(len(row.text.split(" ")) for row in blocks) - total_words) <= len(
        {row.source for row in decontaminated}
    )
    assert {doc_id for row in blocks for doc_id in row.doc_ids} <= {
        row.doc_id for row in decontaminated
    }


def test_drops_documents_made_too_short_by_decontamination(spark, awkward_corpus):
    texts = [
        f"{make_prose(49, 31)} apache license",
        f"{make_prose(50, 32)} apache license",
        "short but untouched",
    ]
    decontaminated = corpus_pipeline.remove_benchmark_text(
        spark, create_documents_df(spark, texts), awkward_corpus
    )
    assert sorted(map(tuple, decontaminated.collect())) == [
        (1, f"{make_prose(50, 32)} "),
        (2, texts[2]),
    ]


def test_downstream_stages_accept_unfiltered_rows(spark, awkward_corpus):
    docs = read_table(spark, awkward_corpus, "documents")
    for _, apply_stage in corpus_pipeline.STAGES[1:]:
        assert apply_stage(spark, docs, awkward_corpus).collect()


def test_empty_corpus_produces_no_blocks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
