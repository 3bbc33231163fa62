from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marginscope.llm import queries
from marginscope.llm.license_templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from marginscope.llm.licenses import ContainmentIndex, scan_licenses
from tests.llm.brute_force import split_normalized_words, sliding_windows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_prose,
    rows_in,
)
from tests.support import assert_same_rows, rows_of

TOKEN_SETS = st.sets(st.integers(0, 11), min_size=1)

# The standard notices of the GNU and Creative Commons licenses.
GNU_NOTICE = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or any later version."
)
CC_NOTICE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
STANDARD_NOTICES = {
    "gpl": GNU_NOTICE.format("program", ""),
    "lgpl": GNU_NOTICE.format("library", "Lesser "),
    "agpl": GNU_NOTICE.format("program", "Affero "),
    "cc-by": CC_NOTICE.format(""),
    "cc-by-sa": CC_NOTICE.format("-ShareAlike"),
    "cc-by-nd": CC_NOTICE.format("-NoDerivatives"),
    "cc-by-nc": CC_NOTICE.format("-NonCommercial"),
    "cc-by-nc-sa": CC_NOTICE.format("-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": CC_NOTICE.format("-NonCommercial-NoDerivatives"),
}


def brute_force_license_matches(
    text: str | None, templates: list[LicenseTemplate], threshold: float
) -> list[tuple]:
    words = tuple(split_normalized_words(text))
    findings = []
    matches = []
    bigrams = sliding_windows(words, 2)
    for template in templates:
        template_words = tuple(split_normalized_words(template.text))
        tokens = set(sliding_windows(template_words, 2))
        stride = 2 ** math.ceil(math.log2(len(template_words)))
        if template.verbatim:
            positions = [
                pos
                for pos, window in enumerate(
                    sliding_windows(words, len(template_words))
                )
                if window == template_words
            ]
            findings += [(template.label, True, pos, 1.0) for pos in positions]
            continue
        for start in range(0, len(words), stride):
            shared = tokens.intersection(bigrams[start : start + 2 * stride])
            if (containment := len(shared) / len(tokens)) >= threshold:
                matches.append(
                    (
                        template,
                        set(range(start, start + 2 * stride)),
                        (containment, len(shared)),
                        shared,
                    )
                )
    for template, block, score, shared in matches:
        siblings = [
            m
            for m in matches
            if m[0].family == template.family and m[0].label != template.label
        ]
        is_subsumed = any(
            block & other_block and score < other_score and shared <= other_shared
            for _, other_block, other_score, other_shared in siblings
        )
        if not (template.family and is_subsumed):
            findings.append((template.label, False, min(block), score[0]))
    return sorted(findings)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=6),
    TOKEN_SETS,
    st.integers(1, 10),
    st.permutations(range(12)),
)
def test_containment_index_filters_have_no_false_negatives(
    token_sets, block, threshold_tenths, frequencies
):
    index = ContainmentIndex(token_sets, np.array(frequencies), threshold_tenths / 10)
    expected = [
        n
        for n, tokens in enumerate(token_sets)
        if Fraction(len(tokens & block), len(tokens)) * 10 >= threshold_tenths
    ]
    assert [set_id for set_id, _ in index.matches(list(block))] == expected


def test_report_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in rows_in(corpus, "documents", "doc_id", "text"):
        findings = brute_force_license_matches(text, TEMPLATES, 0.8)
        verbatim = [finding for finding in findings if finding[1]]
        positions = [finding[2] for finding in verbatim]
        labels = [
            ",".join(sorted({finding[0] for finding in subset}))
            for subset in (verbatim, findings)
        ]
        bounds = (min(positions, default=None), max(positions, default=None))
        score = max((f[3] for f in findings), default=0.0)
        expected.append(
            (
                doc_id,
                len(split_normalized_words(text)),
                len(verbatim),
                *bounds,
                *labels,
                score,
            )
        )
    assert_same_rows(rows_of(queries.license_findings(spark, corpus)), expected)


def test_finds_all_matching_blocks_among_near_misses(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(150)]
    templates = [
        LicenseTemplate("pair", "a a", True),
        LicenseTemplate("run", "a b c", True),
        LicenseTemplate("loose", "d c b a d d b"),
    ]
    scanned = (
        scan_licenses(create_documents_df(spark, texts), templates, 0.6)
        .orderBy("doc_id")
        .collect()
    )
    assert [sorted(map(tuple, row.licenses)) for row in scanned] == [
        brute_force_license_matches(text, templates, 0.6) for text in texts
    ]


def test_detects_reworded_and_rewrapped_notice(spark):
    notice = next(
        template.text for template in NOTICE_TEMPLATES if template.label == "mit"
    )
    text = f"{make_prose(100, 1)}\n# {notice.replace('person', 'company').replace(', ', ',\n# ')}\n{make_prose(100, 2)}"
    [row] = scan_licenses(create_documents_df(spark, [text])).collect()
    assert {finding.label for finding in row.licenses} == {"mit"}
    assert all(0.8 <= finding.containment < 1 for finding in row.licenses)


def test_standard_notices_match_only_their_own_label_at_any_block_offset(spark):
    cases = [
        ({label}, f"{make_prose(offset, 1)} {text}")
        for label, text in STANDARD_NOTICES.items()
        for offset in range(64)
    ]
    cases.append(({"cc-by-sa", "cc-by-nc-nd"}, "CC BY-SA or CC BY-NC-ND"))
    scanned = (
        scan_licenses(create_documents_df(spark, [text for _, text in cases]))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        {finding.label for finding in row.licenses if not finding.verbatim}
        for row in scanned
    ]
    assert actual == [labels for labels, _ in cases]


def test_long_template_does_not_affect_other_findings(spark):
    full_license = make_prose(1500, 7)
    texts = [
        f"all rights {make_prose(400, 1)} rights reserved",
        *STANDARD_NOTICES.values(),
        full_license,
    ]
    before, after = (
        rows_of(
            scan_licenses(create_documents_df(spark, texts), templates).orderBy(
                "doc_id"
            ),
            "licenses",
        )
        for templates in (
            TEMPLATES,
            [*TEMPLATES, LicenseTemplate("long", full_license)],
        )
    )
    assert before[0] == ([],) and before[:-1] == after[:-1]
    assert after[-1] == ([("long", False, 0, 1.0)],)


def test_other_columns_pass_through(spark, awkward_corpus):
    docs = queries.read_table(spark, awkward_corpus, "documents")
    scanned = scan_licenses(docs.withColumn("licenses", docs["key"]))
    assert scanned.columns == [*docs.columns, "licenses"]
    assert all(
        row[name] == "mine"
        for row in scanned.collect()
        for name in set(CONFLICTING_COLUMNS) - {"n_words"}
    )
