import re

import pytest

from tablewright.llm.jobs import license_report
from tablewright.llm.licenses import RULES, Rule, scan_licenses
from tablewright.llm.licenses.scan import PHRASES, Detection, resolve_overlaps
from tests.llm.support import ascii_lower, collect_by_id, make_corpus

STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "under the GNU Lesser General\n * Public Licence": ["lgpl"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "GNU Affero General Public License v3.0, or the MIT License": ["agpl-3.0", "mit"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "licensed under a Creative Commons Attribution-ShareAlike licence": ["cc-by-sa"],
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software": [
        "mit"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Apache an, without a driving license; submit licenses.": [],
}


def test_phrase_positions_match_brute_force_search(spark, data_dir, texts):
    results = collect_by_id(license_report(spark, data_dir))
    assert (
        results.keys() == texts.keys()
        and sum(row.n_base for row in results.values()) > 0
    )
    for doc_id, text in texts.items():
        words, row = (
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)),
            results[doc_id],
        )
        matches = [
            (start, label)
            for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)


def test_most_specific_rule_takes_precedence(spark):
    results = collect_by_id(scan_licenses(make_corpus(spark, STATEMENTS)))
    assert {
        text: [detection.label for detection in results[doc_id].detections]
        for doc_id, text in enumerate(STATEMENTS)
    } == STATEMENTS
    assert results[3].labels == ["lgpl"] and results[5].labels == [
        "agpl-3.0",
        "gpl",
        "mit",
    ]
    assert (
        tuple(results[0].detections[0]) == ("apache-2.0", 3, 5, 3)
        and results[8].score == 1
    )


def test_resolves_overlaps_by_priority_and_containment():
    outer = Detection("a", 0, 5, 2)
    inner = Detection("b", 1, 3, 2)
    overlapping = Detection("c", 4, 3, 2)
    low_priority = Detection("d", 6, 9, 1)
    disjoint = Detection("e", 20, 1, 1)
    same_span = Detection("f", 20, 1, 1)
    assert resolve_overlaps(
        [disjoint, same_span, low_priority, inner, overlapping, outer]
    ) == [outer, overlapping, disjoint]


def test_rule_applies_only_when_all_keywords_are_present(spark):
    rules = [Rule("own", 2, "gate keeper", "house rules?")]
    results = collect_by_id(
        scan_licenses(
            make_corpus(spark, ["house rules, gate", "keeper: house rule, gate"]), rules
        )
    )
    assert [results[0].labels, results[1].labels] == [[], ["own"]]


@pytest.mark.parametrize("priority", sorted({rule.priority for rule in RULES}))
def test_rule_patterns_compile_and_contain_their_keywords(priority):
    for rule in (rule for rule in RULES if rule.priority == priority):
        assert re.compile(rule.pattern) and all(
            keyword in rule.pattern for keyword in rule.keywords.split()
        ), rule


def test_handles_edge_case_rows_long_texts_and_empty_tables(spark):
    long_text = "é " * 300_000 + "MIT license " * 5000
    rows = (
        scan_licenses(
            make_corpus(spark, [(1, None), (1, None), (None, ""), (2, long_text)])
        )
        .orderBy("n_words")
        .collect()
    )
    assert [tuple(row[1:]) for row in rows[:3]] == [(0, [], [], [], 0.0)] * 3
    assert (rows[3].n_words, len(rows[3].phrases), rows[3].phrases[-1].first_word) == (
        310_000,
        5000,
        309_998,
    )
    assert scan_licenses(make_corpus(spark, [])).count() == 0
