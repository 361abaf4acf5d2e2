"""Tests for PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tablewright.llm.jobs import personal_data_report
from tablewright.llm.pii import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
    seed_examples,
)
from tablewright.llm.pii.boosting import fit_trees, predict, to_sql
from tablewright.runtime import create_local_df
from tests.llm.support import CONFLICTING_COLUMNS, collect_by_id, make_corpus
from tests.support import evaluate_expression, get_final_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_valid_pii_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(seed_examples(spark))


def test_report_matches_reference_regexes_and_does_not_flag_clean_text(
    spark, data_dir, texts
):
    report_df = personal_data_report(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange|RDD", get_final_plan(report_df))
    rows = collect_by_id(report_df)
    assert rows.keys() == texts.keys() and sum(row.n_email for row in rows.values()) > 0
    for doc_id, text in texts.items():
        spans = find_valid_pii_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert list(rows[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in rows[doc_id].spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert re.search("[0-9]", text) or not rows[doc_id].spans


def test_certain_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(555)",
        "4111111111111111",
        "1.2",
        "255",
        "256",
        "007",
        "😀",
        "\n",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.2.3.04",
    ]
    for row in find_personal_data(make_corpus(spark, texts), model).collect():
        actual = sorted(
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        )
        assert actual == sorted(find_valid_pii_spans(texts[row.doc_id]))


def test_ambiguous_spans_are_redacted_based_on_format_and_context(spark, model):
    expected_redactions = {
        "Please call 415-555-0132 after noon.": "Please call [PHONE] after noon.",
        "😀 Her SSN is 123-45-6789.": "😀 Her SSN is [NATIONAL_ID].",
        "He was born on 12/03/1984 in town.": "He was born on [BIRTH_DATE] in town.",
        "Write to jo at example dot org soon.": "Write to [EMAIL] soon.",
        'set token = "9f84c612aa5cba46ca9f84c612aa5cba46ca0011" now': 'set token = "[SECRET]" now',
        "use password=9f84c612aa5cba46ca here": "use password=[SECRET] here",
        "Dear Alma Tern, thank you.": "Dear [PERSON], thank you.",
        "it was 4111111111111112 then": "it was [CARD] then",
        "ring +1 (555) 555-0100 or a@b.example.": "ring [PHONE] or [EMAIL].",
    }
    clean_texts = [
        "Your order 415-555-0132 has left.",
        "It was published 12/03/1984 in town.",
        "See commit 9f84c612aa5cba46ca9f84c612aa5cba46ca0011 for more.",
        "They sailed to New Haven in 1999 with 250 people.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    rows = collect_by_id(
        find_personal_data(
            make_corpus(spark, [*expected_redactions, *clean_texts]), model
        )
    )
    assert [rows[doc_id].redacted for doc_id in sorted(rows)] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_long_texts_are_scanned_without_truncation(spark, model):
    texts = [
        "a" * 300_000 + " @ x@y.zz",
        "1" * 300_000 + " 8.8.8.8",
        "1 " * 100_000 + "x@y" + ".z" * 50_000,
    ]
    rows = collect_by_id(
        find_personal_data(make_corpus(spark, [*texts, "é x@y.zz " * 20_000]), model)
    )
    assert [rows[doc_id].spans[-1].end for doc_id in range(3)] == [
        len(text) for text in texts
    ]
    assert rows[3].redacted == "é [EMAIL] " * 20_000


def test_redaction_preserves_all_rows_and_columns(spark, model):
    docs_df = make_corpus(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "x@y.zz"),
            (3, "+4111 1111 1111 14 a"),
            (3, "+4111 1111 1111 14 a"),
        ],
    )
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (1, None),
        (2, ""),
        (3, "[PHONE] a"),
        (3, "[PHONE] a"),
        (None, "[EMAIL]"),
    ]
    assert sorted(map(tuple, redacted_df.collect()), key=str) == [
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected
    ]
    assert redact_personal_data(make_corpus(spark, []), model).count() == 0


def test_model_without_training_examples_detects_only_certain_spans(spark):
    untrained_model = fit_span_model(
        create_local_df(
            spark,
            [],
            "text string, spans array<struct<kind string, start int, end int>>",
        )
    )
    assert find_personal_data(
        make_corpus(spark, ["call 415-555-0132, x@y.zz"]), untrained_model
    ).first().redacted == ("call 415-555-0132, [EMAIL]")


def test_boosted_trees_learn_an_interaction_and_compile_to_sql(spark):
    features = np.array([(a, b) for a in range(6) for b in range(6)])
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    trees = fit_trees(features, 10 * labels, 10 * ~labels, n_trees=8, depth=2)
    margins = sum(predict(tree, features) for tree in trees)
    assert ((margins > 0) == labels).all()
    margin_expr = expr(" + ".join(to_sql(tree, "v") for tree in trees))
    assert np.allclose(
        evaluate_expression(spark, margin_expr, features.tolist(), "array<int>"),
        margins,
    )
