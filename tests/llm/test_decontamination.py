"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from tablewright.llm.decontamination import drop_contaminated, flag_contaminated
from tablewright.llm.jobs import contamination_report
from tablewright.llm.tables import read_corpus
from tablewright.runtime import create_local_df
from tests.llm.support import collect_by_id, make_corpus, random_prose
from tests.support import assert_rows

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market with {b} and then carries {m} baskets back to the farm. "
    "How many {unit} has {c} walked when all of the {k} baskets are in the barn?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Alice", b="Bob", c="Alice", n=3, m=12, k=12, unit="miles"
)
SHORT_QUESTION = "Which river flows through the old capital?"


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS key"
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_dir, texts
):
    items = [
        row.text.upper() for row in read_corpus(spark, data_dir, "benchmark").collect()
    ]
    expected = {
        doc_id: any(item in text.upper() for item in items)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            contamination_report(spark, data_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_flags_template_variants_with_consistent_substitutions(spark):
    cases = {
        ORIGINAL_QUESTION: (True, True),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): (True, True),
        "As Mary " + ORIGINAL_QUESTION: (True, True),
        ORIGINAL_QUESTION[:85]: (True, True),
        QUESTION_TEMPLATE.format(
            a="Mary Ann",
            b="Émile",
            c="Mary Ann",
            n="1,250.5",
            m="seven",
            k="seven",
            unit="meters",
        ): (True, False),
        QUESTION_TEMPLATE.format(
            a="Tom", b="Joe", c="Tom", n=5, m=20, k=40, unit="yards"
        ): (False, None),
        QUESTION_TEMPLATE.format(
            a="Tom", b="Joe", c="Sue", n=5, m=20, k=20, unit="yards"
        ): (False, None),
        "she went to the market with Bob and then carries on": (False, None),
        SHORT_QUESTION.lower(): (True, True),
        "1 km, Ann 2 km, Bo 3 km, Cy 4 km, Di 5 km": (False, None),
        "of course": (False, None),
    }
    items = [
        (7, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (9, SHORT_QUESTION),
        (10, "of course"),
        (11, "9 m, Al 8 m, Ed 7 m, Jo 6 m, Lu 5 m"),
    ]
    docs_df = make_corpus(
        spark, [f"{random_prose(1, 40)} {text} {random_prose(2, 40)}" for text in cases]
    )
    results = collect_by_id(flag_contaminated(docs_df, make_benchmark_df(spark, items)))
    assert {
        text: (results[doc_id].contaminated, results[doc_id].verbatim)
        for doc_id, text in enumerate(cases)
    } == cases
    assert (
        results[0][2:5] == results[4][2:5] == (1, 7, 1.0) and results[3].coverage < 0.6
    )


def test_mostly_numeric_items_require_matching_numbers(spark):
    items = [
        "What is 17 * 23 + 5?",
        "Sort: 812, 77, 405, 9, 3310, 56, 280, 14, 663, 51",
    ]
    variants = ["What is 3 * 4 + 5?", "Sort: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10"]
    docs_df = make_corpus(
        spark,
        [
            f"{random_prose(1, 40)} {text} {random_prose(2, 40)}"
            for text in items + variants
        ],
    )
    results = collect_by_id(
        flag_contaminated(docs_df, make_benchmark_df(spark, enumerate(items)))
    )
    assert [results[doc_id].item_id for doc_id in range(4)] == [0, 1, None, None]


def test_drop_contaminated_checks_full_text_of_each_edge_case_row(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "plain words"),
        (3, "plain words"),
        (3, "plain words"),
        (6, "?!"),
    ]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (4, random_prose(3, 200_000) + " " + ORIGINAL_QUESTION),
        (5, f"{ORIGINAL_QUESTION} " * 500),
    ]
    docs_df = make_corpus(spark, clean_rows + contaminated_rows)
    filtered_df = drop_contaminated(
        docs_df,
        make_benchmark_df(spark, [(None, ORIGINAL_QUESTION), (1, None), (2, "")]),
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_tables(spark):
    assert (
        not flag_contaminated(
            make_corpus(spark, [ORIGINAL_QUESTION]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
    assert (
        flag_contaminated(
            make_corpus(spark, []), make_benchmark_df(spark, [(1, ORIGINAL_QUESTION)])
        ).count()
        == 0
    )
