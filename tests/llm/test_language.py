import zlib

import numpy as np
import pytest

from tablewright.llm.jobs import language_report
from tablewright.llm.language import fit_dictionaries, identify_language
from tablewright.runtime import create_local_df
from tests.llm.support import collect_by_id, make_corpus

ENGLISH = "the quick brown fox jumps over the lazy dog while the children are playing with their friends in the garden"
GERMAN = "der schnelle fuchs springt über den faulen hund während die kinder mit ihren freunden im garten spielen"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        ("en", ENGLISH),
        ("en", ENGLISH),
        ("de", GERMAN),
        (None, "ni idea"),
        ("fr", None),
        ("xx", "12 34"),
    ]
    return fit_dictionaries(
        create_local_df(spark, rows, "lang string, text string").selectExpr(
            "*", "1 AS draw"
        )
    )


def test_identifies_language_of_held_out_documents(spark, data_dir, documents):
    true_labels = dict(documents.select("doc_id", "lang").collect())
    rows = language_report(spark, data_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_fit_uses_only_distinct_labelled_texts_with_letters(dictionaries):
    assert dictionaries == {"en": ENGLISH.encode(), "de": GERMAN.encode()}


def test_rejects_low_margin_predictions_and_scores_full_text(spark, dictionaries):
    long_text = f"{ENGLISH} " * 100 + f"{GERMAN} " * 5000
    texts = [
        "THE!! CHILDREN!! ARE!! PLAYING",
        "die kinder mit ihren freunden",
        f"{ENGLISH} {GERMAN}"[3:-8],
        "ж",
        long_text,
    ]
    results = collect_by_id(
        identify_language(make_corpus(spark, texts), dictionaries, min_margin=0.15)
    )
    assert [results[doc_id].language for doc_id in range(5)] == [
        "en",
        "de",
        "und",
        "und",
        "de",
    ]
    assert tuple(results[3][1:4]) == ("de", 0.0, True)


def test_handles_edge_case_rows_and_empty_tables(spark, dictionaries):
    docs_df = make_corpus(spark, [(1, None), (1, None), (None, ""), (2, "12 + 34 …")])
    assert [
        tuple(row[1:]) for row in identify_language(docs_df, dictionaries).collect()
    ] == [("und", 0.0, True, "und")] * 4
    assert identify_language(make_corpus(spark, []), dictionaries).count() == 0
    assert (
        fit_dictionaries(create_local_df(spark, [], "lang string, text string")) == {}
    )
    assert identify_language(make_corpus(spark, ["word"]), {}).first().language == "und"
    assert tuple(
        identify_language(make_corpus(spark, ["word"]), {"en": b"a"}).first()
    ) == (0, "en", 1.0, False, "en")
