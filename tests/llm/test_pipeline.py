"""Tests for the corpus pipeline. The corpus, benchmark question and email address are synthetic."""

import corpus_pipeline
from tablewright.llm.tables import SCHEMAS
from tablewright.runtime import create_local_df
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus, random_prose
from tests.support import assert_rows, collect_column

QUESTION = "A farmer plants 40 rows of beans in spring and sells each row for 7 dollars, so what does the farm earn?"


def write_corpus(spark, corpus_dir, documents) -> str:
    """Write the input tables, adding 20 high-quality (ids 100+) and 20 low-quality (ids 200+) labelled documents."""
    high_quality = [(100 + n, random_prose(100 + n, 100 + 20 * n)) for n in range(20)]
    low_quality = [
        (200 + n, random_prose(200 + n, 150).replace(" ", "### ")) for n in range(20)
    ]
    tables = {
        "documents": [
            (doc_id, text, "en", None, text and len(text) or None)
            for doc_id, text in documents + high_quality + low_quality
        ],
        "labels": [
            (doc_id, int(doc_id < 200), 0) for doc_id, _ in high_quality + low_quality
        ],
        "benchmark": [(1, QUESTION)],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    original_text = random_prose(1, 300)
    text_before_email = random_prose(2, 200)
    documents = [
        (1, original_text),
        (2, original_text + " Finis."),
        (3, random_prose(3, 200).replace(" ", "### ")),
        (
            4,
            f"{random_prose(4, 200)} {QUESTION.replace('40', '65').replace('dollars', 'euros')}",
        ),
        (5, f"{text_before_email} jo@mail.example"),
        (6, None),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents), str(tmp_path / "out")
    )
    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted((tmp_path / "out").iterdir())
    ]
    expected_ids = [[1, 2, 4, 5], [1, 4, 5], [1, 5], [1, 5], [1, 5]]
    assert [collect_column(df, "doc_id") for df in stage_dfs] == [
        [*ids, *range(100, 120)] for ids in expected_ids
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:-1]
    )
    assert stage_dfs[3].filter("n_chars != length(text)").count() == 0
    assert_rows(
        tokens_df.filter("doc_id < 100 AND n_tokens > 0").select("text"),
        [(original_text,), (f"{text_before_email} [EMAIL]",)],
    )


def test_each_stage_handles_empty_input_with_conflicting_columns(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    docs_df = make_corpus(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.count() == 0 and (
            name == "tokens"
            or result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        )
