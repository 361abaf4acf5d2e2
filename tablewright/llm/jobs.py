"""Jobs that each run an operator over a full table in a corpus directory and return a compact report."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    struct,
    transform,
)

from tablewright.llm import bpe
from tablewright.llm.decontamination import flag_contaminated
from tablewright.llm.language import fit_dictionaries, identify_language
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tablewright.llm.neighbours import find_nearest_neighbours
from tablewright.llm.ngram_model import fit_ngram_model, score_texts
from tablewright.llm.pii import find_personal_data, fit_span_model, seed_examples
from tablewright.llm.pii.candidates import KINDS
from tablewright.llm.quality import score_quality
from tablewright.llm.tables import assign_fold, read_corpus
from tablewright.llm.warc import archive_pages, list_captures
from tablewright.runtime import resolve_output_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Equivalent DuckDB queries, used as references in the tests.
DUPLICATE_GROUPS_SQL = (Path(__file__).parent / "sql/duplicate_groups.sql").read_text(
    encoding="utf-8"
)
PAGE_CAPTURES_SQL = (Path(__file__).parent / "sql/page_captures.sql").read_text(
    encoding="utf-8"
)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by start and then by kind."""
    keyed_entries = transform(
        spans,
        lambda span: struct(
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry"),
        ),
    )
    return array_join(array_sort(keyed_entries)["entry"], ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of those marked `certain`."""
    detections = find_personal_data(
        read_corpus(spark, data_dir, "documents"), fit_span_model(seed_examples(spark))
    )
    counts = [
        expr(
            f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    certain_digest = sha2(
        _format_spans(expr("filter(spans, span -> span.certain)")), 256
    )
    return detections.select(
        "doc_id",
        *counts,
        certain_digest.alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions, training on 80% of the documents."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        "rejected",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of MIT, Apache and GPL license names and all detected license labels per document."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    held_out = assign_fold(3) == 1
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(read_corpus(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's n-gram log10 probability and exact unigram score, training on 90% of the documents."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = assign_fold(10) == 0
    model = fit_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(words=2, percent=80)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with numbers, names and units substituted."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def page_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add all pages to the WARC archives in `<out_dir>/warc`, then read the archives back and list their captures."""
    warc_dir = f"{resolve_output_dir(spark, out_dir)}/warc"
    archive_pages(read_corpus(spark, data_dir, "pages"), warc_dir)
    return list_captures(spark, warc_dir)


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_corpus(spark, data_dir, "documents"), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


JOBS = (
    embedding_neighbours,
    personal_data_report,
    language_report,
    license_report,
    quality_report,
    likelihood_report,
    duplicate_groups,
    contamination_report,
    page_captures,
    token_report,
)
