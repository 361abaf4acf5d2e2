"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tablewright.llm import bpe
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.jobs import load_default_vocabulary
from tablewright.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tablewright.llm.pii import fit_span_model, redact_personal_data, seed_examples
from tablewright.llm.quality import drop_low_quality
from tablewright.llm.tables import read_corpus
from tablewright.runtime import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a ranker trained on `labels`.

    Identical texts are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts are unchanged."""
    redacted = redact_personal_data(docs, fit_span_model(seed_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, token `ids` and the decoded `text` for each row. Null text is treated as empty."""
    vocabulary = load_default_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "string(decoded) AS text"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result in a new Parquet directory under `out_dir`."""
    base_dir = resolve_output_dir(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{base_dir}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
