"""Corpus table schemas and the column conventions shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, expr, lit, make_valid_utf8, xxhash64

from tablewright.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Embeddings keep their stored precision."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def assign_fold(n_folds: int) -> Column:
    """Return a document's zero-based fold index, determined only by `doc_id`."""
    return crc32(F.col("doc_id").cast("string")) % n_folds


def sanitize_text(col: str = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(F.col(col).cast("string")), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other input columns cannot collide with those an operator adds."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def select_with_text_hash(docs: DataFrame) -> DataFrame:
    """Select the `select_id_and_text` columns plus `text_hash`, which distinguishes rows with null or duplicate ids."""
    return docs.select(
        F.col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        sanitize_text(),
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `doc_id` and `text_hash`, preserving all columns."""
    # The excluded keys grow with the corpus, so shuffle rather than broadcast. A hash join avoids sorting the texts.
    keys_df = (
        excluded_df.select("doc_id", "text_hash").alias("unwanted").hint("shuffle_hash")
    )
    join_condition = expr(
        "docs.doc_id <=> unwanted.doc_id AND xxhash64(docs.text) = unwanted.text_hash"
    )
    return docs.alias("docs").join(keys_df, join_condition, "left_anti")
