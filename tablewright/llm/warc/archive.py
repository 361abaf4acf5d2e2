"""Archive web pages with payload deduplication, and list an archive's contents."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from tablewright.llm.warc.source import read_warc, write_warc
from tablewright.operators.joins import join_group_columns
from tablewright.runtime import materialize_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive its target's record id."""
    md5_hex = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: dt.datetime | None = None,
    **options: object,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html`, with the UTF-8 encoded HTML as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a `response`, and
    the others become `revisit` records that refer to it and carry no payload. Null `html` is treated as empty, a null
    `url` becomes `about:blank`, and null ids sort last. Rows with the same id and payload produce duplicate records.
    Other columns are ignored, and an empty table produces an empty directory. `options` are passed to `write_warc`.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    by_digest = payloads_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("page_id")
    )
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    captured_at = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    records_df = payloads_df.join(
        materialize_table(duplicates_df.drop("copies")), "digest", "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        "page_id",
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records_df, path, **options)


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per `archive_pages` record.

    Size and SHA-256 are recomputed from the stored payloads. A revisit inherits both from the response it refers to,
    and has that response's page id as `refers_to`; all three are null if the response is missing from the directory.
    """
    base_schema = "record_type string, page_id long"
    payloads_df = read_warc(
        spark,
        path,
        f"{base_schema}, record_id string, payload binary",
        "record_type = 'response'",
    )
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    responses_df = materialize_table(
        payloads_df.selectExpr("record_id", "page_id", *payload_exprs)
    )
    revisits_df = read_warc(
        spark, path, f"{base_schema}, refers_to string", "record_type = 'revisit'"
    )
    revisits_df = revisits_df.selectExpr("refers_to AS record_id", "page_id")
    targets_df = responses_df.withColumnRenamed("page_id", "refers_to").distinct()
    common_cols = ["page_id", "payload_bytes", "payload_digest"]
    return responses_df.selectExpr(
        *common_cols, "'response' AS record_type", "bigint(NULL) AS refers_to"
    ).union(
        join_group_columns(revisits_df, targets_df, ["record_id"], "left").selectExpr(
            *common_cols, "'revisit'", "refers_to"
        )
    )
