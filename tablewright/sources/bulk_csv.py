"""Parallel reader for very large CSV files, including those with multiline quoted values.

Spark's built-in reader uses one task per multiline file, because a split cannot tell whether it starts inside a quoted
value. This reader counts the preceding quotes: an odd count means that a quoted value is still open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    decode,
    from_csv,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablewright.operators.series import Series, with_running_total
from tablewright.runtime import materialize_table
from tablewright.sources.files import (
    csv_read_options,
    file_name_contains_all,
    read_matching_csv,
)

_LINES = Series(["file"], ["line_no"], span="split")


def _count_quotes(text: str) -> Column:
    return length(text) - length(replace(text, lit('"')))


def _records(lines: DataFrame) -> DataFrame:
    """Reassemble physical lines into one `text` per CSV record. `record_no` starts at 1 in each file."""
    lines = with_running_total(lines, _LINES, _count_quotes("text"), "quotes")
    is_record_start = (col("quotes") - _count_quotes("text")) % 2 == 0
    lines = materialize_table(
        with_running_total(lines, _LINES, is_record_start.cast("int"), "record_no")
    )
    is_complete_record = is_record_start & (col("quotes") % 2 == 0)
    record_text = array_join(
        sort_array(collect_list(struct("split", "line_no", "text")))["text"], "\n"
    )
    multiline_records = (
        lines.filter(~is_complete_record)
        .groupBy("file", "record_no")
        .agg(record_text.alias("text"))
    )
    return (
        lines.filter(is_complete_record)
        .select(multiline_records.columns)
        .union(multiline_records)
    )


def read_bulk_csv(
    spark: SparkSession,
    root: str,
    schema: str,
    encoding: str = "utf-8",
    tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with headers under `root` whose names contain every token, using regular input splits.

    A first pass checks for multiline values; lines are only shuffled and reassembled if it finds any. Quoting
    must follow RFC 4180: a value that contains a quote must itself be quoted.
    """
    options = csv_read_options(spark, encoding) | {"multiLine": "false"}

    def read_lines(**text_options: str) -> DataFrame:
        raw_lines = (
            spark.read.options(recursiveFileLookup="true", **text_options)
            .text(root)
            .filter(file_name_contains_all(tokens))
        )
        return raw_lines.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_no"),
            decode(col("value").cast("binary"), options["encoding"]).alias("text"),
        )

    if read_lines().filter(_count_quotes("text") % 2 == 1).isEmpty():
        return read_matching_csv(
            spark, root, tokens, schema, encoding, multiLine="false"
        )

    records = _records(read_lines(lineSep="\n")).withColumn(
        "text", regexp_replace("text", r"\r\z", "")
    )
    expected_header = ",".join(StructType.fromDDL(schema).names).lower()
    error_message = concat(lit("CSV header does not conform to the schema in "), "file")
    is_header = (
        when(col("record_no") > 1, False)
        .when(lower(replace("text", lit('"'))) == expected_header, True)
        .otherwise(raise_error(error_message))
    )
    data_rows = records.filter(~is_header & (col("text") != ""))
    return data_rows.select(inline(array(from_csv("text", schema, options))))
