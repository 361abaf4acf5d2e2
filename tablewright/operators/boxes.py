"""Bounding box operations for labelling manifests, object detection label files and class vocabularies.

Pixel coordinates are `box_left`, `box_top`, `box_width` and `box_height` on an image of `image_width` by
`image_height`. Normalised coordinates are the centre `cx`, `cy` and size `w`, `h` as fractions of the image size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tablewright.functions.documents import parse_json_object
from tablewright.functions.logic import (
    ColumnLike,
    any_of,
    is_true,
    label_by_priority,
    alias_columns,
    quoted,
)
from tablewright.functions.numbers import DECIMAL_PATTERN, format_quotient
from tablewright.functions.text import strip, split_part, words
from tablewright.operators.ranking import rank_rows
from tablewright.operators.reshape import union_all, with_column_evaluated_once
from tablewright.runtime import materialize

NORMALISED_COLUMNS = ("cx", "cy", "w", "h")
_PIXEL_BOX_FIELDS = ("left", "top", "height", "width")


def _manifest_schema(label_key: str) -> str:
    size_schema = "struct<width int, height int>"
    box_schema = "struct<class_id string, `left` int, top int, height int, width int>"
    return (
        f"`source-ref` string, {quoted(label_key)} struct<image_size array<{size_schema}>, annotations array<{box_schema}>>, "
        f"{quoted(label_key + '-metadata')} struct<`class-map` map<string, string>>"
    )


def parse_manifest(lines_df: DataFrame, label_key: str) -> DataFrame:
    """Parse the annotations under `label_key` in each manifest `line`, setting `reason` on invalid records.

    Blank lines and records without the key are dropped.
    """
    record = col("_record")
    label_data = record[label_key]
    parsed_df = with_column_evaluated_once(
        lines_df.filter(strip("line") != ""),
        "_record",
        parse_json_object("line", _manifest_schema(label_key)),
    )
    parsed_df = parsed_df.filter(record.isNull() | label_data.isNotNull()).withColumns(
        {
            "source_ref": record["source-ref"],
            "size": when(
                size(label_data["image_size"]) == 1, get(label_data["image_size"], 0)
            ),
            "annotations": label_data["annotations"],
            "class_map": record[f"{label_key}-metadata"]["class-map"],
        }
    )
    error_conditions = {
        "not a JSON object": record.isNull(),
        "no source-ref": col("source_ref").isNull(),
        "not exactly one positive image size": ~is_true(
            (col("size.width") > 0) & (col("size.height") > 0)
        ),
        "box without integer sides": exists(
            "annotations",
            lambda box: any_of(box[field].isNull() for field in _PIXEL_BOX_FIELDS),
        ),
        "class missing from the class-map": exists(
            "annotations", lambda box: col("class_map")[box["class_id"]].isNull()
        ),
    }
    return parsed_df.withColumn("reason", label_by_priority(error_conditions)).drop(
        "_record"
    )


def explode_annotations(records_df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Explode valid `parse_manifest` records into one row per box, in pixel coordinates and numbered by `box_no`."""
    boxes_df = records_df.filter("reason IS NULL").select(
        "*", posexplode("annotations").alias("_at", "_box")
    )
    return boxes_df.select(
        *id_cols,
        (col("_at") + 1).alias("box_no"),
        split_part("source_ref", "/", -1).alias("image_file_name"),
        col("class_map")[col("_box.class_id")].alias("class_name"),
        *alias_columns(
            {f"box_{field}": f"_box.{field}" for field in _PIXEL_BOX_FIELDS}
        ),
        *alias_columns({"image_width": "size.width", "image_height": "size.height"}),
    )


def _normalized_fractions() -> dict[str, tuple[Column, Column]]:
    """Return each normalised coordinate of a pixel box as an integer (numerator, denominator) pair."""
    left, top, height, width = (
        col(f"box_{field}").cast("bigint") for field in _PIXEL_BOX_FIELDS
    )
    image_width = col("image_width").cast("bigint")
    image_height = col("image_height").cast("bigint")
    return {
        "cx": (2 * left + width, 2 * image_width),
        "cy": (2 * top + height, 2 * image_height),
        "w": (width, image_width),
        "h": (height, image_height),
    }


def normalize_boxes(boxes_df: DataFrame) -> DataFrame:
    """Add normalised coordinates to boxes given in pixels."""
    return boxes_df.withColumns(
        {
            name: numerator / denominator
            for name, (numerator, denominator) in _normalized_fractions().items()
        }
    )


def denormalize_boxes(boxes_df: DataFrame, tolerance: float) -> DataFrame:
    """Add pixel coordinates to normalised boxes, and flag those `outside` the image by over `tolerance` pixels."""
    cx, cy, w, h = map(col, NORMALISED_COLUMNS)
    image_width = col("image_width")
    image_height = col("image_height")
    left = (cx - w / 2) * image_width
    top = (cy - h / 2) * image_height
    width = w * image_width
    height = h * image_height
    is_out_of_bounds = (
        greatest(-left, -top, left + width - image_width, top + height - image_height)
        > tolerance
    )
    return boxes_df.withColumns(
        {
            "box_left": left,
            "box_top": top,
            "box_width": width,
            "box_height": height,
            "outside": is_out_of_bounds,
        }
    )


def format_label_line(decimals: int = 4) -> Column:
    """Format a pixel box as a newline-terminated `class_id cx cy w h` line."""
    coords = [
        format_quotient(numerator, denominator, decimals)
        for numerator, denominator in _normalized_fractions().values()
    ]
    return concat(concat_ws(" ", "class_id", *coords), lit("\n"))


def parse_label_text(
    files_df: DataFrame, text_col: ColumnLike, class_pattern: str = "[0-9]+"
) -> DataFrame:
    """Parse label text into a `boxes` array with five tokens per box, setting `reason` on invalid files."""
    tokens = col("_tokens")
    class_tokens = F.filter(tokens, lambda _, i: i % 5 == 0)
    error_conditions = {
        "token count is not a multiple of five": size(tokens) % 5 != 0,
        "class is not a number": exists(
            class_tokens, lambda token: ~token.rlike(rf"\A{class_pattern}\z")
        ),
        "coordinate is not a number": exists(
            tokens, lambda token: ~token.rlike(DECIMAL_PATTERN)
        ),
    }

    def parse_box(class_token: Column, index: Column) -> Column:
        coords = [
            get(tokens, 5 * index + offset).try_cast("double").alias(name)
            for offset, name in enumerate(NORMALISED_COLUMNS, start=1)
        ]
        return struct(
            (index + 1).alias("box_no"),
            class_token.try_cast("int").alias("class_id"),
            *coords,
        )

    tokenized_df = with_column_evaluated_once(
        files_df, "_tokens", words(coalesce(text_col, lit("")))
    )
    return tokenized_df.withColumns(
        {
            "reason": label_by_priority(error_conditions),
            "boxes": transform(class_tokens, parse_box),
        }
    ).drop("_tokens")


def merge_vocabularies(
    base_df: DataFrame, extra_df: DataFrame, order_col: str
) -> DataFrame:
    """Assign a zero-based `class_id` to each distinct `class_name`.

    Classes in `base_df` come first, sorted by their minimum `order_col`, followed by new classes sorted by name.
    """
    names_df = union_all(
        base_df.select("class_name", order_col), extra_df.select("class_name")
    ).filter("class_name IS NOT NULL")
    classes_df = materialize(
        names_df.groupBy("class_name").agg(F.min(order_col).alias(order_col))
    )
    ranked_df = rank_rows(classes_df, [asc_nulls_last(order_col), "class_name"])
    return ranked_df.selectExpr("class_name", "int(rank - 1) AS class_id")
