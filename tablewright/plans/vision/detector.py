"""Build an object detection training set from the manifests, label files and frames of all labelling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from tablewright.functions.text import split_part
from tablewright.operators.boxes import NORMALISED_COLUMNS, parse_label_text
from tablewright.operators.joins import anti_join, join_group_columns
from tablewright.operators.ranking import top_k
from tablewright.operators.reshape import unpivot_by_entity, union_all
from tablewright.plans.vision.labelling import (
    LABEL_FILE_KEYS,
    parse_class_lists,
    detector_label_export,
    match_job_files,
    label_dataset_merge,
)
from tablewright.runtime import run_concurrently, materialize_table, resolve_output_dir
from tablewright.sources.sinks import write_jsonl, write_table
from tablewright.sources.tables import read_table

_IMAGE_KEYS = [*LABEL_FILE_KEYS, "origin"]


def get_first_frames(files: DataFrame) -> DataFrame:
    """Return the first frame per job, stem and origin.

    The stem ends at the file name's first dot for manifests, and at its last dot for label files.
    """
    frames = match_job_files(files, "images/([^/]+)", "name").filter(
        "width > 0 AND height > 0"
    )
    stems = {
        "manifest": {"stem": split_part("name", ".", 1)},
        "text": {"stem": regexp_replace("name", r"\.[^.]*\z", "")},
    }
    keyed_frames = unpivot_by_entity(
        frames, "origin", stems, ["job", "path", "width", "height"]
    )
    return top_k(keyed_frames, ["path"], 1, _IMAGE_KEYS).drop("rank")


def _build_labelled_images(
    manifest_labels: DataFrame,
    merged_labels: DataFrame,
    class_lists: DataFrame,
    vocabulary: DataFrame,
) -> DataFrame:
    """Collect each image's `boxes` using the merged vocabulary. Manifests take precedence over label files."""
    boxes = join_group_columns(
        parse_label_text(manifest_labels, "label_text"), class_lists, ["job"]
    ).select("*", inline("boxes"))
    named_boxes = boxes.select(
        *LABEL_FILE_KEYS,
        "box_no",
        *NORMALISED_COLUMNS,
        get("classes", "class_id").alias("class_name"),
    )
    all_boxes = union_all(
        join_group_columns(named_boxes, vocabulary, ["class_name"]).withColumn(
            "origin", lit("manifest")
        ),
        anti_join(merged_labels, manifest_labels, LABEL_FILE_KEYS).withColumn(
            "origin", lit("text")
        ),
    )
    sorted_boxes = sort_array(
        collect_list(struct("box_no", "class_id", *NORMALISED_COLUMNS))
    )
    return all_boxes.groupBy(*_IMAGE_KEYS).agg(sorted_boxes.alias("boxes"))


def detector_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one dataset of frames, labels with remapped class ids, and class metadata from the raw files.

    Labelled images with no matching frame are written separately. Returns each image's class ids and box coordinates.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "vision_files")
    manifest_labels, merged_labels = run_concurrently(
        spark,
        lambda: detector_label_export(spark, data_dir, output_dir),
        lambda: label_dataset_merge(spark, data_dir, output_dir),
    )
    vocabulary = spark.read.parquet(f"{output_dir}/merged_vocabulary")
    labelled_images = _build_labelled_images(
        manifest_labels, merged_labels, parse_class_lists(files), vocabulary
    )
    images = materialize_table(
        labelled_images.join(get_first_frames(files), _IMAGE_KEYS, "left")
    )

    coords_sql = ", ".join(
        f"format_number(box.{name}, '0.{'#' * 20}')" for name in NORMALISED_COLUMNS
    )
    label_text = expr(
        rf"array_join(transform(boxes, box -> concat_ws(' ', box.class_id, {coords_sql}) || '\n'), '')"
    )
    frames = files.select("path", "channels", "pixels")
    dataset = (
        images.withColumn("label_text", label_text).drop("boxes").join(frames, "path")
    )
    class_names = sort_array(collect_list(struct("class_id", "class_name")))[
        "class_name"
    ]
    metadata = vocabulary.agg(count("*").alias("n_classes"), class_names.alias("names"))
    run_concurrently(
        spark,
        lambda: write_table(dataset, f"{output_dir}/detector_dataset/images"),
        lambda: write_jsonl(metadata, f"{output_dir}/detector_dataset/description"),
        lambda: write_table(
            images.filter("path IS NULL").select(_IMAGE_KEYS),
            f"{output_dir}/detector_dataset/without_frame",
        ),
    )
    return images.filter("path IS NOT NULL").selectExpr(
        *_IMAGE_KEYS,
        "path AS image_path",
        "width",
        "height",
        "boxes.class_id AS class_ids",
        "flatten(transform(boxes, box -> array(box.cx, box.cy, box.w, box.h))) AS coordinates",
        f"{vocabulary.count()} AS n_classes",
    )
