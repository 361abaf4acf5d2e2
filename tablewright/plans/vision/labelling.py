"""Labelling jobs: generate input manifests, parse bounding box annotations, and export detector training labels.

Each job directory `yard/<job>/` contains `images/`, the class list `data.json`, and the annotations, which are either
a JSON Lines `output.manifest` or one text file per image in `labels/`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    nullifzero,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from tablewright.functions.documents import parse_json_object
from tablewright.functions.text import strip, split_part
from tablewright.operators.boxes import (
    NORMALISED_COLUMNS,
    denormalize_boxes,
    explode_annotations,
    format_label_line,
    merge_vocabularies,
    parse_label_text,
    parse_manifest,
)
from tablewright.operators.joins import join_group_columns, with_group_aggregates
from tablewright.operators.ranking import top_k
from tablewright.runtime import (
    repartition_for_fan_out,
    run_concurrently,
    materialize,
    resolve_output_dir,
)
from tablewright.sources.files import extract_path_columns, read_jsonl
from tablewright.sources.sinks import write_csv, write_jsonl, write_table, write_text
from tablewright.sources.tables import get_lookup_table, read_table, read_tables

STORE_PREFIX = "store://vision/"
ANNOTATION_KEY = "gt-boxes"
LABEL_FILE_KEYS = ["job", "stem"]


def match_job_files(
    files: DataFrame, relative_pattern: str, *group_names: str
) -> DataFrame:
    """Filter files by a regex relative to the job directory, adding `job` and a column per capture group."""
    pattern = rf"(?s)\Ayard/([^/]+)/{relative_pattern}\z"
    matching = files.filter(
        col("path").startswith("yard/") & col("path").rlike(pattern)
    )
    return matching.withColumns(
        extract_path_columns(
            "path", pattern, dict.fromkeys(["job", *group_names], "string")
        )
    )


def parse_class_lists(files: DataFrame) -> DataFrame:
    """Return each job's `classes` in their original order, or null if its class list cannot be parsed."""
    class_names = parse_json_object("body", "labels array<struct<label string>>")[
        "labels"
    ]["label"]
    return match_job_files(files, r"data\.json").select(
        "job", class_names.alias("classes")
    )


def select_label_files(files: DataFrame) -> DataFrame:
    """Return the `body` of each label file, keyed by job and image stem."""
    return match_job_files(files, r"labels/([^/]+)\.txt", "stem").select(
        *LABEL_FILE_KEYS, "body"
    )


def parse_manifest_records(files: DataFrame, key: str = ANNOTATION_KEY) -> DataFrame:
    """Parse all output manifests into records keyed by `job` and `line_no`."""
    lines = match_job_files(files, r"output\.manifest").select(
        "job", posexplode(split("body", "\n"))
    )
    # Manifest sizes can be heavily skewed, so repartition the lines before the expensive parse.
    lines = lines.selectExpr("job", "pos + 1 AS line_no", "col AS line")
    return parse_manifest(repartition_for_fan_out(lines, "job", "line_no"), key)


def labeling_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = STORE_PREFIX,
) -> DataFrame:
    """Write each job's input manifest with one `source-ref` line per JPEG image, and return the written rows."""
    manifest_dir = f"{resolve_output_dir(spark, out_dir)}/input_manifests"
    images = match_job_files(
        read_table(spark, data_dir, "vision_files"), "images/.*"
    ).filter(col("path").contains(".jpg"))
    write_jsonl(
        images.select(concat(lit(prefix), "path").alias("source-ref"), "job"),
        manifest_dir,
        ["job"],
    )
    lines = read_jsonl(spark, manifest_dir, "`source-ref` string, job string").toDF(
        "source_ref", "job"
    )
    return with_group_aggregates(lines, ["job"], job_images=count("*"))


def annotation_boxes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = ANNOTATION_KEY,
) -> DataFrame:
    """Export one CSV row per bounding box, partitioned by job, and quarantine invalid manifest lines with a reason."""
    output_root = resolve_output_dir(spark, out_dir)
    records = materialize(
        parse_manifest_records(read_table(spark, data_dir, "vision_files"), key)
    )
    boxes = explode_annotations(records, ["job", "line_no"])
    invalid_records = records.filter("reason IS NOT NULL").select(
        "job", "line_no", "reason", "line"
    )
    run_concurrently(
        spark,
        lambda: write_csv(boxes, f"{output_root}/boxes", ["job"]),
        lambda: write_table(
            invalid_records, f"{output_root}/quarantine/manifest_lines"
        ),
    )
    return boxes


def detector_label_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = ANNOTATION_KEY,
    as_files: bool = False,
) -> DataFrame:
    """Write detector training labels for each image, and quarantine boxes whose class is not in the class list.

    Labels are written to one table sorted by job and stem within partitions. `as_files` also writes one directory
    per image for trainers that require it; on large datasets, that many small files would overload the storage.
    """
    output_root = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "vision_files")
    boxes = explode_annotations(parse_manifest_records(files, key), ["job", "line_no"])
    boxes = join_group_columns(
        boxes, parse_class_lists(files), ["job"], "left"
    ).withColumn("stem", split_part("image_file_name", ".", 1))
    class_id = nullifzero(array_position("classes", col("class_name"))) - 1
    boxes = materialize(boxes.withColumn("class_id", class_id).drop("classes"))

    lines = sort_array(
        collect_list(struct("line_no", "box_no", format_label_line().alias("text")))
    )
    labels = (
        boxes.filter("class_id IS NOT NULL")
        .groupBy(*LABEL_FILE_KEYS)
        .agg(
            count("*").alias("n_boxes"),
            array_join(lines["text"], "").alias("label_text"),
        )
    )
    written_labels, _ = run_concurrently(
        spark,
        lambda: write_table(
            labels.sortWithinPartitions(LABEL_FILE_KEYS),
            f"{output_root}/detector_labels",
        ),
        lambda: write_table(
            boxes.filter("class_id IS NULL").drop("class_id"),
            f"{output_root}/quarantine/unlisted_boxes",
        ),
    )
    if as_files:
        write_text(
            written_labels.select(*LABEL_FILE_KEYS, strip("label_text")),
            f"{output_root}/detector_label_files",
            LABEL_FILE_KEYS,
        )
    return written_labels


def label_dataset_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap the class IDs of all jobs to one vocabulary that preserves the detector's existing IDs.

    Writes the vocabulary and the boxes, and quarantines invalid files in full. The source label files are
    never modified, so a rerun cannot remap an ID twice.
    """
    output_root = resolve_output_dir(spark, out_dir)
    files, lookups = read_tables(spark, data_dir, "vision_files", "lookups")
    class_lists = parse_class_lists(files)
    base_classes = get_lookup_table(lookups, "base_class").withColumnRenamed(
        "label", "class_name"
    )
    class_names = class_lists.select(explode("classes").alias("class_name"))

    labels = join_group_columns(
        parse_label_text(select_label_files(files), "body"),
        class_lists,
        ["job"],
        "left",
    )
    has_unknown_class = exists(
        "boxes", lambda box: get("classes", box["class_id"]).isNull()
    )
    labels, vocabulary = run_concurrently(
        spark,
        lambda: materialize(
            labels.withColumn(
                "reason",
                coalesce("reason", when(has_unknown_class, "class is not listed")),
            )
        ),
        lambda: write_table(
            merge_vocabularies(base_classes, class_names, "entry_id"),
            f"{output_root}/merged_vocabulary",
        ),
    )
    boxes = labels.filter("reason IS NULL").select(
        *LABEL_FILE_KEYS, "classes", inline("boxes")
    )
    boxes = boxes.withColumn(
        "class_name", get("classes", "class_id")
    ).withColumnRenamed("class_id", "old_id")
    remapped_boxes = join_group_columns(boxes, vocabulary, ["class_name"])
    merged_labels = remapped_boxes.select(
        *LABEL_FILE_KEYS,
        "box_no",
        "old_id",
        "class_name",
        "class_id",
        *NORMALISED_COLUMNS,
    )
    invalid_files = labels.filter("reason IS NOT NULL").select(
        *LABEL_FILE_KEYS, "reason", "body"
    )
    written_labels, _ = run_concurrently(
        spark,
        lambda: write_table(merged_labels, f"{output_root}/merged_labels"),
        lambda: write_table(invalid_files, f"{output_root}/quarantine/label_files"),
    )
    return written_labels


def label_boxes_to_pixels(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Convert the boxes in valid label files to pixel coordinates, and flag those that are out of bounds."""
    files = read_table(spark, data_dir, "vision_files")
    images = match_job_files(files, r"images/([^/]+)\.[^/.]+", "stem").filter(
        "width > 0 AND height > 0"
    )
    images = images.selectExpr(
        *LABEL_FILE_KEYS,
        "path AS image_path",
        "width AS image_width",
        "height AS image_height",
    )
    labels = parse_label_text(
        select_label_files(files), "body", class_pattern="[0-9]{1,9}"
    ).filter("reason IS NULL")
    boxes = labels.join(
        top_k(images, ["image_path"], 1, LABEL_FILE_KEYS), LABEL_FILE_KEYS
    ).select("*", inline("boxes"))
    return denormalize_boxes(boxes, tolerance).select(
        *LABEL_FILE_KEYS,
        "box_no",
        "image_path",
        "class_id",
        "box_left",
        "box_top",
        "box_width",
        "box_height",
        "outside",
    )
