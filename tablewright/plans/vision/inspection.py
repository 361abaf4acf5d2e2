"""Segment bright defects from the background in greyscale inspection images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    array_size,
    col,
    size,
)

from tablewright.functions.logic import any_of
from tablewright.operators.pixels import (
    crop_pixels,
    with_foreground_box,
    histogram_sum,
    is_readable,
    map_intensity,
    otsu_threshold,
    pixel_histogram,
)
from tablewright.operators.regions import find_bright_regions
from tablewright.operators.reshape import with_column_evaluated_once
from tablewright.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    spread,
)
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

TEXT_SUFFIXES = (".txt", ".json", ".manifest")


def is_not_notebook_checkpoint() -> Column:
    """Return a predicate that excludes Jupyter checkpoint files."""
    return ~col("path").contains("ipynb_checkpoints")


def find_unreadable_images(files: DataFrame) -> DataFrame:
    """Return the non-text files that are not valid images, with any available shape metadata."""
    unreadable = files.filter(
        ~any_of(map(col("path").endswith, TEXT_SUFFIXES)) & ~is_readable()
    )
    return unreadable.select(
        "path", "width", "height", "channels", array_size("pixels").alias("n_values")
    )


def _filter_greyscale_images(files: DataFrame) -> DataFrame:
    return spread(
        files.filter((col("channels") == 1) & is_readable()).drop("body", "modified_at")
    )


def _load_defect_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vision_files").filter(
        col("path").startswith("defect/") & is_not_notebook_checkpoint()
    )


def image_otsu_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, invert: bool = False
) -> DataFrame:
    """Compute the Otsu threshold and intensity statistics of every greyscale image.

    Writes the histograms and binarised images, and reports unreadable images.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "vision_files")
    images = with_column_evaluated_once(
        _filter_greyscale_images(files), "histogram", pixel_histogram()
    )
    images = materialize(images.withColumn("threshold", otsu_threshold("histogram")))
    binary_pixels = map_intensity(
        "binary_inverted" if invert else "binary", col("threshold")
    )
    run_concurrently(
        spark,
        lambda: write_table(
            images.select("path", "histogram"), f"{output_dir}/image_histograms"
        ),
        lambda: write_table(
            images.withColumn("pixels", binary_pixels).drop("histogram"),
            f"{output_dir}/binarised_images",
        ),
        lambda: write_table(
            find_unreadable_images(files), f"{output_dir}/unreadable/images"
        ),
    )
    return images.select(
        "path",
        "threshold",
        size(array_remove("histogram", 0)).alias("n_levels"),
        (array_position("histogram", array_max("histogram")) - 1)
        .cast("int")
        .alias("mode_level"),
        histogram_sum("histogram", "int(level > threshold)").alias("n_bright"),
        (histogram_sum("histogram", "least(level, threshold)") / size("pixels")).alias(
            "truncated_mean"
        ),
    )


def defect_region_crop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: int = 50
) -> DataFrame:
    """Write each inspection image cropped to the bounding box of its bright pixels, and report unreadable images."""
    output_dir = resolve_output_dir(spark, out_dir)
    files = _load_defect_files(spark, data_dir)
    crops = with_foreground_box(_filter_greyscale_images(files), threshold).select(
        "path",
        "x_min",
        "y_min",
        "crop_width",
        "crop_height",
        "n_bright",
        crop_pixels().alias("crop"),
    )
    saved_crops, _ = run_concurrently(
        spark,
        lambda: write_table(crops, f"{output_dir}/defect_crops"),
        lambda: write_table(
            find_unreadable_images(files), f"{output_dir}/unreadable/defect_images"
        ),
    )
    return saved_crops


def defect_regions(
    spark: SparkSession, data_dir: str, threshold: int = 120
) -> DataFrame:
    """Find the bright connected components in each inspection image, with their extent and convex hull area."""
    return find_bright_regions(
        _filter_greyscale_images(_load_defect_files(spark, data_dir)),
        ["path"],
        threshold,
    )
