"""Image classification on datasets laid out as `<dataset>/<train|val>/<class>/<name>`."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    sort_array,
    when,
)

from tablewright.models.classification_metrics import (
    accuracy_and_loss,
    classification_report,
    confusion_matrix,
    predicted_class,
    top_losses,
)
from tablewright.models.classifier import (
    MAX_ITERATIONS,
    PENALTY,
    Classifier,
    fit_classifier,
    save_classifiers,
    score_with_saved_classifiers,
)
from tablewright.models.encoding import build_label_index
from tablewright.operators.joins import with_group_aggregates
from tablewright.operators.pixels import (
    IMAGE,
    augment_dataset,
    downsample_pixels,
    is_readable,
)
from tablewright.plans.vision.inspection import (
    is_not_notebook_checkpoint,
    find_unreadable_images,
)
from tablewright.runtime import (
    collect_bounded,
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_dir,
    spread,
)
from tablewright.sources.files import extract_path_columns
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table
from tablewright.sources.versions import get_latest_version_path, publishing

# Folders whose name contains one of these are merged into a single class.
MERGED_CLASSES = ("Swell",)
# ImageNet per-channel means and standard deviations, in RGB order.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
GRID_SIZE = 8
NUM_TOP_ERRORS = 12
MAX_CLASSES = 100_000

INDEX_COLUMNS = ["path", "dataset", "split", "label"]
TRAINING = "split = 'train'"
VALIDATION = "split = 'val'"

_PATH_PATTERN = r"\A([^/]+)/(train|val)/([^/]+)/[^/]+\z"


def class_images(files: DataFrame) -> DataFrame:
    """Select the files in class folders and parse `dataset`, `split` and `label` from their paths."""
    path_cols = extract_path_columns(
        "path",
        _PATH_PATTERN,
        {"dataset": "string", "split": "string", "label": "string"},
    )
    merged_labels = [
        when(path_cols["label"].contains(name), name) for name in MERGED_CLASSES
    ]
    path_cols["label"] = coalesce(*merged_labels, path_cols["label"])
    return files.filter(
        col("path").rlike(_PATH_PATTERN) & is_not_notebook_checkpoint()
    ).withColumns(path_cols)


def extract_feature_vectors(images: DataFrame) -> DataFrame:
    """Resize and standardise each readable class image into a fixed-length `features` vector."""
    features = downsample_pixels(GRID_SIZE, CHANNEL_MEANS, CHANNEL_STDS)
    return spread(images.filter(is_readable()).select(*INDEX_COLUMNS, *IMAGE)).select(
        *INDEX_COLUMNS, features.alias("features")
    )


def load_class_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the class images from the raw `vision_files` table."""
    return class_images(read_table(spark, data_dir, "vision_files"))


def _classifier_input() -> Column:
    """Concatenate spatial features, which capture shape, with sorted intensities, which are position-invariant."""
    return concat("features", F.filter(sort_array("features"), lambda _, i: i % 3 == 0))


def publish_classifiers(
    vectors: DataFrame,
    model_dir: str,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit a classifier per dataset with at least two training classes, and publish them as one new version.

    `vectors` should be stored partitioned by dataset, so that each fit reads only its own partition.
    """
    spark = vectors.sparkSession
    train_vectors = vectors.filter(TRAINING)
    dataset_labels = collect_bounded(
        train_vectors.select("dataset", "label").distinct(), MAX_CLASSES, "classes"
    )
    classes_by_dataset = defaultdict(list)
    for dataset, label in sorted(dataset_labels):
        classes_by_dataset[dataset].append(label)
    datasets = [
        dataset for dataset, labels in classes_by_dataset.items() if len(labels) > 1
    ]

    def fit(dataset: str) -> Classifier:
        dataset_vectors = train_vectors.filter(col("dataset") == dataset)
        return fit_classifier(
            dataset_vectors,
            _classifier_input(),
            "label",
            classes_by_dataset[dataset],
            penalty,
            max_iterations,
        )

    with publishing(spark, model_dir) as version_dir:
        save_classifiers(
            spark,
            dict(zip(datasets, map_concurrently(spark, fit, datasets))),
            version_dir,
        )


def score_images(vectors: DataFrame, model_dir: str) -> DataFrame:
    """Add `classes` and `scores` using the latest model version, dropping datasets that have no classifier."""
    version_dir = get_latest_version_path(vectors.sparkSession, model_dir)
    return score_with_saved_classifiers(
        vectors, _classifier_input(), "dataset", version_dir
    ).drop("features")


def build_image_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Build a confusion matrix per dataset, ranking the most confused class pairs."""
    return confusion_matrix(predictions, ["dataset"]).withColumnRenamed("n", "n_images")


def build_image_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per dataset and class, with macro averages and accuracy."""
    return classification_report(predictions, ["dataset"])


def get_top_error_images(predictions: DataFrame, k: int = NUM_TOP_ERRORS) -> DataFrame:
    """Return the `k` highest-loss images per dataset. These are often mislabelled."""
    return top_losses(predictions, "path", k, ["dataset"])


def image_class_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count images per class and split using only their paths. Writes the file index and the label index."""
    output_dir = resolve_output_dir(spark, out_dir)
    image_index = write_table(
        load_class_images(spark, data_dir).select(INDEX_COLUMNS),
        f"{output_dir}/image_index",
    )
    counts = image_index.groupBy("dataset", "label").agg(
        count_if(expr(TRAINING)).alias("n_train"),
        count_if(expr(VALIDATION)).alias("n_val"),
    )
    label_index = write_table(
        build_label_index(counts, "label", ["dataset"]), f"{output_dir}/image_labels"
    )
    n_images = col("n_train") + col("n_val")
    balance = label_index.join(
        with_group_aggregates(counts, ["dataset"], total=F.sum(n_images)),
        ["dataset", "label"],
    )
    return balance.withColumn("share", n_images / col("total")).drop("total")


def image_feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write class image feature vectors partitioned by dataset and split, and report unreadable images."""
    output_dir = resolve_output_dir(spark, out_dir)
    images = load_class_images(spark, data_dir)
    vectors = extract_feature_vectors(images)
    saved_vectors, _ = run_concurrently(
        spark,
        lambda: write_table(
            vectors,
            f"{output_dir}/image_vectors",
            ["dataset", "split"],
            few_folders=True,
        ),
        lambda: write_table(
            find_unreadable_images(images), f"{output_dir}/unreadable/class_images"
        ),
    )
    return saved_vectors


def image_augmentation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copies: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Write deterministically flipped, rotated and shifted copies of the readable training images only."""
    images = (
        load_class_images(spark, data_dir)
        .filter(expr(TRAINING) & is_readable())
        .select("path", "label", *IMAGE)
    )
    augmented = augment_dataset(spread(images), "path", copies, seed)
    columns = [
        "path",
        "copy_no",
        "label",
        "flip_x",
        "flip_y",
        "turns",
        "shift_x",
        "shift_y",
        *IMAGE,
    ]
    return write_table(
        augmented.select(columns),
        f"{resolve_output_dir(spark, out_dir)}/augmented_images",
    )


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    penalty: float,
    max_iterations: int,
) -> DataFrame:
    vectors = image_feature_vectors(spark, data_dir, output_dir)
    publish_classifiers(
        vectors, f"{output_dir}/image_classifiers", penalty, max_iterations
    )
    return materialize(score_images(vectors, f"{output_dir}/image_classifiers"))


def image_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Publish a classifier per dataset and score the validation images with the saved models.

    Writes the accuracy and loss per dataset and split.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    predictions = _train_and_score(spark, data_dir, output_dir, penalty, max_iterations)
    write_table(
        accuracy_and_loss(predictions, ["dataset", "split"]),
        f"{output_dir}/image_classifier_metrics",
    )
    return predictions.filter(VALIDATION).select(
        "path", "dataset", "label", predicted_class().alias("predicted"), "scores"
    )


def image_classifier_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train the classifiers and write the validation classification report, confusion matrix and top-loss images."""
    output_dir = resolve_output_dir(spark, out_dir)
    predictions = _train_and_score(
        spark, data_dir, output_dir, penalty, max_iterations
    ).filter(VALIDATION)
    report, *_ = run_concurrently(
        spark,
        lambda: write_table(
            build_image_classification_report(predictions),
            f"{output_dir}/image_class_report",
        ),
        lambda: write_table(
            build_image_confusion_matrix(predictions), f"{output_dir}/image_confusion"
        ),
        lambda: write_table(
            get_top_error_images(predictions), f"{output_dir}/worst_images"
        ),
    )
    return report
