"""Tests for the vision jobs, run against the sample tables."""

import json

import numpy as np
import pytest

from tablewright.plans.vision import JOBS
from tablewright.plans.vision.classes import INDEX_COLUMNS, class_images
from tablewright.plans.vision.labelling import (
    annotation_boxes,
    detector_label_export,
    label_dataset_merge,
    select_label_files,
)
from tablewright.sources.files import list_files
from tests.support import (
    assert_matches_definition,
    assert_rows,
    get_sql_defined_job_names,
    assert_same_rows,
)


@pytest.mark.parametrize("name", get_sql_defined_job_names(JOBS))
def test_result_matches_sql_definition(runs, data_dir, name):
    assert_matches_definition(runs[name].result, name, data_dir)


def test_manifests_contain_one_source_ref_per_line(runs):
    run = runs["labeling_manifest"]
    records = [
        json.loads(line)
        for file in run.out.glob("input_manifests/*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(records, key=str) == sorted(
        ({"source-ref": ref} for ref in run.frame.source_ref), key=str
    )


def test_exports_boxes_and_quarantines_invalid_lines(spark, runs, data_dir, tmp_path):
    run = runs["annotation_boxes"]
    quarantined = run.table("quarantine/manifest_lines")
    assert len(run.csv("boxes")) == len(run.frame)
    assert len(quarantined) > 0 and quarantined.merge(run.frame).empty
    assert (
        0
        < annotation_boxes(spark, data_dir, str(tmp_path), key="gt-trial").count()
        < len(run.frame)
    )


def test_label_dataset_merge_is_idempotent(spark, runs, data_dir):
    run = runs["label_dataset_merge"]
    assert_rows(label_dataset_merge(spark, data_dir, str(run.out)), run.result)
    vocabulary = run.table("merged_vocabulary")
    assert sorted(vocabulary.class_id) == list(range(len(vocabulary)))
    assert run.table("quarantine/label_files").merge(run.frame).empty


def test_directory_listing_can_replace_file_table(spark, tmp_path):
    for relative_path in [
        "defect/train/Swell_round/a.bmp",
        "defect/train/Hole/.ipynb_checkpoints/a.bmp",
        "yard/j1/labels/f.txt",
    ]:
        (tmp_path / relative_path).parent.mkdir(parents=True)
        (tmp_path / relative_path).write_text("0 1 1 1 1")
    files_df = list_files(spark, str(tmp_path))
    assert_rows(
        class_images(files_df).select(INDEX_COLUMNS),
        [("defect/train/Swell_round/a.bmp", "defect", "train", "Swell")],
    )
    assert_rows(select_label_files(files_df), [("j1", "f", "0 1 1 1 1")])


def test_binarised_images_and_histograms_match_thresholds(runs):
    run = runs["image_otsu_thresholds"]
    for row in (
        run.frame.merge(run.table("binarised_images"))
        .merge(run.table("image_histograms"))
        .itertuples()
    ):
        assert len(row.histogram) == 256
        assert (
            row.histogram[row.threshold + 1 :].sum()
            == (row.pixels == 255).sum()
            == row.n_bright
        )


def test_every_class_image_has_feature_vector_or_is_reported_unreadable(runs, defined):
    run = runs["image_feature_vectors"]
    assert sorted(
        [*run.frame.path, *run.table("unreadable/class_images").path]
    ) == sorted(defined("class_images").path)
    assert_same_rows(
        runs["image_class_balance"].table("image_index"),
        defined("class_images"),
        INDEX_COLUMNS,
    )


def test_defect_regions_cover_all_bright_pixels(runs, defined):
    bright_counts = defined("readable_pixels").query("v > 120").groupby("path").size()
    expected = bright_counts[
        bright_counts.index.isin(runs["defect_region_crop"].frame.path)
    ]
    assert (
        runs["defect_regions"].frame.groupby("path").n_pixels.sum().to_dict()
        == expected.to_dict()
    )


def test_augmentation_is_balanced_and_covers_only_training_images(runs):
    augmented = runs["image_augmentation"].frame
    originals = runs["image_feature_vectors"].frame.query("split == 'train'")
    assert sorted(augmented.path) == sorted(list(originals.path) * 4)
    assert augmented[["flip_x", "flip_y"]].mean().between(0.4, 0.6).all()
    assert augmented.turns.value_counts(normalize=True).between(0.18, 0.32).all()
    assert all(
        shift.min() < 0 < shift.max()
        for shift in (augmented.shift_x, augmented.shift_y)
    )


def test_classifiers_outperform_majority_class_baseline(runs):
    predictions = runs["image_classifier"].frame
    vectors = runs["image_feature_vectors"].frame
    train_labels = vectors.query("split == 'train'").groupby("dataset").label
    assert_same_rows(predictions, vectors.query("split == 'val'"), ["path", "label"])
    for row in predictions.itertuples():
        assert row.scores.sum() == pytest.approx(1)
        assert (
            row.predicted
            == sorted(set(train_labels.get_group(row.dataset)))[row.scores.argmax()]
        )
    majority_class = predictions.dataset.map(
        train_labels.agg(lambda labels: labels.mode()[0])
    )
    assert (predictions.predicted == predictions.label).mean() > (
        majority_class == predictions.label
    ).mean() + 0.1

    accuracy = (
        (predictions.predicted == predictions.label).groupby(predictions.dataset).mean()
    )
    saved_metrics = (
        runs["image_classifier"]
        .table("image_classifier_metrics")
        .query("split == 'val'")
    )
    for report in (saved_metrics, runs["image_classifier_evaluation"].frame):
        assert np.allclose(report.groupby("dataset").accuracy.max(), accuracy)


def test_label_export_can_write_one_file_per_image(spark, data_dir, tmp_path):
    for row in detector_label_export(
        spark, data_dir, str(tmp_path), as_files=True
    ).collect():
        (file,) = tmp_path.glob(
            f"detector_label_files/job={row.job}/stem={row.stem}/*.txt"
        )
        assert file.read_text() == row.label_text


def test_detector_dataset_joins_frames_to_labels(runs):
    run = runs["detector_training_set"]
    images = run.frame.merge(
        run.table("detector_dataset/images"), on=["job", "stem", "width", "height"]
    )
    assert len(images) == len(run.frame) and (images.path == images.image_path).all()
    for row in images.itertuples():
        boxes = np.array(row.label_text.split(), float).reshape(-1, 5)
        assert (boxes[:, 0] == row.class_ids).all() and (
            boxes[:, 1:].ravel() == row.coordinates
        ).all()
    (description,) = [
        json.loads(file.read_text())
        for file in run.out.glob("detector_dataset/description/*.json")
    ]
    class_names = list(
        run.table("merged_vocabulary").sort_values("class_id").class_name
    )
    assert description == {"n_classes": len(class_names), "names": class_names}
    labelled_keys = {
        row[:2]
        for job in ("detector_label_export", "label_dataset_merge")
        for row in runs[job].result.collect()
    }
    assert len(run.table("detector_dataset/without_frame")) == len(labelled_keys) - len(
        images
    )
