"""Computer vision jobs: bounding box labelling, defect inspection and image classification."""

from tablewright.plans.vision import classes, detector, inspection, labelling

JOBS = (
    labelling.labeling_manifest,
    labelling.annotation_boxes,
    labelling.detector_label_export,
    labelling.label_dataset_merge,
    labelling.label_boxes_to_pixels,
    detector.detector_training_set,
    inspection.image_otsu_thresholds,
    inspection.defect_region_crop,
    inspection.defect_regions,
    classes.image_class_balance,
    classes.image_feature_vectors,
    classes.image_augmentation,
    classes.image_classifier,
    classes.image_classifier_evaluation,
)
