"""Tests for pixel and bounding box operators against NumPy reference implementations."""

from fractions import Fraction
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import inline

from tablewright.operators import boxes, pixels
from tablewright.operators.regions import find_bright_regions
from tablewright.runtime import create_local_df
from tests.support import assert_rows, collect_column


def _make_images_df(spark, images):
    rows = [
        (n, image.shape[1], image.shape[0], image.shape[2], image.ravel().tolist())
        for n, image in enumerate(images)
    ]
    return create_local_df(
        spark,
        rows,
        "id int, width int, height int, channels int, pixels array<smallint>",
    )


def _random_images(channels, levels=range(256), count=30):
    rng = np.random.default_rng(4)
    return [
        rng.choice(levels, (*rng.integers(1, 13, 2), rng.choice(channels)))
        for _ in range(count)
    ]


def test_histogram_and_otsu_threshold_match_exact_reference(spark):
    def otsu_score(values, level):
        dark = values[values <= level].tolist()
        light = values[values > level].tolist()
        if not (dark and light):
            return 0
        return (
            len(dark)
            * len(light)
            * (Fraction(sum(dark), len(dark)) - Fraction(sum(light), len(light))) ** 2
        )

    images = (
        _random_images([1])
        + _random_images([1], [0, 100, 200])
        + [
            np.full((2, 2, 1), 255),
            np.array([[[10], [20], [30]]]),
        ]
    )
    result_df = (
        _make_images_df(spark, images)
        .withColumn("h", pixels.pixel_histogram())
        .withColumn("t", pixels.otsu_threshold("h"))
    )
    assert collect_column(result_df, "h", "id") == [
        np.bincount(image.ravel(), minlength=256).tolist() for image in images
    ]
    assert collect_column(result_df, "t", "id") == [
        max(range(256), key=lambda level: otsu_score(image, level)) for image in images
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("binary", [0, 0, 255]),
        ("binary_inverted", [255, 255, 0]),
        ("truncate", [9, 50, 50]),
        ("invert", [246, 205, 204]),
    ],
)
def test_map_intensity_modes(spark, mode, expected):
    assert (
        _make_images_df(spark, [np.array([[[9], [50], [51]]])])
        .select(pixels.map_intensity(mode, 50))
        .first()[0]
        == expected
    )


def test_crop_includes_last_row_and_column(spark):
    image = np.zeros((4, 5, 1), int)
    image[1, 3], image[2, 1], image[2, 2] = 51, 200, 50
    crops_df = pixels.with_foreground_box(
        _make_images_df(spark, [image, image * 0]), 50
    ).withColumn("crop", pixels.crop_pixels())
    expected = [
        (1, 1, 3, 2, 2, [0, 0, 51, 200, 50, 0]),
        (None, None, None, None, 0, None),
    ]
    assert_rows(crops_df.drop("id", *pixels.IMAGE), expected)


def test_colour_crop_preserves_interleaved_channels(spark):
    image = np.arange(36).reshape(3, 4, 3)
    df = _make_images_df(spark, [image]).selectExpr(
        "*", "1 AS x", "1 AS y", "2 AS w", "2 AS h"
    )
    assert (
        df.select(pixels.crop_pixels("x", "y", "w", "h")).first()[0]
        == image[1:3, 1:3].ravel().tolist()
    )


def test_downsampling_weights_pixels_by_area(spark):
    def downsample_with_numpy(image):
        height, width, _ = image.shape
        block_means = (
            image.repeat(4, 0)
            .repeat(4, 1)
            .reshape(4, height, 4, width, -1)
            .mean(axis=(1, 3))
        )
        return ((block_means / 255 - [0.1, 0.2, 0.3]) / [1, 2, 4]).ravel().tolist()

    images = _random_images([1, 3])
    result_df = _make_images_df(spark, images).select(
        "id", pixels.downsample_pixels(4, [0.1, 0.2, 0.3], [1, 2, 4])
    )
    assert_rows(result_df, enumerate(map(downsample_with_numpy, images)))


def test_augmented_images_match_recorded_transforms(spark):
    images = _random_images([1, 3])
    augmented_rows = pixels.augment_dataset(
        _make_images_df(spark, images), "id", 8, seed=1
    ).collect()
    for row in augmented_rows:
        rotated = np.rot90(
            images[row.id][:: -1 if row.flip_y else 1, :: -1 if row.flip_x else 1],
            -row.turns,
        )
        ys, xs = (
            np.clip(np.arange(n) - shift, 0, n - 1)
            for n, shift in zip(rotated.shape, (row.shift_y, row.shift_x))
        )
        assert (row.height, row.width, row.channels) == rotated.shape
        assert row.pixels == rotated[ys][:, xs].ravel().tolist()
        assert 5 * abs(row.shift_x) <= row.width and 5 * abs(row.shift_y) <= row.height
    assert len({(row.flip_x, row.flip_y, row.turns) for row in augmented_rows}) == 16
    assert_rows(
        pixels.augment_dataset(
            _make_images_df(spark, images).repartition(3), "id", 8, seed=1
        ),
        augmented_rows,
    )


def _flood_fill(unvisited: set) -> list[set]:
    regions = []
    while unvisited:
        region, frontier = set(), {min(unvisited)}
        while frontier:
            region |= frontier
            unvisited = unvisited - frontier
            frontier = {
                (y + dy, x + dx)
                for y, x in frontier
                for dy, dx in product((-1, 0, 1), repeat=2)
            } & unvisited
        regions.append(region)
    return regions


def _hull_area(points: np.ndarray) -> float:
    """Return the convex hull area using the shoelace formula.

    An edge is on the hull if every point lies to its left or on the segment between its endpoints.
    """
    area = 0
    for a, b in permutations(points, 2):
        edge, offsets = b - a, points - a
        cross = edge[0] * offsets[:, 1] - edge[1] * offsets[:, 0]
        dot = offsets @ edge
        if np.all((cross > 0) | (cross == 0) & (dot >= 0) & (dot <= edge @ edge)):
            area += a[0] * b[1] - a[1] * b[0]
    return abs(area) / 2


def test_bright_regions_match_flood_fill(spark):
    nested_regions = np.pad(np.pad([[200]], 1), 1, constant_values=200)[:, :, None]
    images = _random_images([1], [0, 0, 120, 121, 255], count=60) + [
        nested_regions,
        nested_regions * 0,
    ]
    expected = []
    for n, image in enumerate(images):
        for region_id, region in enumerate(
            _flood_fill(set(map(tuple, np.argwhere(image[:, :, 0] > 120).tolist()))),
            start=1,
        ):
            points = np.array(list(region))[:, ::-1]
            expected.append(
                (
                    n,
                    region_id,
                    len(points),
                    *points.min(axis=0),
                    *points.max(axis=0),
                    _hull_area(points),
                )
            )
    assert_rows(
        find_bright_regions(_make_images_df(spark, images), ["id"], 120), expected
    )


def test_boxes_round_trip_through_label_text(spark):
    box_cols = ["box_left", "box_top", "box_width", "box_height"]
    schema = "class_id int, image_width int, image_height int, " + ", ".join(
        f"{col} int" for col in box_cols
    )
    df = create_local_df(
        spark, [(3, 200, 100, 10, 20, 40, 60), (0, 200, 100, 190, 0, 20, 10)], schema
    )
    assert_rows(
        boxes.normalize_boxes(df).select(*boxes.NORMALISED_COLUMNS),
        [(0.15, 0.5, 0.2, 0.6), (1.0, 0.05, 0.1, 0.1)],
    )
    labels_df = df.select(
        "image_width", "image_height", boxes.format_label_line().alias("text")
    )
    assert collect_column(labels_df, "text") == [
        "0 1.0000 0.0500 0.1000 0.1000\n",
        "3 0.1500 0.5000 0.2000 0.6000\n",
    ]
    restored_df = boxes.denormalize_boxes(
        boxes.parse_label_text(labels_df, "text").select("*", inline("boxes")), 0.01
    )
    assert_rows(
        restored_df.select(*box_cols, "outside"),
        [(10.0, 20, 40, 60, False), (190.0, 0, 20, 10, True)],
    )


def test_merge_vocabularies_preserves_base_ids(spark, any_layout):
    base_df = create_local_df(
        spark,
        [(1, "person"), (5, None), (7, "car"), (9, "person")],
        "entry int, class_name string",
    )
    extra_df = create_local_df(
        spark, zip(["van", "car", "crate", "van"]), "class_name string"
    )
    merged_df = boxes.merge_vocabularies(base_df, extra_df, "entry")
    assert collect_column(merged_df, "class_name", "class_id") == [
        "person",
        "car",
        "crate",
        "van",
    ]
