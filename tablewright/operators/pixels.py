"""Shuffle-free operations on decoded images, stored one per row.

An image consists of `width`, `height`, `channels` and `pixels`: values from 0 to 255 in row-major order from the
top left, with interleaved channels. All functions except `is_readable` expect readable images.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tablewright.functions.logic import bind_once, is_true
from tablewright.functions.numbers import deterministic_uniform
from tablewright.operators.reshape import with_column_evaluated_once

IMAGE = ["width", "height", "channels", "pixels"]
WHITE = 255
MAX_VALUES_PER_RESIZE = 250_000


def is_readable() -> Column:
    """Check whether the row holds a complete, valid greyscale or RGB image. Never returns null."""
    valid_shape = "width > 0 AND height > 0 AND channels IN (1, 3) AND size(pixels) = double(width) * height * channels"
    # This also rejects null pixels: `array_contains` returns null for an absent value if the array contains a null.
    in_range = f"array_min(pixels) >= 0 AND array_max(pixels) <= {WHITE} AND NOT array_contains(pixels, -1S)"
    return is_true(expr(f"{valid_shape} AND {in_range}"))


def _run_lengths(values: Column) -> Column:
    """Count the occurrences of each intensity level in a sorted array, from 0 to its maximum."""

    def build_run_bins(start: Column, end: Column) -> Column:
        skipped_levels = values[end - 1] - coalesce(values[start - 1], lit(-1)) - 1
        return array_append(
            array_repeat(lit(0), skipped_levels), end - zeroifnull(start)
        )

    def build_bins(run_ends: Column) -> Column:
        return flatten(
            transform(
                run_ends, lambda end, i: build_run_bins(get(run_ends, i - 1), end)
            )
        )

    positions = sequence(lit(1), F.size(values))
    return bind_once(
        F.filter(positions, lambda i: ~values[i - 1].eqNullSafe(get(values, i))),
        build_bins,
    )


def pixel_histogram() -> Column:
    """Compute the image's 256-bin intensity histogram."""
    counts = bind_once(sort_array("pixels"), _run_lengths)
    return F.slice(concat(counts, array_repeat(lit(0), WHITE)), 1, WHITE + 1)


def histogram_sum(histogram: str, level_expr: str) -> Column:
    """Sum a SQL expression of the intensity `level` over all pixels, using the histogram counts as weights."""
    terms = f"transform({histogram}, (n, level) -> bigint(n) * ({level_expr}))"
    return expr(f"aggregate({terms}, 0L, (total, term) -> total + term)")


def otsu_threshold(histogram: str) -> Column:
    """Find the threshold that maximises between-class variance (Otsu, 1979).

    Pixels equal to the threshold belong to the dark class. Ties resolve to the lowest level.
    """

    def find_threshold(image_totals: Column) -> Column:
        def update_state(state: Column, level: Column) -> Column:
            bin_count = col(histogram)[level].cast("bigint")
            dark_count = state["dark"] + bin_count
            dark_sum = state["mass"] + bin_count * level
            # Score = product of class sizes * squared difference of class means. Divide once to preserve exact ties.
            scaled_diff = (
                dark_sum * image_totals["n"] - image_totals["mass"] * dark_count
            ).cast("double")
            score = try_divide(
                scaled_diff * scaled_diff, dark_count * (image_totals["n"] - dark_count)
            )
            best = greatest(
                state["best"], struct(score.alias("merit"), (-level).alias("lowest"))
            )
            return struct(
                dark_count.alias("dark"), dark_sum.alias("mass"), best.alias("best")
            )

        levels = F.filter(
            sequence(lit(0), lit(WHITE)), lambda level: col(histogram)[level] > 0
        )
        initial_state = expr(
            "named_struct('dark', 0L, 'mass', 0L, 'best', named_struct('merit', 0D, 'lowest', 0))"
        )
        return aggregate(
            levels, initial_state, update_state, lambda state: -state["best"]["lowest"]
        )

    totals = struct(
        histogram_sum(histogram, "1").alias("n"),
        histogram_sum(histogram, "level").alias("mass"),
    )
    return bind_once(totals, find_threshold)


def map_intensity(mode: str, threshold: Column | int = WHITE // 2) -> Column:
    """Transform pixels by `binary` or `binary_inverted` thresholding, `truncate` at the threshold, or `invert`."""
    transforms = {
        "binary": lambda value: when(value > threshold, WHITE).otherwise(0),
        "binary_inverted": lambda value: when(value > threshold, 0).otherwise(WHITE),
        "truncate": lambda value: least(value, lit(threshold)),
        "invert": lambda value: WHITE - value,
    }
    return transform("pixels", transforms[mode]).cast("array<smallint>")


def with_foreground_box(images: DataFrame, threshold: int) -> DataFrame:
    """Add the count (`n_bright`) and bounding box of the pixels above the threshold in a greyscale image.

    The bounding box is `x_min`, `y_min`, `crop_width` and `crop_height`, all null if there are no bright pixels.
    """
    bright_indices = expr(
        f"filter(sequence(0, size(pixels) - 1), at -> pixels[at] > {threshold})"
    )
    foreground_df = with_column_evaluated_once(images, "_bright", bright_indices)
    foreground_df = with_column_evaluated_once(
        foreground_df, "_xs", expr("transform(_bright, at -> at % width)")
    )
    top, bottom = (f"int(array_{bound}(_bright) div width)" for bound in ("min", "max"))
    return foreground_df.selectExpr(
        *images.columns,
        "array_min(_xs) AS x_min",
        f"{top} AS y_min",
        "array_max(_xs) - array_min(_xs) + 1 AS crop_width",
        f"{bottom} - {top} + 1 AS crop_height",
        "bigint(size(_bright)) AS n_bright",
    )


def crop_pixels(
    x: str = "x_min",
    y: str = "y_min",
    width: str = "crop_width",
    height: str = "crop_height",
) -> Column:
    """Crop to the bounding box in the named columns, in row-major order. The box must lie within the image."""
    row_slice = (
        f"slice(pixels, (line * width + {x}) * channels + 1, {width} * channels)"
    )
    return expr(
        f"flatten(transform(sequence({y}, {y} + {height} - 1), line -> {row_slice}))"
    )


def _area_weights(input_size: int, output_size: int) -> np.ndarray:
    """Compute area-resampling weights for one axis: the fraction of each output pixel each input pixel covers."""
    edges = np.arange(output_size + 1) * input_size / output_size
    indices = np.arange(input_size)
    overlap = np.minimum(edges[1:, None], indices + 1) - np.maximum(
        edges[:-1, None], indices
    )
    return np.maximum(overlap, 0) * output_size / input_size


def _resize_by_area(
    width: pa.Array, height: pa.Array, channels: pa.Array, pixels: pa.Array, size: int
) -> np.ndarray:
    """Resize a batch in chunks to limit memory use, as matrix multiplication upcasts every value to a double."""
    indices_by_shape = defaultdict(list)
    for i, shape in enumerate(
        zip(height.to_pylist(), width.to_pylist(), channels.to_pylist())
    ):
        indices_by_shape[shape].append(i)
    resized = np.empty((len(pixels), size, size, 3))
    for shape, indices in indices_by_shape.items():
        y_weights = _area_weights(shape[0], size)
        x_weights = _area_weights(shape[1], size).T
        chunk_size = max(MAX_VALUES_PER_RESIZE // math.prod(shape), 1)
        for start in range(0, len(indices), chunk_size):
            chunk_indices = indices[start : start + chunk_size]
            planes = (
                pixels.take(chunk_indices)
                .flatten()
                .to_numpy()
                .reshape(-1, *shape)
                .transpose(0, 3, 1, 2)
            )
            resized[chunk_indices] = (y_weights @ planes @ x_weights).transpose(
                0, 2, 3, 1
            )
    return resized


def downsample_pixels(
    size: int, means: Sequence[float], stds: Sequence[float]
) -> Column:
    """Resize to `size` x `size` RGB by area averaging, scale to [0, 1], and standardise each channel.

    Greyscale is replicated across all three channels. The resize is two matrix multiplications, vectorised with
    NumPy over images of the same shape.
    """

    @arrow_udf("array<double>")
    def resize(
        width: pa.Array, height: pa.Array, channels: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        values = (
            (_resize_by_area(width, height, channels, pixels, size) / WHITE - means)
            / stds
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(pixels) + 1, dtype=np.int32) * size * size * 3, values
        )

    return resize(*IMAGE)


def augment_dataset(
    images: DataFrame, key: str, n_copies: int, seed: int, shift_divisor: int = 5
) -> DataFrame:
    """Replace each image with randomly augmented copies, numbered by `copy_no` and deterministic per seed and `key`.

    Each copy is flipped (`flip_x`, `flip_y`), rotated clockwise in 90-degree steps (`turns`), then translated right
    and down (`shift_x`, `shift_y`) by at most 1 / `shift_divisor` of its size, padding with the edge pixels.
    """

    def random_int(salt: str, upper_bound: Column | int) -> Column:
        return floor(
            deterministic_uniform(seed, key, "copy_no", lit(salt)) * upper_bound
        ).cast("int")

    copies_df = images.withColumn("copy_no", explode(lit(list(range(1, n_copies + 1)))))
    copies_df = copies_df.withColumns(
        {
            "flip_x": random_int("flip_x", 2) == 1,
            "flip_y": random_int("flip_y", 2) == 1,
            "turns": random_int("turns", 4),
        }
    )

    # A pixel's source index is its column offset plus its row offset, so only these two small arrays need
    # reordering. Rotating by 90 or 270 degrees swaps them.
    offsets_df = copies_df.selectExpr(
        "*",
        "sequence(0, (width - 1) * channels, channels) AS _x",
        "sequence(0, size(pixels) - 1, width * channels) AS _y",
    )
    xs = expr("if(flip_x <> (turns IN (2, 3)), reverse(_x), _x)")
    ys = expr("if(flip_y <> (turns IN (1, 2)), reverse(_y), _y)")
    preserves_axes = col("turns") % 2 == 0
    copies_df = offsets_df.withColumns(
        {
            "_x": when(preserves_axes, xs).otherwise(ys),
            "_y": when(preserves_axes, ys).otherwise(xs),
        }
    )
    for axis in "xy":
        max_shift = expr(f"size(_{axis}) div {shift_divisor}")
        copies_df = copies_df.withColumn(
            f"shift_{axis}",
            (random_int(f"shift_{axis}", 2 * max_shift + 1) - max_shift).cast("int"),
        )
        shifted = f"transform(_{axis}, (place, at) -> _{axis}[least(greatest(at - shift_{axis}, 0), size(_{axis}) - 1)])"
        copies_df = with_column_evaluated_once(
            copies_df, f"_from_{axis}", expr(shifted)
        )
    copies_df = with_column_evaluated_once(
        copies_df,
        "_values",
        expr("flatten(transform(_from_x, at -> sequence(at, at + channels - 1)))"),
    )
    pixels = expr(
        "flatten(transform(_from_y, line -> transform(_values, at -> pixels[line + at])))"
    )
    augmented_df = copies_df.withColumns(
        {"width": F.size("_from_x"), "height": F.size("_from_y"), "pixels": pixels}
    )
    return augmented_df.drop("_x", "_y", "_from_x", "_from_y", "_values")
