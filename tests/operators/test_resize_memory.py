"""Tests for peak memory usage when resizing a batch of images."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tablewright.operators import pixels


def test_resize_peak_memory_is_below_input_batch_size():
    levels = np.arange(1_000, dtype=np.int16) % 256
    images = pa.ListArray.from_arrays(
        np.arange(1_001, dtype=np.int32) * 64 * 64, levels.repeat(64 * 64)
    )
    side_lengths = pa.array([64] * 1_000)
    channels = pa.array([1] * 1_000)
    tracemalloc.start()
    try:
        resized = pixels._resize_by_area(
            side_lengths, side_lengths, channels, images, 2
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        np.allclose(resized, levels[:, None, None, None]) and peak_bytes < images.nbytes
    )
