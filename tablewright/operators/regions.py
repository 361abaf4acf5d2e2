"""Connected-component labelling of bright regions in greyscale images.

Each task run-length encodes the bright pixels of every image row and labels connected runs, vectorised over a batch
of images. Spark then aggregates the runs of each region into its pixel count, bounding box and convex hull area.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

PIXELS_PER_BATCH = 1 << 22
_RUN_COLUMNS = ("region_no", "y", "x_min", "x_max")


def _find_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its component, using hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _label_runs(
    bright_mask: np.ndarray, widths: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the image index and `_RUN_COLUMNS` of each run, given the concatenated pixel masks of several images."""
    pixel_idx = np.flatnonzero(bright_mask)
    image_offsets = np.cumsum(sizes) - sizes
    image_idx = image_offsets.searchsorted(pixel_idx, "right") - 1
    y, x = np.divmod(pixel_idx - image_offsets[image_idx], widths[image_idx])
    # Pad each image with a background border so that runs cannot wrap across rows or connect to another image.
    strides = widths + 2
    padded_sizes = strides * (sizes // widths + 2)
    padded_idx = (
        (np.cumsum(padded_sizes) - padded_sizes)[image_idx]
        + (y + 1) * strides[image_idx]
        + x
        + 1
    )
    is_start = np.diff(padded_idx, prepend=-1) != 1
    is_end = np.diff(padded_idx, append=-1) != 1
    image_idx = image_idx[is_start]
    y = y[is_start]
    run_starts = padded_idx[is_start]
    run_ends = padded_idx[is_end]

    first_neighbour = run_ends.searchsorted(run_starts - strides[image_idx] - 1)
    n_neighbours = (
        run_starts.searchsorted(run_ends - strides[image_idx] + 1, "right")
        - first_neighbour
    )
    lower_runs = np.repeat(np.arange(len(run_starts)), n_neighbours)
    upper_runs = (
        np.arange(len(lower_runs))
        + (first_neighbour - np.cumsum(n_neighbours) + n_neighbours)[lower_runs]
    )
    roots = _find_connected_components(len(run_starts), upper_runs, lower_runs)
    labels = np.cumsum(roots == np.arange(len(roots)))
    return (
        image_idx,
        labels[roots] - labels[image_idx.searchsorted(image_idx)] + 1,
        y,
        x[is_start],
        x[is_end],
    )


def _extract_runs(
    images: DataFrame, id_cols: Sequence[str], threshold: int
) -> DataFrame:
    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["pixels"]).to_numpy().astype(np.int64)
            _, chunk_starts = np.unique(
                np.cumsum(sizes) // PIXELS_PER_BATCH, return_index=True
            )
            for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(sizes)]):
                chunk = batch.slice(start, stop - start)
                mask = chunk["pixels"].flatten().to_numpy() > threshold
                image_idx, *runs = _label_runs(
                    mask, chunk["width"].to_numpy().astype(np.int64), sizes[start:stop]
                )
                columns = [
                    *chunk.select(id_cols).take(image_idx).columns,
                    *(arr.astype(np.int32) for arr in runs),
                ]
                yield pa.record_batch(columns, names=[*id_cols, *_RUN_COLUMNS])

    schema = images.select(
        *id_cols, *[lit(None).cast("int").alias(name) for name in _RUN_COLUMNS]
    ).schema
    return images.select(*id_cols, "width", "pixels").mapInArrow(label_batches, schema)


def _area_under_envelope(points: str) -> str:
    """Build SQL for the area under the upper concave envelope of the points `(y, x)`, which must be sorted by y."""
    prev = "get(chain, i - 1)"
    is_hull_vertex = f"i = 0 OR (b.x - {prev}.x) * (c.y - {prev}.y) > (c.x - {prev}.x) * (b.y - {prev}.y)"
    trapezoids = f"transform(chain, (b, i) -> if(i = 0, 0L, (b.y - {prev}.y) * (b.x + {prev}.x)))"
    return f"""aggregate(
        {points},
        CAST(array() AS array<struct<y bigint, x bigint>>),
        (chain, c) -> filter(chain, (b, i) -> {is_hull_vertex}) || array(c),
        chain -> aggregate({trapezoids}, 0L, (area, strip) -> area + strip) / 2)"""


def find_bright_regions(
    images: DataFrame, id_cols: Sequence[str], threshold: int
) -> DataFrame:
    """Find the 8-connected regions of pixels above the threshold, with their bounding box and convex hull area.

    `id_cols` uniquely identify an image, and `region_no` numbers its regions in raster order of their first pixel.
    """
    scanlines_df = (
        _extract_runs(images, list(id_cols), threshold)
        .groupBy(*id_cols, "region_no", "y")
        .agg(
            expr("sum(x_max - x_min + 1) AS n_pixels"),
            F.min("x_min").alias("x_min"),
            F.max("x_max").alias("x_max"),
        )
    )
    regions_df = scanlines_df.groupBy(*id_cols, "region_no").agg(
        F.sum("n_pixels").alias("n_pixels"),
        F.min("x_min").alias("x_min"),
        F.min("y").alias("y_min"),
        F.max("x_max").alias("x_max"),
        F.max("y").alias("y_max"),
        expr(
            "sort_array(collect_list(struct(bigint(y) AS y, bigint(x_max) AS x))) AS _right"
        ),
        expr(
            "sort_array(collect_list(struct(bigint(y) AS y, bigint(-x_min) AS x))) AS _left"
        ),
    )
    area = expr(f"{_area_under_envelope('_right')} + {_area_under_envelope('_left')}")
    return regions_df.withColumn("hull_area", area).drop("_right", "_left")
