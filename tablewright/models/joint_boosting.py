"""Gradient-boosted trees for multiple targets, trained in shared passes over a large table.

MLlib bins and caches the features again for every fit, and scans them once per fit, tree and level. This module bins
them once and sums the histograms of all fits in one aggregation per level. Thresholds, splits and early stopping match
`GBTRegressor`, and so do the resulting models, except that ties between splits go to the first feature.
"""

import json
import pickle
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.runtime import create_local_df, map_concurrently, get_shared_dir

THRESHOLD_SAMPLE_ROWS = 10_000
TREES_PER_CHECKPOINT = 25
GAIN_TOLERANCE = 1e-10

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# (stage, target), where stage is `trial` or `final`.
FitKey = tuple[str, str]
# Nodes by ID: the root is 1, and the children of n are 2n and 2n + 1. Each node stores its row count (`rows`) and label
# sum (`total`). Split nodes add `feature`, the last left `bin` and `gain`; finalised nodes add the sum of squared
# labels (`squares`).
Tree = dict[int, dict]
# A batch of rows with `bins` per feature and `labels` per fit. Training blocks also hold the `_to_sparse_bins` output.
Block = dict


def _find_bin_edges(sample: np.ndarray, expected_rows: float, bins: int) -> np.ndarray:
    """Find midpoints that split a feature into roughly equal-frequency bins, zero-padding the sample to `expected_rows`."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-9:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edge_indices = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = expected_rows / bins
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            edge_indices.append(idx)
            target_count += expected_rows / bins
    return midpoints[edge_indices]


def _compute_thresholds(features: DataFrame, bins: int, seed: int) -> list[np.ndarray]:
    """Compute split thresholds per feature from the roughly `THRESHOLD_SAMPLE_ROWS` rows MLlib samples for this seed."""
    spark = features.sparkSession
    row_count = features.count()
    fraction = min(max(bins * bins, THRESHOLD_SAMPLE_ROWS) / row_count, 1.0)
    # Sample in the JVM: Python's samplers would select different rows, so the model would no longer match MLlib's.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = features._jdf.javaRDD().sample(False, fraction, sample_seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, features._jdf.schema()), spark
    )
    values = _to_matrix(
        sample.select(vector_to_array(*sample.columns)).toArrow()[0].combine_chunks()
    )
    return [
        _find_bin_edges(column, fraction * row_count, min(bins, row_count))
        for column in values.T
    ]


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _histogram_offsets(thresholds: list[np.ndarray]) -> np.ndarray:
    """Return each feature's start offset in the flattened histogram, followed by the total length."""
    return np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])


def _to_sparse_bins(bins: np.ndarray, starts: np.ndarray) -> dict:
    """Encode each row as histogram indices (`cells`), omitting each feature's most frequent bin (`usual`).

    Most values of indicator features then need no storage or processing.
    """
    mode_bins = np.array([np.bincount(feature_bins).argmax() for feature_bins in bins])
    cells = bins + starts[:-1, None].astype(np.min_scalar_type(starts[-1]))
    cells[bins == mode_bins[:, None]] = starts[-1]
    max_row_width = (cells < starts[-1]).sum(axis=0).max()
    return {
        "cells": np.sort(cells.T.copy())[:, :max_row_width].copy(),
        "usual": mode_bins + starts[:-1],
        "starts": starts,
    }


def _bin_batches(
    thresholds: Mapping[str, list],
    spreads: Mapping[str, float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin each batch into pickled blocks: trial training rows, trial validation rows, and all rows for the final fit."""
    for batch in filter(len, batches):
        values = _to_matrix(batch["_features"]).T.copy()
        targets = {
            name: batch[name].to_numpy(zero_copy_only=False).astype(float)
            for name in spreads
        }
        if not all(np.isfinite(column).all() for column in (values, *targets.values())):
            raise ValueError("Features and targets must be finite numbers.")
        train_mask, validation_mask = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("_trains", "_validates")
        )
        for stage, mask in (
            ("trial", train_mask),
            ("trial", validation_mask),
            ("final", np.ones(len(batch), bool)),
        ):
            if not mask.any():
                continue
            stage_thresholds = thresholds[stage]
            bins = [
                np.searchsorted(edges, column[mask])
                for edges, column in zip(stage_thresholds, values)
            ]
            scales = spreads if stage == "trial" else dict.fromkeys(spreads, 1)
            block = {
                "bins": np.array(
                    bins, np.min_scalar_type(max(map(len, stage_thresholds)))
                ),
                "labels": {
                    (stage, name): column[mask] / scales[name]
                    for name, column in targets.items()
                },
            }
            if mask is not validation_mask:
                block |= _to_sparse_bins(
                    block["bins"], _histogram_offsets(stage_thresholds)
                )
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _iter_leaf_masks(tree: Tree, bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node ID and row mask of each leaf."""
    stack = [(1, np.ones(bins.shape[1], bool))]
    while stack:
        node_id, mask = stack.pop()
        if "feature" in tree[node_id]:
            left_mask = mask & (bins[tree[node_id]["feature"]] <= tree[node_id]["bin"])
            stack += [(2 * node_id, left_mask), (2 * node_id + 1, mask ^ left_mask)]
        else:
            yield node_id, mask


def _build_histogram(block: Block, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the row count and label sum per feature and bin for the row indices in `rows`."""
    cells, labels, starts = (
        block["cells"].take(rows, axis=0),
        labels.take(rows),
        block["starts"],
    )
    flat_cells = cells.ravel().astype(np.intp)
    histogram = np.array(
        [
            np.bincount(flat_cells, weights, starts[-1] + 1)[:-1]
            for weights in (None, labels.repeat(cells.shape[1]))
        ],
        float,
    )
    histogram[:, block["usual"]] = [[len(rows)], [labels.sum()]] - np.add.reduceat(
        histogram, starts[:-1], axis=1
    )
    return histogram


def _compute_block_stats(
    trees: Mapping[FitKey, Tree], wanted: set, block: Block
) -> Iterator[tuple]:
    """Yield the block's statistics from the previous iteration, then its histograms for the leaves in `wanted`."""
    yield from block.get("notes", ())
    if "cells" not in block:
        return
    for fit in trees.keys() & block["labels"].keys():
        for node_id, mask in _iter_leaf_masks(trees[fit], block["bins"]):
            if (fit, node_id) in wanted and mask.any():
                yield (fit, node_id), _build_histogram(
                    block, block["labels"][fit], np.flatnonzero(mask)
                )


def _update_residuals(
    trees: Mapping[FitKey, Tree], rate: float | None, block: Block
) -> Block:
    """Return the block with pseudo-residuals (twice the remaining error) as the labels for the next iteration.

    `rate` is the learning rate, or None for the first trees.
    """
    labels, stats = {}, []
    for fit in trees.keys() & block["labels"].keys():
        tree = trees[fit]
        prev_labels = block["labels"][fit]
        predictions = np.empty(len(prev_labels))
        for node_id, mask in _iter_leaf_masks(tree, block["bins"]):
            rows = np.flatnonzero(mask)
            predictions[rows] = tree[node_id]["total"] / tree[node_id]["rows"]
            if fit[0] == "final":
                stats.append(
                    (
                        (fit, "squares", node_id),
                        float(np.square(prev_labels[rows]).sum()),
                    )
                )
        labels[fit] = (
            2 * (prev_labels - predictions)
            if rate is None
            else prev_labels - 2 * rate * predictions
        )
        if "cells" not in block:
            stats.append(
                (
                    (fit, "error"),
                    np.array([np.square(labels[fit] / 2).sum(), len(prev_labels)]),
                )
            )
    return block | {"labels": labels, "notes": stats}


def _split_leaf(
    tree: Tree, at: int, histogram: np.ndarray, starts: np.ndarray, min_rows: int
) -> bool:
    """Split leaf `at` in place to maximise variance reduction. Return False if no valid split reduces the variance."""
    row_count = tree[at]["rows"]
    label_sum = tree[at]["total"]
    left_count, left_sum = np.hstack(
        [
            feature_hist.cumsum(axis=1)
            for feature_hist in np.split(histogram, starts[1:-1], axis=1)
        ]
    )
    right_count = row_count - left_count
    right_sum = label_sum - left_sum
    mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    gains = np.where(
        np.minimum(left_count, right_count) >= min_rows,
        left_count * right_count * (mean_diff / row_count) ** 2,
        0,
    )
    if gains.max() < np.finfo(float).eps:
        return False
    best = int(np.argmax(gains >= gains.max() * (1 - GAIN_TOLERANCE)))
    feature = int(np.searchsorted(starts, best, "right")) - 1
    tree[at] |= {
        "feature": feature,
        "bin": best - int(starts[feature]),
        "gain": float(gains[best]),
    }
    tree[2 * at] = {"rows": float(left_count[best]), "total": float(left_sum[best])}
    tree[2 * at + 1] = {
        "rows": float(right_count[best]),
        "total": float(right_sum[best]),
    }
    return True


def _aggregate_stats(blocks: RDD, trees: Mapping[FitKey, Tree], wanted: set) -> dict:
    num_partitions = -(-blocks.getNumPartitions() // 8)
    return (
        blocks.flatMap(partial(_compute_block_stats, trees, wanted))
        .reduceByKey(add, num_partitions)
        .collectAsMap()
    )


def _grow_trees(
    blocks: RDD,
    root_histograms: Mapping[FitKey, np.ndarray],
    starts: Mapping,
    estimator: GBTRegressor,
) -> dict[FitKey, Tree]:
    """Grow one tree per fit, level by level.

    Only the smaller child of each split is aggregated; its sibling is derived by histogram subtraction.
    """
    trees = {}
    for fit, histogram in root_histograms.items():
        row_count, label_sum = histogram[:, : starts[fit[0]][1]].sum(axis=1).tolist()
        trees[fit] = {1: {"rows": row_count, "total": label_sum}}
    level_histograms, min_rows = {
        (fit, 1): histogram for fit, histogram in root_histograms.items()
    }, estimator.getMinInstancesPerNode()
    for remaining_depth in reversed(range(estimator.getMaxDepth())):
        smaller_children = {
            (
                fit,
                min(
                    2 * node_id,
                    2 * node_id + 1,
                    key=lambda child: trees[fit][child]["rows"],
                ),
            )
            for (fit, node_id), histogram in level_histograms.items()
            if _split_leaf(trees[fit], node_id, histogram, starts[fit[0]], min_rows)
        }
        if not (smaller_children and remaining_depth):
            break
        stats = _aggregate_stats(blocks, trees, smaller_children)
        sibling_histograms = {
            (fit, node_id ^ 1): level_histograms[fit, node_id // 2]
            - stats[fit, node_id]
            for fit, node_id in smaller_children
        }
        level_histograms = sibling_histograms | {
            leaf: stats[leaf] for leaf in smaller_children
        }
    return trees


def _boost(
    blocks: RDD, targets: list[str], starts: Mapping, estimator: GBTRegressor
) -> dict[str, list[Tree]]:
    """Return each target's final trees, trained alongside the trial fit until its validation error stops improving."""
    ensembles = {target: [] for target in targets}
    best_errors = dict.fromkeys(targets, np.inf)
    active_fits, trees, prev_blocks = (
        [(stage, target) for stage in starts for target in targets],
        {},
        None,
    )
    try:
        for iteration in count():
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if iteration and iteration % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            stats = _aggregate_stats(
                blocks,
                dict.fromkeys(active_fits, {1: {}}),
                {(fit, 1) for fit in active_fits},
            )
            if prev_blocks:
                prev_blocks.unpersist()
                prev_blocks = None
            for target in [target for stage, target in trees if stage == "final"]:
                error = np.divide(*stats[("trial", target), "error"])
                if (
                    best_errors[target] - error
                    < estimator.getValidationTol() * max(error, 0.01)
                    or error == best_errors[target]
                ):
                    active_fits = [fit for fit in active_fits if fit[1] != target]
                    continue
                tree, best_errors[target] = trees["final", target], error
                for node_id, node in sorted(tree.items(), reverse=True):
                    child_squares = [
                        tree[child]["squares"]
                        for child in (2 * node_id, 2 * node_id + 1)
                        if child in tree
                    ]
                    node["squares"] = (
                        sum(child_squares)
                        if child_squares
                        else stats[("final", target), "squares", node_id]
                    )
                ensembles[target].append(tree)
            if not active_fits or iteration == estimator.getMaxIter():
                return ensembles
            trees = _grow_trees(
                blocks, {fit: stats[fit, 1] for fit in active_fits}, starts, estimator
            )
            prev_blocks, blocks = blocks, blocks.map(
                partial(
                    _update_residuals,
                    trees,
                    estimator.getStepSize() if iteration else None,
                )
            )
    finally:
        for cached in filter(None, (prev_blocks, blocks)):
            cached.unpersist()


def _node_rows(tree: Tree, thresholds: list[np.ndarray]) -> Iterator[tuple]:
    mllib_ids = {node_id: idx for idx, node_id in enumerate(sorted(tree))}
    for node_id, node in tree.items():
        row_count, label_sum, sum_squares = stats = [
            node[name] for name in ("rows", "total", "squares")
        ]
        split = (
            (node["feature"], [thresholds[node["feature"]][node["bin"]]], -1)
            if "feature" in node
            else (-1, [], -1)
        )
        mean = label_sum / row_count
        variance = (sum_squares - label_sum * label_sum / row_count) / row_count
        children = mllib_ids.get(2 * node_id, -1), mllib_ids.get(2 * node_id + 1, -1)
        yield mllib_ids[node_id], mean, variance, stats, int(row_count), node.get(
            "gain", -1.0
        ), *children, split


def _to_mllib_model(
    spark: SparkSession, trees: list[Tree], thresholds: list, estimator: GBTRegressor
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model by writing them in MLlib's persistence format and loading the result."""
    path = f"{get_shared_dir(spark)}/trees-{uuid.uuid4().hex}"

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        version = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            identity | version | {"paramMap": params, "defaultParamMap": {}} | sizes
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(thresholds), numTrees=len(trees)
    )
    weights = [1.0] + [estimator.getStepSize()] * (len(trees) - 1)
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _node_rows(tree, thresholds)
    ]
    create_local_df(spark, [(model_metadata,)], "value string").write.text(
        f"{path}/metadata"
    )
    create_local_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_local_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)


def fit_multi_target(
    examples: DataFrame,
    spreads: Mapping[str, float],
    estimator: GBTRegressor,
    use_holdout: bool,
) -> list[GBTRegressionModel]:
    """Fit one model per target in `spreads` on all `examples`, choosing the tree count by early stopping on a trial fit.

    The trial fit divides each target by its spread. With `use_holdout`, it validates on the rows marked `validates` and
    trains on the rest; otherwise it uses all rows for both.
    """
    spark = examples.sparkSession
    is_train, is_validation = (
        col("validates").eqNullSafe(value) if use_holdout else lit(True)
        for value in (False, True)
    )
    stages = {
        "trial": examples.filter(is_train).select("_features"),
        "final": examples.select("_features"),
    }
    compute_thresholds = partial(
        _compute_thresholds, bins=estimator.getMaxBins(), seed=estimator.getSeed()
    )
    thresholds = dict(
        zip(stages, map_concurrently(spark, compute_thresholds, stages.values()))
    )
    columns = {
        "_features": vector_to_array("_features"),
        "_trains": is_train,
        "_validates": is_validation,
    }
    serialized_blocks = examples.withColumns(columns).mapInArrow(
        partial(_bin_batches, thresholds, spreads), "block binary"
    )
    starts = {
        stage: _histogram_offsets(stage_thresholds)
        for stage, stage_thresholds in thresholds.items()
    }
    ensembles = _boost(
        serialized_blocks.rdd.map(lambda row: pickle.loads(row.block)),
        list(spreads),
        starts,
        estimator,
    )
    return map_concurrently(
        spark,
        lambda trees: _to_mllib_model(spark, trees, thresholds["final"], estimator),
        ensembles.values(),
    )
