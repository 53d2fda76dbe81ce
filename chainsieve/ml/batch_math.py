"""NumPy routines that run on executors over Arrow batches of features."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    list_array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute ``exp(-gamma * distance**2)`` for each point and landmark, returning 0 where the distance overflows."""
    with np.errstate(over="ignore", invalid="ignore"):
        squared_distances = (
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ landmarks.T
            + (landmarks**2).sum(axis=1)
        )
    return np.nan_to_num(np.exp(-gamma * np.maximum(squared_distances, 0)), copy=False)


def compute_fraud_probability(
    leaf_indices: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Compute the fraud probability for each point and forest.

    ``leaf_indices`` holds each point's leaf in each tree. ``votes`` is indexed by leaf, forest and label.
    """
    class_votes = sum(votes[tree_leaves] for tree_leaves in leaf_indices.T)
    totals = class_votes.sum(axis=2)
    return class_votes[:, :, 1:].sum(axis=2) / np.where(totals > 0, totals, 1)


def expected_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return (
        2 * float(np.sum(1 / np.arange(1, size))) - 2 * (size - 1) / size
        if size
        else 0.0
    )


def build_isolation_tree(
    sample: np.ndarray, height: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree from random splits, stored as a complete binary tree in heap order.

    ``columns`` and ``cuts`` hold each internal node's split feature and threshold, and ``depths`` holds
    each leaf's path length. A node that cannot be split sends all points to its left child.
    """
    num_internal = 2**height - 1
    split_features = np.zeros(num_internal, dtype=np.int64)
    thresholds = np.full(num_internal, np.inf)
    nodes = [(sample, 0)]
    for node in range(num_internal):
        points, depth = nodes[node]
        candidate_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if len(candidate_features):
            split_features[node] = rng.choice(candidate_features)
            thresholds[node] = rng.uniform(
                points[:, split_features[node]].min(),
                points[:, split_features[node]].max(),
            )
            depth += 1
        right_mask = points[:, split_features[node]] > thresholds[node]
        nodes += [(points[~right_mask], depth), (points[right_mask], depth)]
    depths = np.array(
        [
            depth + expected_path_length(len(points))
            for points, depth in nodes[num_internal:]
        ]
    )
    return {"columns": split_features, "cuts": thresholds, "depths": depths}


def mean_path_length(
    points: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    depths: np.ndarray,
) -> np.ndarray:
    """Return each point's mean path length across trees, given as three matrices with one row per tree."""
    num_internal = split_features.shape[1]
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for tree_features, tree_thresholds, tree_depths in zip(
        split_features, thresholds, depths, strict=True
    ):
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    flat_values[row_offsets + tree_features[node]]
                    > tree_thresholds[node]
                )
            )
        total += tree_depths[node - num_internal]
    return total / len(depths)
