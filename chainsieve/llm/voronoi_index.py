"""An exact cosine similarity index, for when full recall matters more than speed.

A vector's nearest pivot is its *primary* pivot. If two matching vectors have different primary pivots, the hyperplane
bisecting those pivots separates them, and one vector is within half the pair's distance of it. Each vector is therefore
indexed under every pivot whose bisector with its primary pivot is within half the maximum match distance. This
guarantees that every matching pair appears in the inverted list of one of its two primary pivots.

More bisectors fall within range as the dimension grows. When the index would save no comparisons, all vectors share a
single list.
"""

import math

import numpy as np
import pyarrow as pa

from chainsieve.llm.linking import ComparisonCell
from chainsieve.llm.pivots import (
    QUANTIZATION_SCALE,
    CosineIndex,
    Sample,
    quantize_vectors,
)


class VoronoiIndex(CosineIndex):
    @classmethod
    def fit(
        cls, samples: dict[int, Sample], threshold: float, precision: type
    ) -> "VoronoiIndex":
        return cls(
            {
                dimension: _select_pivots(sample, threshold)
                for dimension, sample in samples.items()
            },
            threshold,
            precision,
        )

    def lists(self, vectors: pa.Array) -> pa.Array:
        lists = [[]] * len(vectors)
        for rows, directions, pivots in self.by_dimension(vectors):
            for row, pivot_ids in zip(
                rows,
                _find_candidate_pivots(directions, pivots, self.threshold),
                strict=True,
            ):
                lists[row] = pivot_ids
        return pa.array(lists, pa.list_(pa.int64()))

    def links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs owned by this cell.

        The lower node's primary list owns a pair if it contains both nodes; otherwise the higher node's does.
        """
        first, second = self.all_links(cell)
        list_idx, is_member = self.memberships(cell)
        lower = np.where(cell.nodes[first] < cell.nodes[second], first, second)
        higher = first + second - lower
        is_owned = cell.in_charge[
            np.where(is_member[higher, list_idx[lower, 0]], lower, higher), 0
        ]
        return first[is_owned], second[is_owned]


def _find_candidate_pivots(
    directions: np.ndarray, pivots: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Return each unit vector's primary pivot and the pivots whose bisector with it is in range, nearest first."""
    # Half the maximum match distance, with a margin for the quantization error of both vectors.
    radius = (
        QUANTIZATION_SCALE * math.sqrt(2 - 2 * threshold)
        + math.sqrt(pivots.shape[1])
        + 1
    ) / 2
    products = quantize_vectors(directions) @ pivots.T
    primary_ids = products.argmax(axis=1)
    squared_norms = (pivots * pivots).sum(axis=1)
    score_gaps = products.max(axis=1, keepdims=True) - products
    pivot_distances = np.sqrt(
        squared_norms[primary_ids, None]
        + squared_norms
        - 2 * (pivots[primary_ids] @ pivots.T)
    )
    candidates = map(np.flatnonzero, score_gaps <= radius * pivot_distances)
    return [
        ids[gaps[ids].argsort(kind="stable")]
        for ids, gaps in zip(candidates, score_gaps, strict=True)
    ]


def _select_pivots(sample: Sample, threshold: float) -> np.ndarray:
    """Return the sample's pivots, or a single pivot if they would not reduce the number of candidate pairs."""
    pivots = quantize_vectors(sample.pivots)
    num_probes = len(sample.probes)
    if num_probes:
        list_sizes = np.bincount(
            np.concatenate(_find_candidate_pivots(sample.probes, pivots, threshold))
        )
        if list_sizes @ (list_sizes - 1) < num_probes * (num_probes - 1):
            return pivots
    return quantize_vectors(np.eye(1, pivots.shape[1]))
