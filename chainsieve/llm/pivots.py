"""Pivot selection and shared logic for cosine similarity indexes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from chainsieve.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from chainsieve.llm.frames import uniform
from chainsieve.llm.linking import ComparisonCell

MIN_PIVOTS, MAX_PIVOTS = 128, 1 << 14
MAX_DIMENSIONS = 100
# Number of additional vectors sampled to evaluate an index.
PROBES = 1_024
QUANTIZATION_SCALE = 2048
_COMPARISON_BATCH_SIZE = 256


class Sample(NamedTuple):
    """Unit vectors of the same dimension, one per row: well-separated pivots and held-out probes."""

    pivots: np.ndarray
    probes: np.ndarray

    def filled_up(self) -> "Sample":
        """Pad the sample with random unit vectors if the table was too small or homogeneous to supply enough."""
        rng = np.random.default_rng(0)

        def pad_vectors(min_count: int, vectors: np.ndarray) -> np.ndarray:
            return np.vstack(
                [
                    vectors,
                    normalize_vectors(
                        rng.normal(
                            size=(max(min_count - len(vectors), 0), vectors.shape[1])
                        )
                    ),
                ]
            )

        return Sample(
            pad_vectors(MIN_PIVOTS, self.pivots), pad_vectors(PROBES, self.probes)
        )


@dataclass(frozen=True)
class CosineIndex:
    """Base cosine similarity index that uses packed vector components as descriptions."""

    # Pivots keyed by dimension, quantized with ``quantize_vectors``.
    pivots: dict[int, np.ndarray]
    threshold: float
    # Descriptions keep the input precision because they are shuffled. Cosines are always computed as doubles.
    precision: type[np.floating]

    def describe(self, vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().fill_null(0).to_numpy()
        return pack(
            vectors.flatten().to_numpy().astype(self.precision),
            lengths_to_offsets(dimensions),
        )

    def all_links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = normalize_vectors(
            unpack(cell.descriptions, self.precision)[0].reshape(len(cell.nodes), -1)
        )
        cosines = unit_vectors[cell.left] @ unit_vectors[cell.right].T
        rows, columns = np.nonzero(
            (cosines >= self.threshold) & (cell.left[:, None] < cell.right)
        )
        return cell.left[rows], cell.right[columns]

    def by_dimension(
        self, descriptions: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices, unit vectors and pivots for each vector dimension."""
        values, offsets = unpack(descriptions, self.precision)
        dimensions = np.diff(offsets)
        for dimension in set(dimensions.tolist()) - {0}:
            row_indices = np.flatnonzero(dimensions == dimension)
            vectors = values[
                concat_ranges(offsets[row_indices], dimensions[row_indices])
            ].reshape(-1, dimension)
            yield row_indices, normalize_vectors(vectors), self.pivots[dimension]

    @staticmethod
    def memberships(cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's posting lists as zero-based indices, and a boolean node-by-list membership matrix."""
        list_ids, list_indices = np.unique(cell.lists, return_inverse=True)
        is_member = np.zeros((len(cell.nodes), len(list_ids)), bool)
        np.put_along_axis(is_member, list_indices, True, axis=1)
        return list_indices, is_member


def draw_samples(
    vectors: DataFrame, requested_pivots: int | None, threshold: float
) -> dict[int, Sample]:
    """Sample pivots and probes for each dimension from the distinct ``vector`` values with the lowest hashes."""
    if not 0 < (requested_pivots or 1) <= 1 << 16:
        raise ValueError("There can be 1 to 65,536 pivots")
    counts = vectors.groupBy(size("vector")).count().limit(MAX_DIMENSIONS + 1).collect()
    if len(counts) > MAX_DIMENSIONS:
        raise ValueError(
            f"The vectors have more than {MAX_DIMENSIONS} different dimensions"
        )
    samples, sample_key = {}, uniform(col("vector"))
    for dimension, count in counts:
        pivot_count = requested_pivots or min(
            max(8 * math.isqrt(count), MIN_PIVOTS), MAX_PIVOTS
        )
        prefiltered_df = vectors.filter(
            (size("vector") == dimension)
            & (sample_key < 2 * (pivot_count + PROBES) / count)
        )
        sample_table = (
            prefiltered_df.distinct()
            .orderBy(sample_key)
            .limit(pivot_count + PROBES)
            .toArrow()
        )
        unit_vectors = normalize_vectors(
            sample_table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimension)
        )
        candidates, probes = np.split(unit_vectors, [pivot_count])
        samples[dimension] = Sample(
            _select_separated_vectors(candidates, threshold), probes
        )
    return samples


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    values = vectors.astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def quantize_vectors(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize unit vectors to integer values small enough that their dot products are exact in float32.

    This makes a vector's nearest pivots deterministic across batches and machines.
    """
    return np.rint(unit_vectors * QUANTIZATION_SCALE).astype(np.float32)


def _select_separated_vectors(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Keep vectors more than twice the link distance from all earlier ones, as noise would decide how closer pivots rank."""
    max_similarity = 1 - 5 * (1 - threshold)
    is_separated = np.ones(len(unit_vectors), bool)
    for start in range(0, len(unit_vectors), _COMPARISON_BATCH_SIZE):
        end = start + _COMPARISON_BATCH_SIZE
        is_separated[start:end] = ~np.tril(
            unit_vectors[start:end] @ unit_vectors[:end].T >= max_similarity, start - 1
        ).any(axis=1)
    return unit_vectors[is_separated]
