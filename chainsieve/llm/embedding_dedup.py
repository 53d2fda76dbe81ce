"""Near-duplicate embedding detection with a pivot-permutation index (based on Tellez, Chávez and Navarro, 2013).

A vector's *signature* is the ordered list of its nearest *pivots*, so similar vectors have similar signatures. Each
vector is added to one inverted list per pair of its top few pivots. Keying by pairs keeps the lists short even with
many millions of vectors. Vectors in the same list with enough signature overlap become candidate pairs. Full vectors
are fetched only for candidates, which are linked if their cosine similarity meets the threshold.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, lit, size, struct, when
from pyspark.sql.types import FloatType

from chainsieve.llm.arrays import lengths_to_offsets, pack, unpack
from chainsieve.llm.frames import all_finite, quoted_col
from chainsieve.llm.linking import (
    TILE_NODES,
    ComparisonCell,
    DuplicateClasses,
    link_duplicates,
)
from chainsieve.llm.pivots import (
    CosineIndex,
    Sample,
    normalize_vectors,
    draw_samples,
    quantize_vectors,
)
from chainsieve.llm.voronoi_index import VoronoiIndex

SIGNATURE_PIVOTS = 24
MAX_LISTED_PIVOTS = 16


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    *,
    recall: float = 0.995,
    exact: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int | None = None,
    tile_nodes: int = TILE_NODES,
) -> DuplicateClasses:
    """Link vectors with a cosine similarity of at least ``threshold``, optionally grouped by the ``within`` column.

    Every link meets the threshold in double precision. The index is tuned on a sample to achieve ``recall`` for pairs
    exactly at the threshold, and higher recall for closer pairs. A threshold too low for that raises ``ValueError``.
    With ``exact``, all links are found at any threshold, which in high dimensions requires comparing all pairs in a
    group. The sample has ``pivots`` vectors, by default ``8 * sqrt(row count)``, capped at ``MAX_PIVOTS``.

    A row is never linked if its ``within`` value is null, or if its vector is null, empty or zero or has a null or
    non-finite component. Vectors of different dimensions are never linked, and identical vectors always are. Empty
    input yields no duplicate classes.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1):
        raise ValueError("Give a cosine as threshold, and a share as recall")
    vector = quoted_col(vector_column)
    group = lit(0) if within is None else quoted_col(within)
    is_valid = all_finite(vector) & exists(vector, lambda x: x != 0) & group.isNotNull()
    valid_vector = when(is_valid, vector)
    samples = draw_samples(
        df.filter(is_valid).select(vector.alias("vector")), pivots, threshold
    )
    precision = (
        np.float32
        if df.select(vector).schema[0].dataType.elementType == FloatType()
        else np.float64
    )
    if exact:
        index = VoronoiIndex.fit(samples, threshold, precision)
    else:
        index = PermutationIndex.fit(samples, threshold, precision, recall)
    blocking_key = struct(group.alias("group"), size(valid_vector).alias("dimension"))
    return link_duplicates(
        df, quoted_col(id_column), valid_vector, blocking_key, index, tile_nodes
    )


class PivotSettings(NamedTuple):
    """The number of top pivots used to index a vector, and the minimum signature overlap for a candidate pair."""

    listed: int
    min_shared: int


@dataclass(frozen=True)
class PermutationIndex(CosineIndex):
    tuning: PivotSettings

    @classmethod
    def fit(
        cls,
        samples: dict[int, Sample],
        threshold: float,
        precision: type,
        recall: float,
    ) -> "PermutationIndex":
        padded = {dim: sample.filled_up() for dim, sample in samples.items()}
        settings = [
            _tune_pivot_settings(sample, threshold, recall)
            for sample in padded.values()
        ] or [PivotSettings(2, 0)]
        tuning = PivotSettings(
            max(s.listed for s in settings), min(s.min_shared for s in settings)
        )
        return cls(
            {dim: quantize_vectors(sample.pivots) for dim, sample in padded.items()},
            threshold,
            precision,
            tuning,
        )

    def signatures(self, vectors: pa.Array) -> pa.Array:
        nearest = np.zeros((len(vectors), SIGNATURE_PIVOTS), np.uint16)
        lengths = np.zeros(len(vectors), int)
        for rows, unit_vectors, pivots in self.by_dimension(vectors):
            nearest[rows], lengths[rows] = (
                _nearest_pivots(unit_vectors, pivots),
                SIGNATURE_PIVOTS,
            )
        return pack(nearest[lengths > 0].ravel(), lengths_to_offsets(lengths))

    def lists(self, signatures: pa.Array) -> pa.Array:
        """Return an inverted-list key for each pair of a signature's top pivots, in ascending order."""
        nearest, offsets = unpack(signatures, np.uint16)
        top_pivots = np.sort(
            nearest.reshape(-1, SIGNATURE_PIVOTS)[:, : self.tuning.listed].astype(
                np.int64
            )
        )
        lower, higher = np.triu_indices(self.tuning.listed, 1)
        key_offsets = (offsets // SIGNATURE_PIVOTS * len(lower)).astype(np.int32)
        return pa.ListArray.from_arrays(
            key_offsets, (top_pivots[:, lower] << 16 | top_pivots[:, higher]).ravel()
        )

    def resemble(
        self, signatures: pa.Array, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        nearest = unpack(signatures, np.uint16)[0].reshape(-1, SIGNATURE_PIVOTS)
        return (
            _count_shared_pivots(nearest[first], nearest[second])
            >= self.tuning.min_shared
        )

    def links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        """Return the links this cell owns. Each pair belongs to the lowest inverted list containing both vectors."""
        first, second = self.all_links(cell)
        list_indices, is_member = self.memberships(cell)
        min_shared_pos = np.zeros(len(first), np.int64)
        for pos in reversed(range(list_indices.shape[1])):
            min_shared_pos[is_member[second, list_indices[first, pos]]] = pos
        is_owned = cell.in_charge[first, min_shared_pos]
        return first[is_owned], second[is_owned]


def _nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, ordered by distance and then by index."""
    distances = -(quantize_vectors(unit_vectors) @ pivots.T).astype(
        np.int64
    ) << 16 | np.arange(len(pivots))
    return np.sort(
        np.partition(distances, SIGNATURE_PIVOTS)[:, :SIGNATURE_PIVOTS]
    ).astype(np.uint16)


def _count_shared_pivots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Count the pivots common to each pair of corresponding rows."""
    combined = np.sort(np.hstack([first, second]))
    return (combined[:, 1:] == combined[:, :-1]).sum(axis=1)


def _tune_pivot_settings(
    sample: Sample, threshold: float, recall: float
) -> PivotSettings:
    """Find the cheapest settings that achieve ``recall`` when each probe is rotated toward another to the threshold."""
    probes = sample.probes
    others = np.roll(sample.probes, 1, axis=0)
    orthogonal = others - probes * (probes * others).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = normalize_vectors(
        max(threshold, 1e-9) * probes + math.sqrt(1 - threshold**2) * orthogonal
    )
    before, after = (
        _nearest_pivots(vectors, quantize_vectors(sample.pivots))
        for vectors in (probes, rotated)
    )

    # True matches rarely share fewer pivots than the worst probe, and unrelated vectors share far fewer.
    min_shared = int(_count_shared_pivots(before, after).min()) - 1
    for top_k in range(2, MAX_LISTED_PIVOTS + 1):
        if (
            threshold > 0
            and np.mean(_count_shared_pivots(before[:, :top_k], after[:, :top_k]) >= 2)
            >= recall
        ):
            return PivotSettings(top_k, min_shared)
    raise ValueError(
        f"Pivots cannot find {recall:.1%} of the pairs at a cosine of {threshold}; pass exact=True"
    )
