"""Similarity join on word n-grams using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text a signature of ``DEPTH`` MinHash values. Two texts with Jaccard similarity ``s`` share a
prefix of length ``d`` with probability ``s ** d``. The candidate search for a text starts at its longest matching
prefixes and shortens them across all trees in lockstep, until all its links are found with the target probability.
Candidate pairs are then verified against their full n-gram sets.

The tries are partitioned across the cluster by subtree, rooted at the shortest prefix that any text may need.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chainsieve.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    pack,
    find_runs,
    unpack,
)
from chainsieve.llm.frames import quoted_col, utf8_text_col
from chainsieve.llm.linking import (
    TILE_NODES,
    ComparisonCell,
    DuplicateClasses,
    link_duplicates,
)

DEPTH = 8
_SHINGLES_PER_BATCH = 256
_WORDS_PER_BATCH = 1 << 20


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    recall: float = 0.9999,
    trees: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_nodes: int = TILE_NODES,
) -> DuplicateClasses:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on whitespace, and shingles are compared by 64-bit hash. A text shorter than a
    shingle is treated as a single shingle. Null and blank texts are never linked. No link is below the threshold, and
    even a pair exactly at it is found with probability at least ``recall``. Exact duplicates add no comparisons, while
    ``n`` distinct but mutually similar texts take ``n ** 2`` comparisons, distributed over many tasks. Each text is
    shingled in full in a single task, regardless of length. Empty input gives no classes.
    """
    forest = LSHForest(threshold, shingle_words, recall, trees)
    if not (0 < threshold <= 1 and shingle_words > 0 and forest.miss(1) <= 1 - recall):
        raise ValueError(
            "Give a threshold from 0 to 1, shingles of some words, and enough trees for the recall"
        )
    return link_duplicates(
        docs,
        quoted_col(id_column),
        utf8_text_col(text_column),
        lit(0),
        forest,
        tile_nodes,
    )


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH index. ``describe`` returns each text's shingle set, and ``lists`` its subtree key in each tree."""

    threshold: float
    shingle_words: int
    recall: float
    trees: int

    def miss(self, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold shares no prefix of this length in any tree."""
        return (1 - self.threshold**depth) ** self.trees

    @cached_property
    def root_depth(self) -> int:
        """Minimum prefix length searched: one less than a single link needs, to allow for texts with many links."""
        return max(
            1,
            max(
                depth
                for depth in range(1, DEPTH + 1)
                if self.miss(depth) <= 1 - self.recall
            )
            - 1,
        )

    def describe(self, texts: pa.Array) -> pa.Array:
        shingle_sets = [self._shingles(text) for text in texts.to_pylist()]
        return pack(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        )

    def lists(self, descriptions: pa.Array) -> pa.Array:
        shingles, offsets = unpack(descriptions, np.uint64)
        signatures = self._labels(shingles, offsets)
        has_words = np.diff(offsets) > 0
        subtree_keys = splitmix64(np.arange(self.trees))
        for depth in range(self.root_depth):
            subtree_keys = splitmix64(subtree_keys + signatures[has_words, :, depth])
        list_offsets = lengths_to_offsets(has_words * self.trees).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, subtree_keys.ravel().view(np.int64)
        )

    def links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = unpack(cell.descriptions, np.uint64)
        prefix_lengths, best_trees = self._longest_matches(
            self._labels(shingles, offsets), cell
        )
        rows, columns = np.nonzero(
            self._shorten(prefix_lengths, cell) & (cell.left[:, None] < cell.right)
        )
        first = cell.left[rows]
        second = cell.right[columns]
        # A pair can collide in many trees. Deduplicate by assigning it to the tree with its longest prefix match.
        is_assigned = cell.in_charge[first, best_trees[rows, columns]]
        return self._verified(cell, first[is_assigned], second[is_assigned])

    def all_links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.nonzero(cell.left[:, None] < cell.right)
        return self._verified(cell, cell.left[rows], cell.right[columns])

    def _verified(
        self, cell: ComparisonCell, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = unpack(cell.descriptions, np.uint64)
        intersection = _intersection_sizes(shingles, offsets, first, second)
        sizes = np.diff(offsets)
        is_similar = (
            intersection / (sizes[first] + sizes[second] - intersection)
            >= self.threshold
        )
        return first[is_similar], second[is_similar]

    def _shingles(self, text: str) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())),
            np.uint64,
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[find_runs(hashes)[0]]

    def _labels(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures of shape (texts, trees, ``DEPTH``), keeping the low 16 bits of each value."""
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(
            (len(offsets) - 1, len(self._permutations)), 0xFFFFFFFF, np.uint32
        )
        for row, (start, end) in zip(
            min_hashes, pairwise(offsets.tolist()), strict=True
        ):
            for batch_start in range(start, end, _SHINGLES_PER_BATCH):
                permuted = (
                    keys[
                        batch_start : min(batch_start + _SHINGLES_PER_BATCH, end), None
                    ]
                    * self._permutations
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        return min_hashes.astype(np.uint16).reshape(-1, self.trees, DEPTH)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        return splitmix64(np.arange(1, self.trees * DEPTH + 1)).astype(
            np.uint32
        ) | np.uint32(1)

    def _longest_matches(
        self, signatures: np.ndarray, cell: ComparisonCell
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each left-right pair's longest common prefix length over all trees, and the last tree that has it.

        A tree's sorted signatures form an implicit trie: the texts under a node are a contiguous run, which ends where
        adjacent signatures share a prefix shorter than the node's depth. Lengths below ``root_depth`` count as 0.
        """
        by_tree = np.ascontiguousarray(signatures.swapaxes(0, 1))
        tree_ids = np.arange(self.trees)[:, None]
        order = by_tree.view(f"S{2 * DEPTH}")[..., 0].argsort(axis=1)
        ordered = by_tree[tree_ids, order]
        adjacent_prefix_lengths = np.logical_and.accumulate(
            ordered[:, 1:] == ordered[:, :-1], axis=2
        ).sum(axis=2)

        depths = np.arange(self.root_depth, DEPTH + 1)[:, None, None]
        nodes = np.zeros((len(depths), *order.shape), np.int16)
        nodes[:, tree_ids, order[:, 1:]] = (adjacent_prefix_lengths < depths).cumsum(
            axis=2
        )
        nodes, codes = nodes.reshape(-1, len(signatures)), (
            depths * self.trees + tree_ids
        ).astype(np.uint16).reshape(-1, 1, 1)
        right_nodes = nodes.take(cell.right, axis=1)[:, None]
        batches = np.array_split(
            cell.left, 1 + len(cell.left) * right_nodes.size // _WORDS_PER_BATCH
        )
        best_codes = [
            ((nodes.take(batch, axis=1)[..., None] == right_nodes) * codes).max(axis=0)
            for batch in batches
        ]
        return np.divmod(np.concatenate(best_codes), self.trees)

    def _shorten(self, prefix_lengths: np.ndarray, cell: ComparisonCell) -> np.ndarray:
        """Return a mask of candidate pairs, found by matching progressively shorter prefixes.

        The search for a text stops once the probability of a missed link, given its matches, is at most ``1 - recall``.
        """
        candidates = np.zeros(prefix_lengths.shape, bool)
        is_distinct = cell.left[:, None] != cell.right
        left_active = np.ones((len(cell.left), 1), bool)
        right_active = np.ones((1, len(cell.right)), bool)
        for depth in range(DEPTH, self.root_depth - 1, -1):
            matched = (prefix_lengths >= depth) & is_distinct
            candidates |= matched & (left_active | right_active)
            for axis, active in ((1, left_active), (0, right_active)):
                active &= (
                    np.maximum(matched.sum(axis, keepdims=True), 1) * self.miss(depth)
                    > 1 - self.recall
                )
        return candidates


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sets, using bitsets over the shingles that occur more than once."""
    if not len(first):
        return np.empty(0, np.int64)
    order = shingles.argsort()
    _, counts = find_runs(shingles[order])
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    bits = np.zeros((len(offsets) - 1, len(counts) // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        set_ids * bits.shape[1] + (columns // 64).astype(np.int64),
        np.uint64(1) << columns % 64,
    )
    batches = np.array_split(
        np.arange(len(first)), 1 + len(first) * bits.shape[1] // _WORDS_PER_BATCH
    )
    popcounts = (
        np.bitwise_count(bits[first[batch]] & bits[second[batch]]) for batch in batches
    )
    return np.concatenate([counts.sum(axis=1, dtype=np.int64) for counts in popcounts])
