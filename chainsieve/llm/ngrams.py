"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_CHARS_PER_BATCH = 1 << 16


def ngram_hashes(text: str, orders: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams of the given orders, in batches of bounded size.

    The text is lowercased and padded with a space on each side. Line breaks and other control characters are treated
    as spaces.
    """
    padded = f" {text.lower()} "
    max_order = max(orders)
    for start in range(0, len(padded), _CHARS_PER_BATCH):
        chunk = padded[start : start + _CHARS_PER_BATCH + max_order - 1]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), np.uint32(ord(" "))
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for order in range(1, max_order + 1):
            hashes = (hashes[:-1] ^ code_points[order - 1 :]) * np.uint32(0x9E3779B1)
            if order in orders:
                yield hashes[:_CHARS_PER_BATCH] >> np.uint32(32 - bits)


def profiles(
    texts: pa.Array | pa.ChunkedArray, orders: Sequence[int], bits: int
) -> np.ndarray:
    """Return one unit-norm feature vector per text: the square roots of its relative n-gram frequencies."""
    counts = np.zeros((len(texts), 1 << bits), np.float32)
    for row, text in zip(counts, texts, strict=True):
        for hashes in ngram_hashes(text.as_py(), orders, bits):
            row += np.bincount(hashes, minlength=len(row))
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
