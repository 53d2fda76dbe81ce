"""Vectorized tokenization that splits batches of UTF-8 text into words and packs them into integers."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from chainsieve.llm.arrays import unpack, sliding_uint64

# The mask at index n (0 to 8) keeps the first n bytes of a little-endian integer.
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Each word's offset and length in ``data`` and the index of its source text, in input order."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: str) -> "Words":
        """Lowercase ASCII letters and tokenize into runs of characters that are in ``alphabet`` or non-ASCII."""
        text_bytes, offsets = unpack(texts)
        delimited_bytes = np.insert(text_bytes, offsets, 0).tobytes()
        data = np.frombuffer(
            delimited_bytes.translate(_build_lowercase_table(alphabet)), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != 0)) + 1
        starts = boundaries[::2].copy()
        word_counts = np.diff(starts.searchsorted(offsets + np.arange(len(offsets))))
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.repeat(np.arange(len(texts), dtype=np.int32), word_counts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def packed(
        self, width: int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Pack each selected word's leading bytes into ``width`` zero-padded uint64s. Words never contain zero bytes."""
        offsets = 8 * np.arange(width)[:, None]
        positions = np.minimum(self.starts[selection] + offsets, len(self.data))
        return np.ascontiguousarray(
            (
                self._eights[positions]
                & _LOW_BYTE_MASKS[np.clip(self.lengths[selection] - offsets, 0, 8)]
            ).T
        )

    @cached_property
    def _eights(self) -> np.ndarray:
        return sliding_uint64(self.data)


@cache
def _build_lowercase_table(alphabet: str) -> bytes:
    """Build a translation table that lowercases word bytes and maps all other bytes to zero."""
    return bytes(
        byte if byte > 127 or chr(byte) in alphabet else 0
        for byte in bytes(range(256)).lower()
    )
