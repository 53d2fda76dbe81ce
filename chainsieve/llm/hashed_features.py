"""CRC-32 feature hashing for word unigrams and bigrams, with lookup tables for frequent features.

A few thousand words make up most of any corpus. The *head* caches the CRC state of each of these words, and the bucket
of each frequent bigram, under exact keys. All other features form the *tail* and are hashed on the fly; a bigram
resumes from its first word's CRC state. Both paths give the same bucket, so the head only affects performance.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode_outer,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    zip_with,
)

from chainsieve.llm.words import Words

ALPHABET = digits + ascii_lowercase

_WORD = rf"[{ALPHABET}\P{{ASCII}}]+"
# A head word fits in two 64-bit integers. The hash tables have a fixed size, which caps the broadcast at 4 MB.
_KEY_BYTES, _SLOT_BITS = 16, 17
_HEAD_SIZE = 1 << _SLOT_BITS - 2
# Fibonacci hashing multiplier: the odd number nearest to 2 ** 64 divided by the golden ratio.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_LONGEST_IN_STEP = 64
# CRC-32 lookup table, indexed by byte value.
_BYTE_CRCS = np.array([zlib.crc32(bytes([byte])) for byte in range(256)], np.uint32)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes words, and optionally bigrams, into buckets.

    ``head_words`` and ``head_pairs`` are sorted by descending frequency. On a slot collision, the more frequent
    feature is cached.
    """

    buckets: int
    with_pairs: bool
    head_words: Sequence[str] = ()
    head_pairs: Sequence[str] = ()

    @classmethod
    def fit(
        cls, texts: DataFrame, buckets: int, with_pairs: bool, sample_texts: int
    ) -> "FeatureHasher":
        """Select the head features from a random sample of about ``sample_texts`` rows of the ``text`` column."""
        sample_df = texts.sample(min(1.0, sample_texts / max(texts.count(), 1)), seed=0)
        tokens = regexp_extract_all(
            translate("text", ascii_uppercase, ascii_lowercase), lit(_WORD), 0
        )
        words_df = sample_df.select(tokens.alias("words"))
        words = col("words")
        pairs = zip_with(
            words, F.slice(words, 2, size(words)), lambda x, y: concat(x, lit(" "), y)
        )
        head_pairs = (
            _most_frequent_features(words_df, pairs, 2 * _KEY_BYTES + 1)
            if with_pairs
            else ()
        )
        return cls(
            buckets,
            with_pairs,
            _most_frequent_features(words_df, words, _KEY_BYTES),
            head_pairs,
        )

    def features(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text indices, buckets) for the words, then for the bigrams if enabled."""
        slots = self._word_slots(words)
        states = self._word_table[1][slots]
        tail = np.flatnonzero(slots < 0)
        states[tail] = _continued(np.zeros(len(tail), np.uint32), words, tail)
        yield words.texts, states % self.buckets

        if self.with_pairs:
            pair_starts, keys = _pair_keys(words, slots)
            cached_keys, cached_buckets = self._pair_table
            pair_slots = _hash_to_slot(keys)
            buckets = cached_buckets[pair_slots]
            in_tail = (cached_keys[pair_slots] != keys) | (keys == 0)
            tail = pair_starts[in_tail]
            buckets[in_tail] = (
                _continued(_update_crc(states[tail], ord(" ")), words, tail + 1)
                % self.buckets
            )
            yield words.texts[pair_starts], buckets

    def _word_slots(self, words: Words) -> np.ndarray:
        """Return each word's slot in the head table, or -1 on a cache miss."""
        low, high = words.packed(2).T
        (cached_low, cached_high), _ = self._word_table
        slots = _hash_to_slot(low * _SCATTER + high)
        in_head = (
            (cached_low[slots] == low)
            & (cached_high[slots] == high)
            & (words.lengths <= _KEY_BYTES)
        )
        return np.where(in_head, slots, -1)

    @cached_property
    def _word_table(self) -> tuple[np.ndarray, np.ndarray]:
        keys = Words.of(pa.array(self.head_words, pa.string()), ALPHABET).packed(2).T
        return _table(
            _hash_to_slot(keys[0] * _SCATTER + keys[1]),
            keys,
            _crc32_hashes(self.head_words),
        )

    @cached_property
    def _pair_table(self) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pa.array(self.head_pairs, pa.string()), ALPHABET)
        _, keys = _pair_keys(words, self._word_slots(words))
        return _table(
            _hash_to_slot(keys), keys, _crc32_hashes(self.head_pairs) % self.buckets
        )


def _most_frequent_features(
    rows: DataFrame, features: Column, max_bytes: int
) -> list[str]:
    short_df = rows.select(explode_outer(features).alias("feature")).filter(
        octet_length("feature") <= max_bytes
    )
    frequent_df = (
        short_df.groupBy("feature")
        .count()
        .orderBy(desc("count"), "feature")
        .limit(_HEAD_SIZE)
    )
    return frequent_df.toArrow()["feature"].to_pylist()


def _pair_keys(words: Words, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's first word index and a key packing both slots (0 if either word is in the tail)."""
    pair_starts = np.flatnonzero(words.texts[:-1] == words.texts[1:])
    left = slots[pair_starts]
    right = slots[pair_starts + 1]
    return pair_starts, np.where(
        (left < 0) | (right < 0), 0, (left << _SLOT_BITS | right) + 1
    ).astype(np.uint64)


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    return (keys * _SCATTER >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _table(
    slots: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a hash table's key and value arrays, keeping the first entry on a collision. Empty slots have key 0."""
    used_slots, first_indices = np.unique(slots, return_index=True)
    table_keys, table_values = (
        np.zeros((*arr.shape[:-1], 1 << _SLOT_BITS), arr.dtype)
        for arr in (keys, values)
    )
    table_keys[..., used_slots], table_values[used_slots] = (
        keys[..., first_indices],
        values[first_indices],
    )
    return table_keys, table_values


def _crc32_hashes(features: Sequence[str]) -> np.ndarray:
    return np.array([zlib.crc32(feature.encode()) for feature in features], np.uint32)


def _update_crc(states: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _BYTE_CRCS[states.astype(np.uint8) ^ byte] ^ (states >> 8)


def _continued(
    states: np.ndarray, words: Words, word_indices: np.ndarray
) -> np.ndarray:
    """Update each CRC state with the bytes of the corresponding word in ``word_indices``.

    The update is vectorized across words. The few very long words are finished one at a time with zlib.
    """
    lengths = np.minimum(words.lengths[word_indices], _LONGEST_IN_STEP).astype(np.uint8)
    order = lengths.argsort(kind="stable")
    sorted_states = states[order]
    starts = words.starts[word_indices[order]]
    for offset, n_done in enumerate(np.bincount(lengths).cumsum()[:-1]):
        sorted_states[n_done:] = _update_crc(
            sorted_states[n_done:], words.data[offset:][starts[n_done:]]
        )
    crcs = np.empty_like(states)
    crcs[order] = sorted_states
    for i in np.flatnonzero(lengths == _LONGEST_IN_STEP):
        start = words.starts[word_indices[i]]
        length = words.lengths[word_indices[i]]
        crcs[i] = zlib.crc32(
            words.data[start + _LONGEST_IN_STEP : start + length], crcs[i]
        )
    return crcs
