"""Suffix array (SA-IS; Nong, Zhang and Chan, 2009) and longest common prefix (LCP) array construction for one shard."""

from heapq import heappop, heappush

import numpy as np

from chainsieve.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
    sliding_uint64,
)

# Target number of chunks per induction pass.
_STEPS = 48


def first_occurrences(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each position in ``starts``, return the lowest index into ``starts`` with the same ``width`` bytes."""
    if not len(starts):
        return np.empty(0, np.int32)
    sa = build_suffix_array(text)
    # Suffixes that share a `width`-byte prefix are adjacent in the suffix array.
    group_starts = np.flatnonzero((permuted_lcp(text, sa) < width)[sa])
    index = np.full(len(text), len(starts), np.int32)
    index[starts] = np.arange(len(starts), dtype=np.int32)
    index[sa] = np.repeat(
        np.minimum.reduceat(index[sa], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return index[starts]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an array of small non-negative integers, in lexicographic order.

    The first induced sort orders the substrings between leftmost S-type (LMS) positions. Their ranks form a reduced
    string of at most half the length, whose suffix array orders the LMS suffixes. A second induced sort orders the
    remaining suffixes.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms).astype(np.int32)
    if len(lms) > 1:
        sorted_lms = _induced_sort(text, is_s_type, lms[stable_argsort(text[lms])])
        sorted_lms = sorted_lms[is_lms[sorted_lms]]
        ranks = _name_substrings(text, lms, sorted_lms)
        lms = (
            sorted_lms
            if ranks.max() == len(lms) - 1
            else lms[build_suffix_array(ranks)]
        )
    return _induced_sort(text, is_s_type, lms)


def permuted_lcp(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its predecessor in the suffix array ``sa``, in text order.

    If the bytes preceding both suffixes are also equal, the value is the previous value minus one. Only the
    remaining, irreducible values require a comparison (Karkkainen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    predecessor = np.empty(size, np.int32)
    predecessor[sa[0]], predecessor[sa[1:]] = size, sa[:-1]
    is_irreducible = (
        (predecessor == 0)
        | (predecessor == size)
        | (np.roll(text, 1) != text[predecessor - 1])
    )
    is_irreducible[0] = True
    left = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    right = predecessor[left]
    match_ends[left] = left + _match_lengths(
        text, left, right, size - np.maximum(left, right)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes (smaller than the next). A run of equal symbols takes the type of its last position."""
    run_starts, run_lengths = find_runs(text)
    symbols = text[run_starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), run_lengths)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """From sorted LMS suffixes, induce the L-type suffixes left to right, then the S-type suffixes right to left."""
    sizes = np.bincount(text)
    lms_sizes = np.bincount(text[lms])
    bucket_ends = np.cumsum(sizes)
    # Suffix 0 has no predecessor to induce, so 0 is a safe placeholder for empty slots.
    sa = np.zeros(len(text), np.int32)
    heads = bucket_ends - sizes
    lms_slots = concat_ranges(bucket_ends[: len(lms_sizes)] - lms_sizes, lms_sizes)
    sa[lms_slots] = lms
    sa[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1

    no_bucket = np.min_scalar_type(len(sizes)).type(len(sizes))
    _induction_pass(
        sa, heads, np.append(no_bucket, np.where(is_s_type[:-1], no_bucket, text[:-1]))
    )
    sa[lms_slots] = 0
    reversed_targets = np.append(
        no_bucket, np.where(is_s_type[:-1], no_bucket - 1 - text[:-1], no_bucket)
    )
    _induction_pass(sa[::-1], len(text) - bucket_ends[::-1], reversed_targets)
    return sa


def _induction_pass(sa: np.ndarray, heads: np.ndarray, targets: np.ndarray) -> None:
    """Scan ``sa`` once, inserting each suffix's predecessor at the head of its target bucket, if it has one.

    In each chunk, the few suffixes that induce into that same chunk are processed sequentially. The rest are then
    processed in one vectorised step.
    """
    sa_view, heads_view, targets_view = map(memoryview, (sa, heads, targets))
    chunk_size = max(len(sa) // _STEPS, 256)
    for start in range(0, len(sa), chunk_size):
        chunk = sa[start : start + chunk_size]
        end = start + chunk_size
        bucket_limit = int(heads.searchsorted(end))
        pending = (start + np.flatnonzero(targets.take(chunk) < bucket_limit)).tolist()
        while pending:
            suffix = sa_view[heappop(pending)]
            slot = heads_view[targets_view[suffix]]
            sa_view[slot], heads_view[targets_view[suffix]] = suffix - 1, slot + 1
            if slot < end and targets_view[suffix - 1] < bucket_limit:
                heappush(pending, slot)

        buckets = targets.take(chunk)
        source_idx = np.flatnonzero((buckets >= bucket_limit) & (buckets < len(heads)))
        source_idx = source_idx.take(stable_argsort(buckets.take(source_idx)))
        buckets = buckets.take(source_idx)
        run_starts, counts = find_runs(buckets)
        buckets = buckets.take(run_starts)
        sa[concat_ranges(heads.take(buckets), counts)] = chunk[source_idx] - 1
        heads[buckets] += counts


def _name_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    # The last substring reaches the end of the text and is unique. Leaving its length at 0 ensures it matches no other.
    by_position[lms[:-1]] = np.diff(lms) + 1
    lengths = by_position[sorted_lms]
    is_distinct = lengths[1:] != lengths[:-1]
    ties = np.flatnonzero(~is_distinct)
    if len(ties):
        lengths = lengths[ties] * text.itemsize
        left, right = (
            sorted_lms[idx].astype(np.int64) * text.itemsize for idx in (ties, ties + 1)
        )
        is_distinct[ties] = (
            _match_lengths(text.view(np.uint8), left, right, lengths) < lengths
        )
    by_position[sorted_lms] = lengths_to_offsets(is_distinct)
    return by_position[lms]


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, capped at its limit.

    Compares eight bytes at a time, increasing the stride as fewer pairs remain active.
    """
    words, size = sliding_uint64(text), len(text)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right]).astype(np.int64)
    active = np.flatnonzero((lengths == 8) & (limits > 8))
    while len(active):
        stride = max(1, 4096 // len(active))
        offsets = lengths[active, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, size)]
            for starts in (left, right)
        )
        equal_bytes = _count_trailing_zero_bytes(left_words ^ right_words)
        n_matched = np.where(
            equal_bytes < 8, 8 * np.arange(stride) + equal_bytes, 8 * stride
        ).min(axis=1)
        lengths[active] += n_matched
        active = active[(n_matched == 8 * stride) & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each 64-bit word."""
    return np.bitwise_count(~words & (words - np.uint64(1))) >> 3
