"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], len(is_run_start)) - starts


def find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``find_runs``, but positions within a run must also increase by exactly one."""
    return find_runs(positions - np.arange(len(positions)), *keys)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of integer keys, which must fit in the signed 32-bit range."""
    if keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    # NumPy has no radix sort for wide keys, and sorts values much faster than indices.
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end offset, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat value array and row offsets. Nulls are treated as empty."""
    array = column.cast(pa.large_binary()).fill_null(b"")
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets (the inverse of ``unpack``).

    Spark transfers binary values much faster than numeric arrays.
    """
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def lists_to_padded_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of non-empty lists to a matrix, padding shorter rows with their last element."""
    offsets = column.offsets.to_numpy()
    indices = np.minimum(
        offsets[:-1, None] + np.arange(np.diff(offsets).max()), offsets[1:, None] - 1
    )
    return column.values.to_numpy()[indices]


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column (the inverse of ``lists_to_matrix``)."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of a string column. An oversized value starts a slice."""
    for batch in batches:
        end_offsets = unpack(batch[column])[1][1:]
        for start, length in zip(*find_runs(end_offsets // target_bytes), strict=True):
            yield batch.slice(start, length)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with the same key are never split across batches.

    Each output batch contains one group, or as many as are needed to reach about ``min_bytes``.
    """
    buffer, buffered_bytes, last_key = [], 0.0, None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        boundaries = find_runs(*key_columns)[0]
        if [column[0] for column in key_columns] == last_key:
            boundaries = boundaries[1:]
        start = 0
        bytes_per_row = batch.nbytes / len(batch)
        for boundary in boundaries.tolist():
            if buffered_bytes + (boundary - start) * bytes_per_row > min_bytes:
                yield (
                    pa.concat_batches([*buffer, batch[start:boundary]])
                    if buffer
                    else batch[start:boundary]
                )
                buffer, buffered_bytes, start = [], 0.0, boundary
        buffer.append(batch[start:])
        buffered_bytes += (len(batch) - start) * bytes_per_row
        last_key = [column[-1] for column in key_columns]
    if buffer:
        yield pa.concat_batches(buffer)
