"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes within a document. Its *anchor* (minimizer) is the minimum hash of its
substrings of about two thirds of that length. Equal windows have equal anchors, so sharding by anchor puts all
occurrences of a window in the same suffix array, wherever they are in the corpus.

1. Documents are hash-partitioned into blocks of a few megabytes. Each block reports its distinct anchors.
2. Each anchor shared by several documents gets a *shard key* (the ``home`` column), derived from the position of its
   first occurrence. The windows of a copied passage therefore share a key and are shuffled as one *segment* of text.
3. Segments are batched into shards by key. A shard's suffix array and LCP array give each window's first document.
4. The positions of duplicate windows are sent back to their blocks, which remove them.

Text that repeats many times within a block is deduplicated locally, also with a suffix array, and sent only once. To
avoid skew, the windows of a hot anchor are partitioned individually by their own hash. Copies of a text therefore add
at most a few windows per block to any shard key. The corpus is shuffled once, and text whose anchors occur in no other
document is never sorted.

With very many blocks, each block would send only one or two anchors to each bucket, and a hot window would send a row
from every block to a single key. Both shuffles then run in two stages, through a *relay* for each group of blocks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chainsieve.llm.arrays import (
    find_consecutive_runs,
    splitmix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_runs,
    stable_argsort,
    unpack,
    rebatch_by_group,
    sliding_uint64,
)
from chainsieve.llm.frames import quoted_col, ship_library
from chainsieve.llm.suffix_array import first_occurrences

SHARD_BYTES = 1 << 20
_HASH_BATCH_SIZE = 15_000
_MULTIPLIER = 0x9E3779B97F4A7C15
# Sentinels returned to a block instead of a shard key, for unshared and hot anchors.
_UNSHARED, _CROWDED = 0, 1
# Positions within a block are reported in units of 2 ** _POSITION_BITS bytes.
_POSITION_BITS = 8
_MAX_USES = 0xFFFF
# A block locally deduplicates the windows of anchors that occur in it more than this many times.
_FEW_USES = 6
# Per-anchor report fields. ``within`` identifies the anchor's bucket in relay input, and its block in relay output.
_REPORT_DTYPES = {
    "tags": np.uint32,
    "places": np.uint16,
    "uses": np.uint16,
    "spread": bool,
    "within": np.uint16,
}

_REPORT_SCHEMA = "bucket int, block int, relay int, " + ", ".join(
    f"{name} binary" for name in _REPORT_DTYPES
)
_SHARD_ASSIGNMENT_SCHEMA = "block int, bucket int, homes binary"
_SEGMENT_SCHEMA = "home long, block int, start long, id long, text binary, relayed boolean, own_repeats binary"
_REPEAT_SCHEMA = pa.schema(
    {
        "block": "int32",
        "start": "int64",
        "windows": "int64",
        "own_repeats": "binary",
        "id": "int64",
        "text": "binary",
    }
)
_RESULT_SCHEMA = "text string, kept_bytes binary, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1 << 22,
    crowd: int = 1 << 14,
    direct_blocks: int = 1 << 10,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Text that repeats only
    within a document is kept. Every row is returned with its other columns. ``kept_bytes`` holds the exact remaining
    bytes, the text column holds those bytes decoded with partial characters dropped, and ``removed_spans`` lists the
    maximal removed byte ranges (end-exclusive). Existing columns with these names are replaced.

    Null text stays null. Rows with a null id are excluded from matching, and rows with the same id are not
    deduplicated against each other. Empty input returns an empty result.

    A task holds one block of about ``block_bytes``, or one longer document, at a time. An anchor is treated as hot
    above ``crowd`` occurrences, and relays are used above ``direct_blocks`` blocks. None of these settings affects
    the result.
    """
    if min_length < 2 or not 0 < crowd < _MAX_USES:
        raise ValueError(
            f"min_length must be at least 2, and crowd between 0 and {_MAX_USES}"
        )
    spark = docs.sparkSession
    ship_library(spark)
    total_bytes = docs.agg(F.sum(octet_length(quoted_col(text_column)))).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )

    aliases = {
        name: f"carried_{i}"
        for i, name in enumerate(docs.columns)
        if name != text_column
    }
    doc_id = quoted_col(id_column).cast("long")
    text = quoted_col(text_column).cast("binary")
    rows = docs.select(
        pmod(xxhash64(doc_id, text), lit(n_blocks)).cast("int").alias("block"),
        doc_id.alias("id"),
        text.alias("text"),
        *(quoted_col(name).alias(alias) for name, alias in aliases.items()),
    )
    output_schema = StructType([*rows.schema[3:], *StructType.fromDDL(_RESULT_SCHEMA)])

    # All three uses of the blocks read the same shuffle files.
    blocks = rows.groupBy("block")
    fan = 1 if n_blocks <= direct_blocks else math.isqrt(n_blocks - 1) + 1
    reports = blocks.applyInArrow(
        lambda block: _AnchoredBlock(block, min_length).reports(n_blocks, fan),
        _REPORT_SCHEMA,
    )
    segments = blocks.cogroup(
        _assign_anchor_shards(reports, crowd, fan).groupBy("block")
    ).applyInArrow(
        lambda block, answers: _AnchoredBlock(block, min_length).stretches(
            answers, fan
        ),
        _SEGMENT_SCHEMA,
    )
    sharded_df = segments.repartition("home").sortWithinPartitions("home")
    repeats = sharded_df.mapInArrow(
        partial(_find_repeats, width=min_length), from_arrow_schema(_REPEAT_SCHEMA)
    )
    if fan > 1:
        # Compare each relay's first occurrences across relays. Rows with null text pass through unchanged.
        by_text = Window.partitionBy("text", when(isnull("text"), col("block")))
        repeats = repeats.withColumn("first_id", F.min("id").over(by_text)).where(
            "text IS NULL OR id > first_id"
        )
    repeats = repeats.select("block", "start", "windows", "own_repeats")
    deduped_df = blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        lambda block, block_repeats: _Block(block, min_length).without(block_repeats),
        output_schema,
    )
    new_cols = ("kept_bytes", "removed_spans")
    input_cols = (
        col(aliases.get(name, "text")).alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    )
    return deduped_df.select(*input_cols, *new_cols)


def _assign_anchor_shards(reports: DataFrame, crowd: int, fan: int) -> DataFrame:
    """Assign shard keys to the reported anchors. If ``fan`` > 1, each relay links ``fan`` blocks to ``fan`` buckets."""
    by_relay = reports.groupBy("bucket", "relay")
    if fan > 1:
        reports = by_relay.applyInArrow(
            lambda group: _relay_reports(group, fan), _REPORT_SCHEMA
        )
    keys_df = reports.groupBy("bucket").applyInArrow(
        lambda bucket: _assign_shards_in_bucket(bucket, crowd), _SHARD_ASSIGNMENT_SCHEMA
    )
    if fan == 1:
        return keys_df
    relay_df = keys_df.withColumns(
        {f"{name}s": floor(col(name) / fan).cast("int") for name in ("bucket", "block")}
    )
    return by_relay.cogroup(relay_df.groupBy("buckets", "blocks")).applyInArrow(
        _relay_assignments, _SHARD_ASSIGNMENT_SCHEMA
    )


class _Block:
    """A group of documents concatenated in id order.

    The layout is independent of input row order, so it is the same in every step and across task retries.
    """

    def __init__(self, rows: pa.Table, width: int):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = np.int32(rows["block"][0].as_py())
        self.width = width
        self.data, self.offsets = unpack(self.rows["text"])
        # Null ids sort last.
        self.ids = self.rows["id"].drop_null().to_numpy()

    def without(self, repeats: pa.Table) -> pa.Table:
        """Return the rows with duplicate windows removed, whether found by the shards or locally by this block."""
        is_duplicate = np.zeros(len(self.data), bool)
        is_duplicate[
            concat_ranges(repeats["start"].to_numpy(), repeats["windows"].to_numpy())
        ] = True
        *run_starts, run_lengths = unpack(repeats["own_repeats"], np.int64)[0].reshape(
            3, -1
        )
        duplicates, originals = (
            concat_ranges(starts, run_lengths) for starts in run_starts
        )
        is_duplicate[duplicates] = is_duplicate[originals] | (
            self._id_at(duplicates) > self._id_at(originals)
        )

        is_removed = is_duplicate
        for step in _doubling_steps(self.width):
            is_removed[step:] = is_removed[step:] | is_removed[:-step]
        is_doc_start = np.zeros(len(self.data) + 1, bool)
        is_doc_start[self.offsets] = True
        starts, lengths = find_runs(
            is_removed, np.logical_xor.accumulate(is_doc_start[:-1])
        )
        starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]

        span_offsets = np.searchsorted(starts, self.offsets)
        kept_bytes = pack(
            self.data[~is_removed],
            self.offsets - lengths_to_offsets(lengths)[span_offsets],
        )
        starts -= np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
        texts = [
            doc_bytes.decode(errors="ignore") for doc_bytes in kept_bytes.to_pylist()
        ]
        return (
            self.rows.drop_columns(["block", "id", "text"])
            .append_column(
                "text",
                pa.array(
                    texts, pa.string(), mask=self.rows["text"].is_null().to_numpy()
                ),
            )
            .append_column("kept_bytes", kept_bytes)
            .append_column(
                "removed_spans",
                pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            )
        )

    def _id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, "right") - 1]


class _AnchoredBlock(_Block):
    """A block split into *anchor runs*: consecutive windows that share an anchor."""

    def __init__(self, rows: pa.Table, width: int):
        super().__init__(rows, width)
        self.starts, self.counts, anchors = _pieces(
            self.data, self.offsets[: len(self.ids) + 1], width
        )
        self.anchors, self.anchor_of, self.uses = np.unique(
            anchors, return_inverse=True, return_counts=True
        )

    def reports(self, bucket_count: int, fan: int) -> pa.Table:
        """Build the block's anchor reports, with one row per group of ``fan`` buckets.

        A report holds each anchor's first position, its occurrence count, and whether it spans multiple document ids.
        """
        first_pos = np.full(len(self.anchors), len(self.data))
        last_pos = np.zeros(len(self.anchors), np.int64)
        np.minimum.at(first_pos, self.anchor_of, self.starts)
        np.maximum.at(last_pos, self.anchor_of, self.starts)
        is_shared = self.uses > 1
        is_shared[is_shared] = self._id_at(first_pos[is_shared]) < self._id_at(
            last_pos[is_shared]
        )
        buckets, sub_buckets = np.divmod((self.anchors >> 32) * bucket_count >> 32, fan)
        # Tag collisions are harmless: the colliding anchors just share a shard key.
        fields = (
            self.anchors,
            first_pos >> _POSITION_BITS,
            np.minimum(self.uses, _MAX_USES),
            is_shared,
            sub_buckets,
        )
        return _build_report_rows(buckets, self.number, self.number // fan, fields)

    def stretches(self, answers: pa.Table, fan: int) -> pa.Table:
        """Return the windows that may occur in other documents as segments with shard keys, excluding local duplicates.

        One extra metadata row, with null text, passes the local duplicates through a shard and back to the block.
        """
        run_keys = unpack(answers.sort_by("bucket")["homes"], np.uint32)[0][
            self.anchor_of
        ]
        is_shared = run_keys != _UNSHARED
        key_by_pos = np.zeros(len(self.data), np.uint32)
        key_by_pos[concat_ranges(self.starts[is_shared], self.counts[is_shared])] = (
            np.repeat(run_keys[is_shared], self.counts[is_shared])
        )
        duplicates, originals = self._own_repeats()
        key_by_pos[duplicates] = _UNSHARED

        windows = np.flatnonzero(key_by_pos)
        shard_keys = key_by_pos[windows].astype(np.uint64)
        hot_idx = np.flatnonzero(shard_keys == _CROWDED)
        if len(hot_idx):
            relay = np.uint64(self.number // fan if fan > 1 else 0)
            shard_keys[hot_idx] = (
                _substring_hashes(self.data, self.width)[windows[hot_idx]] + relay
            )
        run_starts, run_lengths = find_consecutive_runs(windows, shard_keys)
        starts = windows[run_starts]
        segments = pa.table(
            {
                "home": shard_keys[run_starts].view(np.int64),
                "block": np.full(len(starts), self.number),
                "start": starts,
                "id": self._id_at(starts),
                "text": self._texts(starts, run_lengths),
                "relayed": (key_by_pos[starts] == _CROWDED) & (fan > 1),
                "own_repeats": pa.nulls(len(starts), pa.binary()),
            }
        )
        run_starts, run_lengths = find_consecutive_runs(
            duplicates, duplicates - originals
        )
        packed_runs = np.stack(
            [duplicates[run_starts], originals[run_starts], run_lengths]
        ).tobytes()
        metadata_row = {
            "home": int(self.number),
            "block": self.number,
            "start": 0,
            "own_repeats": packed_runs,
        }
        return pa.concat_tables(
            [segments, pa.Table.from_pylist([metadata_row], segments.schema)]
        )

    def _own_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """For frequent anchors, return the positions of block-local duplicate windows and their first occurrences."""
        is_frequent = (self.uses > _FEW_USES)[self.anchor_of]
        windows = concat_ranges(self.starts[is_frequent], self.counts[is_frequent])
        run_starts, run_lengths = find_consecutive_runs(windows)
        originals = windows[
            _first_window_occurrences(
                self._texts(windows[run_starts], run_lengths), self.width
            )
        ]
        return windows[originals < windows], originals[originals < windows]

    def _texts(self, starts: np.ndarray, window_counts: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        ends = starts + window_counts + self.width - 1
        return pa.array(
            (data[start:end] for start, end in zip(starts, ends)),
            pa.binary(),
            size=len(starts),
        )


def _build_report_rows(
    buckets: np.ndarray, block: int, relay: int, fields: Sequence[np.ndarray]
) -> pa.Table:
    """Build one row per run of equal ``buckets``, packing its anchors' fields according to ``_REPORT_DTYPES``."""
    run_starts, run_lengths = find_runs(buckets)
    key_cols = [
        np.broadcast_to(key, len(run_starts)).astype(np.int32)
        for key in (buckets[run_starts], block, relay)
    ]
    offsets = lengths_to_offsets(run_lengths)
    packed = [
        pack(field.astype(dtype), offsets)
        for field, dtype in zip(fields, _REPORT_DTYPES.values(), strict=True)
    ]
    return pa.table(key_cols + packed, ["bucket", "block", "relay", *_REPORT_DTYPES])


def _relay_reports(reports: pa.Table, fan: int) -> pa.Table:
    """Regroup a relay's reports from one row per block to one row per bucket."""
    reports = reports.sort_by("block")
    sub_buckets, offsets = unpack(reports["within"], np.uint16)
    order = stable_argsort(sub_buckets)
    relay = reports["relay"][0].as_py()
    fields = {
        name: unpack(reports[name], dtype)[0] for name, dtype in _REPORT_DTYPES.items()
    }
    fields["within"] = np.repeat(reports["block"].to_numpy() % fan, np.diff(offsets))
    buckets = reports["bucket"][0].as_py() * fan + sub_buckets[order].astype(np.int64)
    return _build_report_rows(
        buckets, relay * fan, relay, [field[order] for field in fields.values()]
    )


def _relay_assignments(reports: pa.Table, answers: pa.Table) -> pa.Table:
    """Regroup per-bucket shard assignments into one row per block, reversing ``_relay_reports``."""
    reports = reports.sort_by("block")
    sub_buckets, offsets = unpack(reports["within"], np.uint16)
    shard_keys = np.empty(len(sub_buckets), np.uint32)
    shard_keys[stable_argsort(sub_buckets)] = unpack(
        answers.sort_by("bucket")["homes"], np.uint32
    )[0]
    return reports.select(["block", "bucket"]).append_column(
        "homes", pack(shard_keys, offsets)
    )


def _assign_shards_in_bucket(reports: pa.Table, crowd: int) -> pa.Table:
    """Assign a shard key to each anchor in one bucket, preserving the anchor order of each block's report."""
    reports = reports.sort_by("block")
    tags, offsets = unpack(reports["tags"], np.uint32)
    by_tag = stable_argsort(tags.view(np.int32))
    _, block_counts = find_runs(tags[by_tag])
    shared_idx = by_tag[
        np.repeat(block_counts > 1, block_counts)
        | unpack(reports["spread"], bool)[0][by_tag]
    ]
    run_starts, block_counts = find_runs(tags[shared_idx])
    first_idx = shared_idx[run_starts]
    blocks = (
        reports["block"]
        .to_numpy()[np.searchsorted(offsets, first_idx, "right") - 1]
        .astype(np.int64)
    )
    blocks += unpack(reports["within"], np.uint16)[0][first_idx]
    positions = unpack(reports["places"], np.uint16)[0][first_idx].astype(np.int64)
    frequencies = np.add.reduceat(
        unpack(reports["uses"], np.uint16)[0][shared_idx], run_starts, dtype=np.int64
    )

    # Each 4x increase in frequency shrinks the text range of a shard key by 4x, from 64 kB down to a single anchor.
    levels = np.ceil(np.log2(frequencies) / 2).astype(np.int64)
    span_bits = 18 - 2 * levels - _POSITION_BITS
    spans = np.where(span_bits >= 0, positions >> span_bits.clip(0), tags[first_idx])
    shard_keys = splitmix64(
        splitmix64(blocks << 8 | levels) + spans.astype(np.uint64)
    ).astype(np.uint32) | np.uint32(2)
    shard_keys[frequencies > crowd] = _CROWDED
    assignments = np.full(len(tags), _UNSHARED, np.uint32)
    assignments[shared_idx] = shard_keys.repeat(block_counts)
    return reports.select(["block", "bucket"]).append_column(
        "homes", pack(assignments, offsets)
    )


def _find_repeats(
    stretches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield the runs of windows that also occur in a document with a smaller id.

    Relayed windows with no such match are emitted with their ``id`` and ``text``, because another relay may hold an
    earlier occurrence.
    """

    def build_batch(**columns) -> pa.RecordBatch:
        null_cols = {
            field.name: pa.nulls(len(columns["block"]), field.type)
            for field in _REPEAT_SCHEMA
        }
        return pa.record_batch(null_cols | columns, _REPEAT_SCHEMA)

    for batch in rebatch_by_group(stretches, ["home"], SHARD_BYTES):
        metadata = batch.filter(batch["text"].is_null())
        zeros = np.zeros(len(metadata), np.int64)
        yield build_batch(
            block=metadata["block"],
            start=zeros,
            windows=zeros,
            own_repeats=metadata["own_repeats"],
        )

        shard = batch.filter(batch["text"].is_valid()).sort_by("id")
        data, offsets = unpack(shard["text"])
        counts = np.diff(offsets) - width + 1
        windows = concat_ranges(offsets[:-1], counts)
        ids = shard["id"].to_numpy()
        segment_idx = np.repeat(np.arange(len(shard), dtype=np.int32), counts)
        is_duplicate = (
            ids[segment_idx[_first_window_occurrences(shard["text"], width)]]
            < ids[segment_idx]
        )

        shifts = shard["start"].to_numpy() - offsets[:-1]
        if shard["relayed"].true_count:
            candidates = np.flatnonzero(
                shard["relayed"].to_numpy(zero_copy_only=False)[segment_idx]
                & ~is_duplicate
            )
            row_idx = segment_idx[candidates]
            widths = np.full(len(candidates), width)
            texts = pack(
                data[concat_ranges(windows[candidates], widths)],
                lengths_to_offsets(widths),
            )
            starts = shifts[row_idx] + windows[candidates]
            ones = np.ones_like(candidates)
            yield build_batch(
                block=shard["block"].take(row_idx),
                start=starts,
                windows=ones,
                id=ids[row_idx],
                text=texts,
            )

        windows = windows[is_duplicate]
        segment_idx = segment_idx[is_duplicate]
        run_starts, lengths = find_consecutive_runs(windows)
        row_idx = segment_idx[run_starts]
        yield build_batch(
            block=shard["block"].take(row_idx),
            start=shifts[row_idx] + windows[run_starts],
            windows=lengths,
        )


def _first_window_occurrences(stretches: pa.Array, width: int) -> np.ndarray:
    """Return the index of each window's first occurrence, numbering windows consecutively across all segments.

    Identical segments are sorted only once.
    """
    encoded = stretches.dictionary_encode()
    (text, offsets), codes = unpack(encoded.dictionary), encoded.indices.to_numpy()
    counts = np.diff(offsets) - width + 1
    # The dictionary lists the distinct segments in order of first appearance.
    window_idx = concat_ranges(
        lengths_to_offsets(counts[codes])[find_runs(np.maximum.accumulate(codes))[0]],
        counts,
    )
    first_idx = window_idx[
        first_occurrences(text, concat_ranges(offsets[:-1], counts), width)
    ]
    return first_idx[concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])]


def _pieces(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each anchor run in the documents delimited by ``offsets``."""
    anchor_length = width // 2 if width < 12 else width // 12 * 8
    is_window = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_window[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for pos in range(0, offsets[-1] - width + 1, _HASH_BATCH_SIZE):
        min_hashes = _substring_hashes(
            data[pos : min(pos + _HASH_BATCH_SIZE + width - 1, offsets[-1])],
            anchor_length,
        )
        for step in _doubling_steps(width - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        run_starts, counts = find_runs(
            min_hashes, is_window[pos : pos + len(min_hashes)]
        )
        is_valid = is_window[pos + run_starts]
        batches.append(
            (
                pos + run_starts[is_valid],
                counts[is_valid],
                splitmix64(min_hashes[run_starts[is_valid]]),
            )
        )
    starts, counts, anchors = map(np.concatenate, zip(*batches, strict=True))

    # Periodic text can produce arbitrarily long runs. Split them so that the anchor's frequency reflects their size.
    if counts.max(initial=0) <= width:
        return starts, counts, anchors
    n_parts = -(-counts // width)
    shifts = concat_ranges(np.zeros_like(n_parts), n_parts) * width
    return (
        starts.repeat(n_parts) + shifts,
        np.minimum(counts.repeat(n_parts) - shifts, width),
        anchors.repeat(n_parts),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every ``length``-byte substring of ``data``, indexed by start position."""
    hashes = sliding_uint64(data) & np.uint64((1 << 8 * min(length, 8)) - 1)
    hashes *= np.uint64(_MULTIPLIER)
    hashes ^= hashes >> np.uint64(32)
    for step in _doubling_steps(length, covered=8):
        shifted = hashes[step:]
        hashes = hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 2**64))
        hashes += shifted
    return hashes[: len(data) - length + 1]


def _doubling_steps(span: int, covered: int = 1) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element aggregates ``span`` elements."""
    while covered < span:
        step = min(covered, span - covered)
        yield step
        covered += step
