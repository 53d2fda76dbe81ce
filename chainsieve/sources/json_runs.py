"""Split JSON array files of any layout, including single-line, into runs of complete elements in parallel.

A task that starts mid-file knows neither its nesting depth nor whether it is inside a string. Each chunk is therefore
indexed for both cases (starting inside or outside a string), recording its net depth change and the offsets of its
shallowest commas. Prefix sums over these indexes determine which case applies and whether those commas separate
top-level elements. The text between the first and last of them is already a complete run, so only the partial elements
at chunk boundaries are shuffled and reassembled.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chainsieve.operators.lookups import join_small_lookup
from chainsieve.sources.large_files import file_uri
from chainsieve.sources.workspace import stored

# Pickle this module by value so that executors can index chunks without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Safe to split on: every element contains this character, and no escape sequence does.
PIECE_SEPARATOR = "{"
CHUNK_BYTES = 1 << 20

_CHUNK = ["file", "split", "place"]
# The separator is prepended to every piece, which adds an extra brace before each file's array.
_ELEMENT_DEPTH = 2
_READING = pa.struct(
    [
        (name, pa.int32())
        for name in ("depth_change", "comma_depth", "first_cut", "last_cut")
    ]
)
_OUTLINED_CHUNK = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "place": pa.int64(),
        "text": pa.binary(),
        "quotes": pa.int32(),
        "from_outside": _READING,
        "from_within": _READING,
    }
)
_IS_MARK = np.array([byte in b'{}[],"' for byte in range(256)])
_DEPTH_STEP = np.array(
    [(byte in b"{[") - (byte in b"]}") for byte in range(256)], np.int8
)


def runs_of(pieces: DataFrame) -> DataFrame:
    """Reassemble a text scan delimited by ``PIECE_SEPARATOR`` into runs of complete elements.

    Returns each run's ``file``, its ``text``, and whether it ``opens`` the array. Every byte belongs to exactly one
    run, and all but a file's last run end in a comma, so a malformed file always yields a malformed run.
    """
    prefixed = pieces.select(
        file_uri().alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        concat(lit(PIECE_SEPARATOR), "value").cast("binary").alias("text"),
    )
    # Materialize the chunks: a rescan may split the files differently, e.g. after executors are added or removed.
    chunks = stored(
        prefixed.mapInArrow(
            partial(_build_indexed_chunks, CHUNK_BYTES),
            from_arrow_schema(_OUTLINED_CHUNK),
        )
    )
    split_df = join_small_lookup(
        chunks.select(*_CHUNK, "text"), _find_split_points(chunks), _CHUNK
    )

    text, first, last, boundary = map(col, ("text", "first_cut", "last_cut", "seam"))
    inner_runs = split_df.where(first < last).select(
        "file", text.substr(first + 1, last - first), lit(False)
    )
    fragment_array = when(first.isNull(), array(text)).otherwise(
        array(text.substr(lit(1), first), substr(text, last + 1))
    )
    fragments = split_df.select(
        *_CHUNK, boundary, posexplode(fragment_array).alias("side", "text")
    )
    ordered = sort_array(
        collect_list(struct("split", "place", text.cast("string").alias("text")))
    )["text"]
    merged = fragments.groupBy("file", (boundary + col("side")).alias("seam")).agg(
        array_join(ordered, "").alias("text")
    )
    without_brace = when(boundary == 0, substr(text, lit(2))).otherwise(text)
    boundary_runs = merged.select(
        "file", without_brace.alias("text"), (boundary == 0).alias("opens")
    )
    return boundary_runs.union(
        inner_runs.toDF(*boundary_runs.columns).withColumn("text", text.cast("string"))
    )


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Return each chunk's first and last split offsets, if any, and ``seam``, the boundary run it starts in."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("split", "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def prefix_sum(column: str) -> Column:
        return zeroifnull(F.sum(column).over(preceding))

    def file_total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("file"))

    summary = when(prefix_sum("quotes") % 2 == 0, col("from_outside")).otherwise(
        col("from_within")
    )
    resolved = chunks.select(*_CHUNK, "quotes", summary.alias("reading"))
    is_top_level = (
        prefix_sum("reading.depth_change") + col("reading.comma_depth")
        == _ELEMENT_DEPTH
    )
    # After a missing quote or bracket, the rest of the file would be treated as one element and sent to one task.
    is_balanced = (file_total("reading.depth_change") == _ELEMENT_DEPTH - 1) & (
        file_total("quotes") % 2 == 0
    )
    error_message = format_string(
        "The JSON array in %s is cut off, or its quotes or brackets do not pair up",
        "file",
    )
    split_points = when(~is_balanced, raise_error(error_message)).when(
        is_top_level, col("reading")
    )
    validated = resolved.select(*_CHUNK, split_points.alias("cuts"))
    return validated.select(
        *_CHUNK,
        "cuts.first_cut",
        "cuts.last_cut",
        count("cuts").over(preceding).alias("seam")
    )


def _build_indexed_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's pieces into indexed chunks of about ``chunk_bytes``. Longer pieces stay whole."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64) // chunk_bytes
        )
        keys = np.column_stack(
            [batch["file"].dictionary_encode().indices, batch["split"], chunk_ids]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in pairwise([*starts, len(batch)]):
            text = b"".join(batch["text"][start:stop].to_pylist())
            chunk = (
                {name: batch[name][start].as_py() for name in _CHUNK}
                | {"text": text}
                | _index_structure(text)
            )
            yield pa.RecordBatch.from_pylist([chunk], _OUTLINED_CHUNK)


def _index_structure(text: bytes) -> dict:
    masked = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_MARK[masked])
    delimiters = masked[offsets]
    is_quote = delimiters == ord('"')
    even_quotes = is_quote.cumsum() % 2 == 0
    return {
        "quotes": is_quote.sum(),
        "from_outside": _summarize_delimiters(
            delimiters[even_quotes], offsets[even_quotes]
        ),
        "from_within": _summarize_delimiters(
            delimiters[~even_quotes], offsets[~even_quotes]
        ),
    }


def _summarize_delimiters(delimiters: np.ndarray, places: np.ndarray) -> dict:
    """Compute the net depth change and candidate split points from the delimiters outside strings.

    ``places`` holds their byte offsets. Depths are relative to the chunk's start, and a split point follows its comma.
    """
    deltas = _DEPTH_STEP[delimiters]
    is_comma = delimiters == ord(",")
    if not is_comma.any():
        return {"depth_change": deltas.sum()}
    depths = deltas.cumsum()[is_comma]
    offsets = places[is_comma][depths == depths.min()] + 1
    return {
        "depth_change": deltas.sum(),
        "comma_depth": depths.min(),
        "first_cut": offsets[0],
        "last_cut": offsets[-1],
    }
