"""Write JSON Lines files, and read either JSON Lines or JSON array files."""

import re
from codecs import BOM_UTF8
from collections import defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from chainsieve.functions.numeric import column
from chainsieve.schemas import STRING, build_schema
from chainsieve.session import run_concurrently, create_small_df
from chainsieve.sources import files
from chainsieve.sources.json_runs import PIECE_SEPARATOR, runs_of
from chainsieve.sources.large_files import is_from_files, file_uri, find_large_files

# Approximate cost of tracking a file's nesting depth, as a multiple of the cost of parsing it whole.
TRACING_COST = 16

_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_WHITE_SPACE = " \t\r\n"
# Matches an array whose first object starts a line, with its members either on that line or indented further.
_INDENTED_ARRAY = re.compile(rb'\s*\[\s*?(\n[ \t]*)\{(?:[ \t]*|\s*?\1[ \t]+)"')
_END_BYTES = 1_024


def write_json(rows: DataFrame, path: str, append: bool = False) -> None:
    """Write splittable JSON Lines files with explicit nulls."""
    writer = rows.write.mode("append" if append else "errorifexists")
    writer.option("timestampNTZFormat", _MICROSECONDS).json(
        path, ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines. A record that does not match the schema fails the job with an error naming the file."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_json_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's JSON Lines log, or return an empty DataFrame if the path does not exist yet."""
    return (
        read_json(spark, path, schema)
        if files.exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType, split: bool = True
) -> DataFrame:
    """Read files that each contain one JSON array, returning one row per element.

    A malformed file fails the job with an error naming the file.

    Large files are split across tasks. An indented file takes a single pass: JSON strings cannot contain raw line
    breaks, so the prefix of the first element's line never starts a nested object. Other layouts require tracking the
    nesting depth first, which is done only for files large enough to benefit from the parallelism. Set
    ``split=False`` to read each file in one task if its indentation does not reflect its nesting.
    """
    large_uris = find_large_files(spark, path) if split else []
    uris_by_separator = defaultdict(list)
    separators = run_concurrently(
        spark,
        *(partial(_detect_separator, spark, uri) for uri in large_uris),
        at_once=32,
    )
    depth_scan_uris = set(
        find_large_files(spark, path, TRACING_COST)
        if PIECE_SEPARATOR in separators
        else ()
    )
    for uri, separator in zip(large_uris, separators, strict=True):
        if separator and (separator != PIECE_SEPARATOR or uri in depth_scan_uris):
            uris_by_separator[separator].append(uri)

    whole_file_df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    split_dfs = []
    for separator, uris in uris_by_separator.items():
        whole_file_df = whole_file_df.filter(~is_from_files(uris))
        chunks = spark.read.text(path, lineSep=separator).filter(is_from_files(uris))
        split_dfs.append(
            _parse_array_elements(
                (
                    runs_of(chunks)
                    if separator == PIECE_SEPARATOR
                    else _restore_indented_fragments(chunks)
                ),
                schema,
            )
        )
    return reduce(
        DataFrame.union, split_dfs, whole_file_df.select(*map(column, schema.names))
    )


def _detect_separator(spark: SparkSession, uri: str) -> str | None:
    """Detect the separator from the file's head and tail. Indented arrays split before each element's first member."""
    head, tail = files.read_head_and_tail(spark, unquote(uri), _END_BYTES)
    head = head.removeprefix(BOM_UTF8)
    if not head.lstrip().startswith(b"["):
        return None
    # Truncation exactly between two elements cannot be detected from any single chunk.
    if not tail.rstrip().endswith(b"]"):
        raise ValueError(f"The JSON array in {uri} is cut off")
    indent_match = _INDENTED_ARRAY.match(head)
    return indent_match[1].decode() + "{" if indent_match else PIECE_SEPARATOR


def _restore_indented_fragments(chunks: DataFrame) -> DataFrame:
    """Restore the leading brace consumed by the separator, and drop the chunk holding the array's opening bracket."""
    chunk = btrim("value", lit(_WHITE_SPACE))
    is_array_start = (chunk == "[") & (col("_metadata.file_block_start") == 0)
    text = concat(lit("{"), chunk)
    return chunks.filter(~is_array_start).select(
        file_uri().alias("file"), text.alias("text"), lit(False).alias("opens")
    )


def _parse_array_elements(fragments: DataFrame, schema: StructType) -> DataFrame:
    """Parse array fragments ending in a comma or the closing bracket, padding open ends with placeholder objects."""
    fragment, opens_array, parsed = map(col, ("text", "opens", "parsed"))
    prefix = when(opens_array, "").otherwise("[{},")
    suffix = when(fragment.endswith(","), "{}]").otherwise("")
    # Wrap the array in an object, since only then does the parser report unconsumed input.
    wrapped_json = concat(lit('{"elements": '), prefix, fragment, suffix, lit("}"))
    wrapper_schema = build_schema(elements=ArrayType(schema), unreadable=STRING)
    parsed_df = fragments.select(
        "file",
        (~opens_array).cast("int").alias("before"),
        fragment.endswith(",").cast("int").alias("after"),
        from_json(
            wrapped_json, wrapper_schema, {"columnNameOfCorruptRecord": "unreadable"}
        ).alias("parsed"),
    )
    left_padding = col("before")
    right_padding = col("after")
    elements = F.slice(
        parsed["elements"],
        left_padding + 1,
        size(parsed["elements"]) - left_padding - right_padding,
    )
    error_message = format_string(
        "An element of the JSON array in %s is malformed or does not fit the schema",
        "file",
    )
    return parsed_df.select(
        inline(
            when(parsed["unreadable"].isNull(), elements).otherwise(
                raise_error(error_message)
            )
        )
    )
