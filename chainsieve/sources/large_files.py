"""Identify text files that are large enough to be split across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

_COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def find_large_files(
    spark: SparkSession, path: str, min_skew_factor: float = 0
) -> list[str]:
    """Return the URIs of uncompressed files that exceed the split size, given Spark's settings and the bytes per core.

    With ``min_skew_factor``, return only likely stragglers: files that also exceed that multiple of the bytes per core.
    """
    listing = spark.read.format("binaryFile").load(path)
    if all(name.endswith(_COMPRESSED_EXTENSIONS) for name in listing.inputFiles()):
        return []
    sizes = dict(listing.select(file_uri(), "length").collect())
    sql_conf = spark._jconf
    bytes_per_core = sum(sizes.values()) / spark.sparkContext.defaultParallelism
    max_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(bytes_per_core, sql_conf.filesOpenCostInBytes()),
    )
    threshold = max(max_split_bytes, min_skew_factor * bytes_per_core)
    return [
        uri
        for uri, size in sizes.items()
        if size > threshold and not uri.endswith(_COMPRESSED_EXTENSIONS)
    ]


def file_uri() -> Column:
    """Return the URI of each scanned row's source file."""
    return col("_metadata.file_path")


def is_from_files(uris: Sequence[str]) -> Column:
    """Match rows read from ``uris``. Filtering a scan on this or its negation prunes files before they are opened."""
    return file_uri().isin(list(uris))
