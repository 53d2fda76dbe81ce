"""Reconcile a landing folder with the files its stream has read. Works from any process, even while the stream runs.

The file source tracks files by name. It raises no error if a file reuses a known name, or is deleted before its batch
commits. Both cause data loss, and both are detected by joining the folder listing with the stream's checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    regexp_replace,
    unix_millis,
    when,
    zeroifnull,
)

from chainsieve.schemas import LONG, STRING, build_schema
from chainsieve.session import create_small_df
from chainsieve.sources import files
from chainsieve.sources.large_files import file_uri
from chainsieve.streaming.runner import checkpoint_folder

LOST_STATUSES = ("replaced", "vanished")

# An entry in Spark's file source log. The timestamp is the file's modification time, in epoch milliseconds.
_SOURCE_LOG_ENTRY = build_schema(path=STRING, timestamp=LONG, batchId=LONG)
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": True, "ignoreMissingFiles": True}


def list_landed_files(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """List each ``file`` in the landing folder or the source log of ``output``, with its ``batch_id`` and ``status``:

    * ``waiting``: not yet assigned to a batch. Files older than the stream's ``max_age_days`` keep this status.
    * ``in_progress``: its batch has not committed. If the stream has failed, the file is read again on restart.
    * ``read``: its batch has committed. If the file has since been archived, ``bytes`` is null.
    * ``replaced``: its modification time differs from the logged one. Redeliver any new content under a new name.
    * ``vanished``: missing although its batch has not committed. Restore it before restarting.

    Landed files are never opened, and zero-byte files are not listed.
    """
    # Order matters: a file that the stream concurrently picks up or archives must not be reported as vanished.
    logged_files = _read_source_log(spark, output)
    listing = (
        spark.read.format("binaryFile")
        .options(**_FILE_LISTING_OPTIONS)
        .load(landing_dir)
    )
    commits = files.children(spark, f"{checkpoint_folder(output)}/commits")

    is_committed = col("batch_id") <= max(
        (int(name) for name in commits if name.isdigit()), default=-1
    )
    status = (
        when(isnull("batch_id"), "waiting")
        .when(unix_millis("modificationTime") != col("timestamp"), "replaced")
        .when(is_committed, "read")
        .when(isnull("length"), "vanished")
        .otherwise("in_progress")
    )
    current_files = listing.select(
        _normalize_uri(file_uri()).alias("file"), "length", "modificationTime"
    )
    joined = current_files.join(logged_files, "file", "full")
    return joined.select(
        "file", status.alias("status"), "batch_id", col("length").alias("bytes")
    )


def summarize_landed_files(landed_files: DataFrame) -> DataFrame:
    """Summarize ``list_landed_files`` output by status: total ``files`` and ``bytes``, and an ``example`` file."""
    totals = count("*").alias("files"), zeroifnull(F.sum("bytes")).alias("bytes")
    return landed_files.groupBy("status").agg(*totals, F.min("file").alias("example"))


def _read_source_log(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest source log entry for each file.

    The log is JSON Lines after a version header, and compaction can list a file more than once.
    """
    folder = f"{checkpoint_folder(output)}/sources"
    reader = spark.read.options(**_FILE_LISTING_OPTIONS)
    entries = (
        reader.json(folder, _SOURCE_LOG_ENTRY)
        if files.exists(spark, folder)
        else create_small_df(spark, [], _SOURCE_LOG_ENTRY)
    )
    by_file = entries.filter(isnotnull("path")).groupBy(
        _normalize_uri(col("path")).alias("file")
    )
    return by_file.agg(
        F.max("batchId").alias("batch_id"),
        max_by("timestamp", "batchId").alias("timestamp"),
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since URIs without a host appear in both forms."""
    return regexp_replace(uri, r"^(\w+):///", "$1:/")
