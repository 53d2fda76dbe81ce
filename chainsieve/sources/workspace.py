"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chainsieve.sources import files
from chainsieve.sources.tables import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
# Paths of the intermediate results created so far in the innermost ``transient_results`` block.
_transient_paths: ContextVar[list[str]] = ContextVar("made")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(Path(_temporary_folder().name).as_uri())
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_transient_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path, registered for cleanup by the enclosing ``transient_results`` block, if any."""
    folder = new_scratch_folder(spark, prefix)
    _transient_paths.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that a plan that reads it several times computes it only once."""
    get_shared_folder(df.sparkSession)
    result = df.checkpoint()
    if (paths := _transient_paths.get(None)) is not None:
        paths.append(
            result._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return result


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Writing costs more than with ``materialize``, but partial reads cost far less."""
    return write_parquet(df, new_transient_folder(df.sparkSession, "stored"))


@contextmanager
def transient_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and transient folders created within the block."""
    paths = []
    token = _transient_paths.set(paths)
    try:
        yield
    finally:
        _transient_paths.reset(token)
        for folder in paths:
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is created on first use and removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="chainsieve-", ignore_cleanup_errors=True)
