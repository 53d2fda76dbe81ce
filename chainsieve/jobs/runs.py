"""Track job runs with manifests.

Each run writes to its own directory and, as its last step, appends a manifest to
``<output>/manifests``. Readers discover runs through their manifests, so they never see partial output.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import MapType

from chainsieve.functions.times import format_time_label, utc_now
from chainsieve.jobs.feature_files import TABLE_REPORT
from chainsieve.schemas import (
    DOUBLE,
    LONG,
    RUN_METADATA,
    STRING,
    UTC_TIME,
    build_schema,
)
from chainsieve.session import create_small_df
from chainsieve.sources import files
from chainsieve.sources.json_files import read_json_or_empty, write_json
from chainsieve.sources.workspace import transient_results

log = logging.getLogger(__name__)

MANIFEST = build_schema(
    build_schema(
        run_id=STRING,
        status=STRING,
        error=STRING,
        started_at=UTC_TIME,
        duration_seconds=DOUBLE,
    ),
    build_schema(
        first_block=LONG,
        last_block=LONG,
        invalid_headers=LONG,
        quarantined_transactions=LONG,
    ),
    RUN_METADATA,
    build_schema(
        removed_rows=LONG,
        train_samples=LONG,
        test_samples=LONG,
        paths=MapType(STRING, STRING),
    ),
    TABLE_REPORT,
)


class RunFailed(RuntimeError):
    """Raised when a run fails. The ``manifest`` attribute contains the error details."""

    def __init__(self, manifest: dict):
        super().__init__(manifest["error"])
        self.manifest = manifest


def run_with_manifest(
    spark: SparkSession, output: str, job_fn: Callable[[str, datetime], dict]
) -> dict:
    """Call ``job_fn`` with a new run directory and the start time, then write and return its ``MANIFEST`` record.

    A failure is recorded with status ``error`` and raises ``RunFailed``. Intermediate results contain
    plaintext addresses and are removed whether the run succeeds or fails.
    """
    started_at, job_error = utc_now(), None
    manifest = {"run_id": format_time_label(started_at), "started_at": started_at}
    try:
        with transient_results(spark):
            manifest |= job_fn(
                files.qualify_path(spark, f"{output}/runs/{manifest['run_id']}"),
                started_at,
            )
    except Exception as error:
        job_error, manifest = error, manifest | _failure_outcome(error)
    manifest["duration_seconds"] = (utc_now() - started_at).total_seconds()
    try:
        write_json(
            create_small_df(spark, [manifest], MANIFEST),
            f"{output}/manifests",
            append=True,
        )
    except Exception as error:
        raise RunFailed(manifest | _failure_outcome(job_error or error)) from error
    log.info("Run %s ended with status %s", manifest["run_id"], manifest["status"])
    if job_error:
        raise RunFailed(manifest) from job_error
    return manifest


def read_manifests(spark: SparkSession, output: str) -> DataFrame:
    """Read all manifests, with one row per finished run."""
    return read_json_or_empty(spark, f"{output}/manifests", MANIFEST)


def get_latest_manifest(spark: SparkSession, output: str) -> Row | None:
    """Return the manifest of the latest run that did not fail, if any."""
    return (
        read_manifests(spark, output)
        .filter(col("status") != "error")
        .orderBy(desc("started_at"))
        .first()
    )


def error_message(error: Exception) -> str:
    """Return the exception message without the JVM stack trace."""
    return str(error).partition("\n\tat ")[0] or type(error).__name__


def _failure_outcome(error: Exception) -> dict:
    return {"status": "error", "error": error_message(error)}
