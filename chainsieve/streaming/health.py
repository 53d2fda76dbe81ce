"""Monitor the liveness and progress of unattended streams through listener reports that any process can read.

A failed stream reports its own failure. A killed process cannot, so it is detected by a heartbeat timeout.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, timestamp_diff, when
from pyspark.sql.streaming import StreamingQueryListener, listener

from chainsieve.functions.times import processing_time, format_time_label, utc_now
from chainsieve.schemas import DOUBLE, LONG, STRING, UTC_TIME, build_schema
from chainsieve.sources import files
from chainsieve.sources.json_files import read_json_or_empty
from chainsieve.streaming.callbacks import notify

log = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 300
HEARTBEAT_TIMEOUT_SECONDS = 3 * REPORT_INTERVAL_SECONDS
# Totals cover a single run and reset on restart.
HEALTH_REPORT = build_schema(
    build_schema(
        run_id=STRING,
        status=STRING,
        started_at=UTC_TIME,
        reported_at=UTC_TIME,
        error=STRING,
    ),
    build_schema(
        batches=LONG,
        last_batch_id=LONG,
        input_rows=LONG,
        busy_seconds=DOUBLE,
        slowest_batch_seconds=DOUBLE,
    ),
)

_FINAL_EVENT_TIMEOUT_SECONDS = 30


class StreamHealthMonitor(StreamingQueryListener):
    """Writes a ``HEALTH_REPORT`` for an output folder's stream on start, periodically, and on termination."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        on_failure: Callable[[dict], None] | None,
        report_seconds: float,
    ):
        self._spark = spark
        self._output = output
        self._on_failure = on_failure
        self._pause = timedelta(seconds=report_seconds)
        self._runs: dict[str, dict] = {}
        self._run_ended = Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self._output:
            totals = {
                "batches": 0,
                "input_rows": 0,
                "busy_seconds": 0.0,
                "slowest_batch_seconds": 0.0,
            }
            run = totals | {
                "run_id": str(event.runId),
                "status": "running",
                "started_at": utc_now(),
            }
            self._report(run)
            self._runs[run["run_id"]] = run

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        run = self._runs.get(str(progress.runId))
        seconds = progress.batchDuration / 1_000
        if run and "addBatch" in progress.durationMs:
            log.info(
                "Batch %d of %s: %d rows, %.1f s",
                progress.batchId,
                self._output,
                progress.numInputRows,
                seconds,
            )
            run["batches"] += 1
            run["last_batch_id"] = progress.batchId
            run["input_rows"] += progress.numInputRows
            run["busy_seconds"] += seconds
            run["slowest_batch_seconds"] = max(run["slowest_batch_seconds"], seconds)
        self._report_if_due(run)

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        self._report_if_due(self._runs.get(str(event.runId)))

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        run = self._runs.get(str(event.runId))
        if run is None:
            return
        run["status"] = "failed" if event.exception else "stopped"
        run["error"] = (
            event.exception and event.exception.partition("\n\tat ")[0].strip()
        )
        self._report(run)
        if event.exception:
            log.error("The stream of %s has died: %s", self._output, run["error"])
            notify(self._on_failure, run)
        with self._run_ended:
            del self._runs[run["run_id"]]
            self._run_ended.notify_all()

    def await_last_events(self) -> None:
        """Wait for pending termination events, which reach listeners shortly after ``awaitTermination`` returns."""
        active_run_ids = {str(query.runId) for query in self._spark.streams.active}
        with self._run_ended:
            self._run_ended.wait_for(
                lambda: self._runs.keys() <= active_run_ids,
                _FINAL_EVENT_TIMEOUT_SECONDS,
            )

    def _report_if_due(self, run: dict | None) -> None:
        if run and utc_now() - run["reported_at"] >= self._pause:
            self._report(run)

    def _report(self, run: dict) -> None:
        """Write a report, suppressing errors so that ``on_failure`` still runs when storage caused the failure."""
        run["reported_at"] = utc_now()
        notify(self._write, run)

    def _write(self, run: dict) -> None:
        path = f"{self._output}/health/{format_time_label(run['reported_at'])}-{run['run_id']}.json"
        files.write_text(
            self._spark, path, json.dumps(run, default=lambda dt: dt.isoformat())
        )


@contextmanager
def watching(
    spark: SparkSession,
    output: str,
    on_failure: Callable[[dict], None] | None = None,
    report_seconds: float = REPORT_INTERVAL_SECONDS,
) -> Iterator[None]:
    """Record the health of the stream started for ``output`` within the block.

    ``on_failure`` receives a failed run's final report. It runs on Spark's listener thread, so it must return quickly.
    """
    monitor = StreamHealthMonitor(spark, output, on_failure, report_seconds)
    spark.streams.addListener(monitor)
    try:
        yield
    finally:
        monitor.await_last_events()
        spark.streams.removeListener(monitor)


def get_stream_health(
    spark: SparkSession, output: str, silent_seconds: float = HEARTBEAT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the latest report for each run.

    The status is ``running``, ``stopped``, ``failed``, or ``silent`` if the next heartbeat is overdue.
    """
    reports = read_json_or_empty(spark, f"{output}/health", HEALTH_REPORT)
    latest = reports.groupBy("run_id").agg(
        max_by(struct(*HEALTH_REPORT.names), "reported_at").alias("report")
    )
    is_overdue = (
        timestamp_diff("SECOND", col("reported_at"), processing_time())
        >= silent_seconds
    )
    status = when((col("status") == "running") & is_overdue, "silent").otherwise(
        col("status")
    )
    return latest.select("report.*").withColumn("status", status)
