"""Fault injection helpers that simulate executor loss during a job in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = 96


@contextmanager
def losing_shuffle_output(spark) -> Iterator[set[int]]:
    """Drop all map output once per partially completed post-shuffle stage. Yield the set of affected stage IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_ids = set()
    stop_event = threading.Event()

    def inject_faults() -> None:
        while not stop_event.wait(0.005):
            # Skip stages that are being recomputed after an earlier fault, which have lower IDs.
            new_ids = [
                stage
                for stage in status_tracker.getActiveStageIds()
                if stage > max(affected_ids, default=-1)
            ]
            for stage in filter(None, map(status_tracker.getStageInfo, new_ids)):
                if (
                    stage.numTasks == PARTITIONS
                    and 0 < stage.numCompletedTasks < PARTITIONS / 2
                ):
                    affected_ids.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor("driver")

    thread = threading.Thread(target=inject_faults)
    thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        thread.join()


def many_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session in which every join and aggregation has enough tasks to inject a fault mid-stage."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def any_stage_retried(spark: SparkSession, stage_ids: set[int]) -> bool:
    stage_infos = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    return any(stage.currentAttemptId > 0 for stage in stage_infos)
