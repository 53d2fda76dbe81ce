"""Refresh the features for the most recent hours of blocks by rerunning the batch job.

Every row's features depend on exact statistics over the whole lookback window, so each new block changes all
rows. Each refresh therefore streams newly landed blocks into a table partitioned by block number, and then reads
back only that window. Blocks are persisted before they are processed, so a failed run loses none.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, size, when

from chainsieve import schemas
from chainsieve.jobs.feature_run import DEFAULT_RUN, RunSettings, process_blocks
from chainsieve.jobs.runs import (
    RunFailed,
    get_latest_manifest,
    read_manifests,
    run_with_manifest,
)
from chainsieve.operators.blocks import get_lookback_range
from chainsieve.session import create_small_df
from chainsieve.sources.chain_tables import BLOCKS_PER_PARTITION, with_block_bucket
from chainsieve.sources.stores import PartitionedTable
from chainsieve.sources.tables import read_parquet
from chainsieve.streaming.callbacks import notify
from chainsieve.streaming.runner import UNTIL_CAUGHT_UP, start_foreach_batch

log = logging.getLogger(__name__)

REFRESH_SECONDS = 300


def run_feature_refresh_loop(
    blocks: DataFrame,
    output: str,
    interval_seconds: float | None = REFRESH_SECONDS,
    settings: RunSettings = DEFAULT_RUN,
    on_refresh: Callable[[dict], None] | None = None,
    stop: Event | None = None,
) -> None:
    """Refresh features from a stream of blocks immediately, and then at every interval until ``stop`` is set.

    Refreshes never overlap, and run whether or not new blocks have landed. ``on_refresh`` receives every
    manifest, whether its status is ``success``, ``no_data`` or ``error``. If it raises, the error is logged and the
    next refresh still runs. Without an interval, only one refresh runs.
    """
    stop = stop or Event()
    while not stop.is_set():
        start_time = time.monotonic()
        try:
            manifest = refresh_features(blocks, output, settings)
        except RunFailed as error:
            log.error("A refresh failed, and the next will try again: %s", error)
            manifest = error.manifest
        notify(on_refresh, manifest)
        if interval_seconds is UNTIL_CAUGHT_UP:
            return
        stop.wait(start_time + interval_seconds - time.monotonic())


def refresh_features(
    blocks: DataFrame, output: str, settings: RunSettings = DEFAULT_RUN
) -> dict:
    """Ingest newly landed blocks, then write a snapshot and all batch job outputs, using ``run_with_manifest``."""
    schema = schemas.build_schema(schemas.BLOCK, block_bucket=schemas.LONG)
    block_table = PartitionedTable(
        blocks.sparkSession, f"{output}/blocks", schema, "block_bucket"
    )

    def ingest_batch(batch: DataFrame, _: int) -> None:
        # A replayed batch writes its blocks twice. The duplicates are dropped when the blocks are flattened.
        block_table.append(with_block_bucket(batch, "number"))

    def refresh(folder: str, started_at: datetime) -> dict:
        start_foreach_batch(
            blocks, ingest_batch, output, UNTIL_CAUGHT_UP
        ).awaitTermination()
        buckets = list(map(int, block_table.partitions()))
        earliest, _ = get_lookback_range(max(buckets, default=0), settings.hours_back)
        recent = block_table.read_partitions(
            bucket for bucket in buckets if bucket + BLOCKS_PER_PARTITION > earliest
        )
        return process_blocks(
            recent, replace(settings, keep_snapshot=True), folder, started_at
        )

    return run_with_manifest(blocks.sparkSession, output, refresh)


def read_current_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the uncleaned features from the latest completed refresh."""
    manifest = get_latest_manifest(spark, output)
    if manifest is None or manifest.status != "success":
        return create_small_df(spark, [], schemas.FEATURES)
    return read_parquet(spark, manifest.paths["snapshot"], schemas.FEATURES)


def read_run_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per refresh, in order, with its status, counts and the run number of the latest success."""
    # An unpartitioned window is safe here: there is one row per refresh, regardless of data volume.
    run_window = Window.orderBy("started_at")
    succeeded = col("status") == "success"
    numbered_runs = read_manifests(spark, output).withColumn(
        "run_number", row_number().over(run_window)
    )
    return numbered_runs.select(
        "run_number",
        "status",
        col("total_transactions").alias("transactions_collected"),
        col("processed_transactions").alias("features_created"),
        "train_samples",
        "test_samples",
        when(succeeded, size("columns")).alias("feature_count"),
        "error",
        col("duration_seconds").alias("processing_duration"),
        F.max(when(succeeded, col("run_number")))
        .over(run_window)
        .alias("last_success"),
    )
