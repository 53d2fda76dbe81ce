"""Shared ``foreachBatch`` helpers. Each query is named after its output folder and stores its checkpoint there."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsieve.sources.stores import UpsertedTable

BLOCK_SECONDS = 12
# Pass as the interval to use the availableNow trigger: process all available data, then stop.
UNTIL_CAUGHT_UP = None


def checkpoint_folder(output: str) -> str:
    return f"{output}/checkpoint"


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval_seconds: float | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, immediately and then at every trigger interval.

    A batch interrupted by a shutdown is replayed on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.queryName(output).outputMode(mode)
    if interval_seconds is UNTIL_CAUGHT_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.foreachBatch(process_batch).start(
        checkpointLocation=checkpoint_folder(output)
    )


def start_upserts(
    aggregated_df: DataFrame,
    table: UpsertedTable,
    output: str,
    interval_seconds: float | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""
    return start_foreach_batch(
        aggregated_df, table.upsert, output, interval_seconds, mode="update"
    )
