"""Streaming aggregation of network statistics over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chainsieve.functions.times import processing_time
from chainsieve.operators.network_windows import WINDOW_SCHEMA, SlidingWindows
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.session import cached
from chainsieve.sources.stores import UpsertedTable
from chainsieve.streaming.runner import BLOCK_SECONDS, start_foreach_batch

DAILY_WINDOWS = SlidingWindows()


def network_window_table(spark: SparkSession, output: str) -> UpsertedTable:
    return UpsertedTable(
        spark, f"{output}/network_windows", WINDOW_SCHEMA, ["window_start"]
    )


def start_network_windows(
    transactions: DataFrame,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    sliding: SlidingWindows = DAILY_WINDOWS,
) -> StreamingQuery:
    """Start a query that upserts the windows affected by each micro-batch's valid transactions.

    The state holds one row per pane (slide interval), regardless of data volume. It is never evicted, so
    late-arriving transactions always update their windows.
    """
    window_table = network_window_table(transactions.sparkSession, output)
    timestamped_df = filter_valid_rows(transactions).withColumn(
        "batch_time", processing_time()
    )
    pane_totals = sliding.panes(timestamped_df, F.max("batch_time").alias("changed_at"))

    def upsert_windows(panes: DataFrame, batch_id: int) -> None:
        with cached(panes):
            changed_panes = panes.filter("is_changed")
            first, last = changed_panes.agg(
                F.min("pane_start"), F.max("pane_start")
            ).first()
            if first is None:
                return
            nearby_panes = panes.filter(
                col("pane_start").between(first - sliding.length, last + sliding.length)
            )
            window_keys = (
                sliding.memberships(changed_panes).select("window_start").distinct()
            )
            window_table.upsert(
                sliding.windows(nearby_panes).join(
                    window_keys, "window_start", "left_semi"
                ),
                batch_id,
            )

    flagged_panes = pane_totals.withColumn(
        "is_changed", col("changed_at") >= processing_time()
    )
    return start_foreach_batch(
        flagged_panes, upsert_windows, output, interval_seconds, mode="complete"
    )
