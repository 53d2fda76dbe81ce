"""Ingest the transactions of each landed block into a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsieve.operators.blocks import extract_block_transactions
from chainsieve.operators.validation import filter_invalid_rows, filter_valid_rows
from chainsieve.session import cached, run_concurrently
from chainsieve.sources.chain_tables import (
    quarantine_table,
    transaction_table,
    with_block_bucket,
)
from chainsieve.streaming.runner import BLOCK_SECONDS, start_foreach_batch


def start_chain_monitor(
    blocks: DataFrame,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    on_transactions: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Append valid transactions to the ``transaction_table`` and invalid ones to the ``quarantine_table``.

    A redelivered block is deduplicated against the partition for its block number, so the stream
    is stateless, needs no watermark, and accepts arbitrarily late blocks.

    ``on_transactions`` receives each micro-batch's new valid transactions just before they are written.
    Delivery is at-least-once: the latest transactions may be sent again after a restart.
    """

    def notify_new_transactions(new_df: DataFrame) -> None:
        if on_transactions:
            on_transactions(new_df.drop("block_bucket"))

    def ingest_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        with cached(with_block_bucket(extract_block_transactions(batch))) as tx_df:
            run_concurrently(
                spark,
                lambda: quarantine_table(spark, output).append(
                    filter_invalid_rows(tx_df)
                ),
                lambda: transaction_table(spark, output).append(
                    filter_valid_rows(tx_df), notify_new_transactions
                ),
            )

    return start_foreach_batch(blocks, ingest_batch, output, interval_seconds)
