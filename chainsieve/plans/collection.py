"""Queries over ingested chain data: blocks, transactions, receipts and balances."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from chainsieve import schemas
from chainsieve.jobs import history, retention
from chainsieve.jobs.collection import export_block_range
from chainsieve.operators import blocks, enrichment
from chainsieve.sources.csv_files import read_csv
from chainsieve.sources.tables import read_table
from chainsieve.sources.workspace import new_scratch_folder

FIRST_BLOCK = 40_400_000
LAST_BLOCK = 41_317_500
SWEEP_TIME = datetime(2025, 2, 15)


def block_range_scan(
    spark: SparkSession, data_dir: str, first: int = FIRST_BLOCK, last: int = LAST_BLOCK
) -> DataFrame:
    """Return the header and transaction count of each ingested block in a range."""
    in_range = blocks.filter_block_range(
        read_table(spark, data_dir, "chain_blocks"), first, last
    )
    return in_range.select(
        *schemas.BLOCK_HEADER.names,
        array_size("transactions.nonce").alias("transaction_count"),
    )


def block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all ingested blocks into deduplicated transaction rows."""
    return blocks.extract_block_transactions(
        read_table(spark, data_dir, "chain_blocks")
    )


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions from the last 24 hours, measured in blocks from the chain head."""
    return blocks.recent_transactions(read_table(spark, data_dir, "chain_blocks"))


def missing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block ranges that were skipped during collection and need to be refetched."""
    return blocks.missing_blocks(read_table(spark, data_dir, "chain_blocks"))


def chain_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed block and its going gas price."""
    return blocks.chain_head(read_table(spark, data_dir, "chain_blocks"))


def block_range_export(
    spark: SparkSession, data_dir: str, first: int = FIRST_BLOCK, last: int = LAST_BLOCK
) -> DataFrame:
    """Export the valid transactions in a block range to CSV and read them back."""
    raw_blocks = read_table(spark, data_dir, "chain_blocks")
    path = export_block_range(
        raw_blocks, first, last, new_scratch_folder(spark, "export")
    )
    return read_csv(spark, path, schemas.TRANSACTION)


def receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas used, status and log count from each transaction's latest receipt."""
    return enrichment.summarize_receipts(read_table(spark, data_dir, "tx_receipts"))


def receipt_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its receipt so the gas limit can be compared with the gas actually used."""
    transactions = read_table(spark, data_dir, "chain_transactions").select(
        "hash", "block_number", "gas_used"
    )
    return enrichment.with_receipts(
        transactions, read_table(spark, data_dir, "tx_receipts")
    )


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the latest sender and recipient balances."""
    transactions = read_table(spark, data_dir, "chain_transactions").select(
        "hash", "from_address", "to_address"
    )
    return enrichment.with_balances(
        transactions, read_table(spark, data_dir, "balance_snapshots")
    )


def transaction_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions from the ingested blocks into the stored history and return it, one row per hash."""
    output_dir = new_scratch_folder(spark, "history")
    history.initialize_history(
        read_table(spark, data_dir, "chain_transactions"), output_dir
    )
    history.merge_into_history(block_transactions(spark, data_dir), output_dir)
    return history.read_history(spark, output_dir)


def retention_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = SWEEP_TIME
) -> DataFrame:
    """Apply 30-day retention to the raw and processed datasets and report expired and retained row counts."""
    datasets = {
        "raw": retention.RetentionDataset(
            read_table(spark, data_dir, "chain_transactions"), "timestamp"
        ),
        "processed": retention.RetentionDataset(
            read_table(spark, data_dir, "feature_exports"), "block_time"
        ),
    }
    return retention.sweep(
        spark, datasets, new_scratch_folder(spark, "retained"), as_of
    )
