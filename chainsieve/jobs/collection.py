"""Block and transaction ingestion: quarantine, CSV export, pseudonymised archiving and integrity digests."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chainsieve import schemas
from chainsieve.functions.fields import BLOCK_RULES
from chainsieve.functions.times import format_time_label, utc_now
from chainsieve.operators.blocks import filter_block_range, extract_block_transactions
from chainsieve.operators.privacy import compute_audit_hashes, secure_transactions
from chainsieve.operators.validation import filter_invalid_rows, filter_valid_rows
from chainsieve.session import run_concurrently
from chainsieve.sources.csv_files import write_csv
from chainsieve.sources.json_files import read_json, write_json
from chainsieve.sources.tables import write_parquet
from chainsieve.sources.workspace import materialize

log = logging.getLogger(__name__)


class CollectionResult(NamedTuple):
    """Valid transactions extracted from blocks, with counts of quarantined transactions and invalid headers."""

    transactions: DataFrame
    quarantined_transactions: int
    invalid_headers: int


def quarantine_rows(invalid_df: DataFrame, path: str) -> int:
    """Write invalid rows to ``path``, log a warning if there are any, and return the row count."""
    # Avoid counting with an Observation: in Spark 4.1, it leaves the session's fitted MLlib models unserialisable.
    count = write_parquet(invalid_df, path).count()
    if count:
        log.warning("Set %d rows aside in %s", count, path)
    return count


def validate_and_write_transactions(
    transactions: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid transactions to ``valid`` and invalid ones with their errors to ``quarantine``, and return both."""
    valid_df, quarantined_df = run_concurrently(
        transactions.sparkSession,
        lambda: write_parquet(filter_valid_rows(transactions), f"{output}/valid"),
        lambda: write_parquet(
            filter_invalid_rows(transactions), f"{output}/quarantine"
        ),
    )
    return valid_df, quarantined_df


def collect_blocks(blocks: DataFrame, output: str) -> CollectionResult:
    """Flatten blocks and quarantine invalid transactions. Invalid headers are reported without dropping the block."""
    transactions = materialize(extract_block_transactions(blocks))
    headers = blocks.select(*schemas.BLOCK_HEADER.names)
    counts = run_concurrently(
        blocks.sparkSession,
        lambda: quarantine_rows(
            filter_invalid_rows(transactions), f"{output}/quarantine"
        ),
        lambda: quarantine_rows(
            filter_invalid_rows(headers, BLOCK_RULES), f"{output}/invalid_headers"
        ),
    )
    return CollectionResult(filter_valid_rows(transactions), *counts)


def export_block_range(
    blocks: DataFrame, first_block: int, last_block: int, output: str
) -> str:
    """Export the valid transactions in a block range to CSV with plaintext addresses, and return the path."""
    path = f"{output}/transactions"
    write_csv(
        collect_blocks(
            filter_block_range(blocks, first_block, last_block), output
        ).transactions,
        path,
    )
    return path


def write_archive(
    valid_df: DataFrame, output: str, run_time: datetime, salt: bytes = b""
) -> str:
    """Archive valid transactions as pseudonymised JSON with integrity digests, and return the timestamped path."""
    path = f"{output}/archive_{format_time_label(run_time)}"
    write_json(secure_transactions(valid_df, salt), path)
    return path


def archive_transactions(
    transactions: DataFrame,
    output: str,
    run_time: datetime | None = None,
    salt: bytes = b"",
) -> str:
    """Archive valid transactions, quarantine invalid ones, and return the archive path."""
    run_time = run_time or utc_now()
    path, _ = run_concurrently(
        transactions.sparkSession,
        lambda: write_archive(filter_valid_rows(transactions), output, run_time, salt),
        lambda: quarantine_rows(
            filter_invalid_rows(transactions),
            f"{output}/quarantine_{format_time_label(run_time)}",
        ),
    )
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, schemas.SECURED_TRANSACTION)


def write_block_digests(blocks: DataFrame, output: str) -> DataFrame:
    """Write the hash and integrity digest of every transaction in the blocks, and return the written rows."""
    return write_parquet(
        compute_audit_hashes(extract_block_transactions(blocks)), f"{output}/seals"
    )
