"""Queries that pseudonymise, mask and hash transactions and verify their integrity."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.jobs.collection import (
    archive_transactions,
    read_archive,
    write_block_digests,
)
from chainsieve.operators import privacy
from chainsieve.sources.tables import read_table
from chainsieve.sources.workspace import new_scratch_folder

SENSITIVE_COLUMNS = ("hash", "from_address", "to_address")


def pseudonymize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise sender and recipient addresses deterministically so shared data can still be joined."""
    return privacy.pseudonymize(read_table(spark, data_dir, "chain_transactions"))


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask transaction hashes and addresses for display in logs and support tools."""
    return privacy.mask_columns(
        read_table(spark, data_dir, "chain_transactions"), SENSITIVE_COLUMNS
    )


def audit_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all fields of each transaction for later integrity checks."""
    hashed_df = privacy.with_audit_hash(
        read_table(spark, data_dir, "chain_transactions")
    )
    return hashed_df.select("hash", "block_number", "audit_hash")


def secure_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short content-based identifier for each transaction."""
    transactions_with_id = privacy.with_secure_id(
        read_table(spark, data_dir, "chain_transactions")
    )
    return transactions_with_id.select("hash", "block_number", "secure_id")


def verify_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify stored transactions against audit hashes computed from the ingested blocks."""
    expected_hashes = write_block_digests(
        read_table(spark, data_dir, "chain_blocks"),
        new_scratch_folder(spark, "integrity"),
    )
    verified_df = privacy.verify_audit_hashes(
        read_table(spark, data_dir, "chain_transactions"), expected_hashes
    )
    return verified_df.select("hash", "block_number", "status")


def secured_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid transactions as pseudonymised JSON with audit hashes and read them back."""
    transactions = read_table(spark, data_dir, "chain_transactions")
    return read_archive(
        spark, archive_transactions(transactions, new_scratch_folder(spark, "archive"))
    )
