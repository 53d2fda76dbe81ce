"""Upsert overlapping transaction batches into a history table with one row per hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from chainsieve import schemas
from chainsieve.operators.validation import filter_invalid_rows, filter_valid_rows
from chainsieve.session import cached
from chainsieve.sources.chain_tables import quarantine_table, with_block_bucket
from chainsieve.sources.stores import UpsertedTable

INITIAL_BATCH_ID = 0


def history_table(spark: SparkSession, output: str) -> UpsertedTable:
    return UpsertedTable(spark, f"{output}/history", schemas.TRANSACTION, ["hash"])


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest row for each hash.

    ``origin`` is ``kept`` for rows from the initial load, ``replaced`` if they were later overwritten,
    and ``inserted`` for hashes added after the initial load.
    """
    min_batch_id = F.min("batch_id")
    max_batch_id = F.max("batch_id")
    origin = (
        when(max_batch_id == INITIAL_BATCH_ID, "kept")
        .when(min_batch_id == INITIAL_BATCH_ID, "replaced")
        .otherwise("inserted")
    )
    return history_table(spark, output).read(origin.alias("origin"))


def deduplicate_by_hash(transactions: DataFrame) -> DataFrame:
    """Keep the row from the latest block for each hash, breaking ties by the greatest values in column order."""
    sortable_row = struct(
        col("block_number").alias("precedence"), *schemas.TRANSACTION.names[1:]
    )
    return (
        transactions.groupBy("hash")
        .agg(F.max(sortable_row).alias("row"))
        .select("hash", "row.*")
        .drop("precedence")
    )


def initialize_history(transactions: DataFrame, output: str) -> None:
    """Write the initial load of the history table. This is a no-op once a later batch has been merged."""
    table = history_table(transactions.sparkSession, output)
    if _get_last_batch_id(table) == INITIAL_BATCH_ID:
        table.upsert(_validate_and_deduplicate(transactions, output), INITIAL_BATCH_ID)


def merge_into_history(transactions: DataFrame, output: str) -> None:
    """Upsert newly collected transactions, superseding stored rows with the same hash.

    Existing rows are neither read nor rewritten. A retry appends the same rows as a later batch, so the result is
    the same regardless of where the first attempt failed.
    """
    table = history_table(transactions.sparkSession, output)
    table.upsert(
        _validate_and_deduplicate(transactions, output), _get_last_batch_id(table) + 1
    )


def _get_last_batch_id(table: UpsertedTable) -> int:
    return max(map(int, table.changes.partitions()), default=INITIAL_BATCH_ID)


def _validate_and_deduplicate(transactions: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid rows and return the valid rows deduplicated by hash."""
    with cached(
        with_block_bucket(filter_invalid_rows(transactions).distinct())
    ) as invalid_df:
        quarantine_table(transactions.sparkSession, output).append(invalid_df)
    return deduplicate_by_hash(filter_valid_rows(transactions))
