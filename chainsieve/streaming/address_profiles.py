"""Incrementally update address profiles as transactions arrive."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from chainsieve import schemas
from chainsieve.operators.profiles import profiles_from_flows, transaction_flows
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.sources.stores import UpsertedTable
from chainsieve.streaming.runner import BLOCK_SECONDS, start_upserts

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def address_profile_table(spark: SparkSession, output: str) -> UpsertedTable:
    return UpsertedTable(
        spark, f"{output}/address_profiles", schemas.ADDRESS_PROFILE, ["address"]
    )


def start_address_profiles(
    transactions: DataFrame, output: str, interval_seconds: float | None = BLOCK_SECONDS
) -> StreamingQuery:
    """Aggregate valid transactions into profiles, and upsert the changed profiles after each micro-batch.

    The state store holds each address's totals and every address pair seen so far. A pair increments
    the two distinct counts only when first seen, which keeps them exact. The cost of a micro-batch
    scales with its own size rather than the size of the history.
    """
    spark = transactions.sparkSession
    valid_df = filter_valid_rows(transactions)
    new_pairs = _deduplicate_within_batches(
        valid_df.select("from_address", "to_address")
    ).dropDuplicates()
    counterparty_increments = new_pairs.withColumn("counterparties", lit(1))
    flows = transaction_flows(valid_df).unionByName(
        counterparty_increments, allowMissingColumns=True
    )
    with _use_rocksdb_state_store(spark):
        return start_upserts(
            profiles_from_flows(flows),
            address_profile_table(spark, output),
            output,
            interval_seconds,
        )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step, so every row for a hot key would
    otherwise be shuffled to the one task that holds its state.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless the session already sets a provider."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
