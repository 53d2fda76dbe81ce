"""Transaction tables that are partitioned by block range and deduplicated on append."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chainsieve import schemas
from chainsieve.functions.times import floor_to
from chainsieve.sources.stores import AppendOnlyTable

# A partition covers about three days of blocks, and a bucket about twenty minutes.
BLOCKS_PER_PARTITION = 20_000
BLOCKS_PER_BUCKET = 100


def with_block_bucket(
    df: DataFrame, block_number_col: str = "block_number"
) -> DataFrame:
    """Add ``block_bucket``, the first block number of the row's partition."""
    return df.withColumn(
        "block_bucket", floor_to(col(block_number_col), BLOCKS_PER_PARTITION)
    )


def transaction_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the table of valid transactions ingested by a job."""
    return block_partitioned_table(
        spark,
        f"{output_dir}/transactions",
        schemas.TRANSACTION,
        schemas.TRANSACTION.names,
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the table of invalid transactions quarantined by a job, with their validation errors."""
    schema = schemas.build_schema(schemas.TRANSACTION, errors=schemas.STRING)
    return block_partitioned_table(
        spark, f"{output_dir}/quarantine", schema, schemas.TRANSACTION.names
    )


def block_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> AppendOnlyTable:
    """Return a table partitioned by the column ``with_block_bucket`` adds. ``keys`` must determine ``block_number``."""
    bucket = floor_to(col("block_number"), BLOCKS_PER_BUCKET)
    return AppendOnlyTable(
        spark,
        path,
        schemas.build_schema(schema, block_bucket=schemas.LONG),
        "block_bucket",
        keys,
        bucket,
    )
