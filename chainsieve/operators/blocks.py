"""Operations on ingested blocks: range filtering, transaction extraction, gap detection and chain head lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    spark_partition_id,
    when,
    zeroifnull,
)

from chainsieve.operators.distributions import exact_quantile
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.session import create_small_df

BLOCKS_PER_HOUR = 300
LOOKBACK_HOURS = 24


def filter_block_range(
    blocks: DataFrame, start_block: int, end_block: int
) -> DataFrame:
    """Return the blocks numbered ``start_block`` to ``end_block``, inclusive."""
    return blocks.filter(col("number").between(start_block, end_block))


def get_latest_block_number(blocks: DataFrame) -> int | None:
    """Return the highest block number, or ``None`` if there are no blocks."""
    return blocks.agg(F.max("number")).first()[0]


def get_lookback_range(
    head_block: int, hours: float = LOOKBACK_HOURS
) -> tuple[int, int]:
    """Return the inclusive lookback range ending at ``head_block``, converting hours with ``BLOCKS_PER_HOUR``."""
    if hours < 0:
        raise ValueError(f"The look-back must not be negative, got {hours} hours")
    return max(0, head_block - int(hours * BLOCKS_PER_HOUR)), head_block


def extract_block_transactions(blocks: DataFrame) -> DataFrame:
    """Explode blocks into unvalidated transactions, deduplicated so that redelivered blocks add no rows.

    ``gas_used`` holds the sender's gas limit; the gas actually consumed is in the transaction receipt.
    """
    exploded_df = blocks.select(
        "number", "timestamp", explode("transactions").alias("listed")
    )
    return (
        exploded_df.filter(isnotnull("listed"))
        .select(
            "listed.hash",
            col("listed.from").alias("from_address"),
            col("listed.to").alias("to_address"),
            "listed.value",
            col("listed.gasPrice").alias("gas_price"),
            zeroifnull("listed.gas").alias("gas_used"),
            col("number").alias("block_number"),
            "timestamp",
            "listed.nonce",
            "listed.input",
        )
        .distinct()
    )


def recent_transactions(
    blocks: DataFrame, hours: float = LOOKBACK_HOURS, head_block: int | None = None
) -> DataFrame:
    """Return the valid transactions from blocks in the lookback window.

    The head block is resolved first, so the range is pushed down to the scan as two literals and
    older files are skipped.
    """
    if head_block is None:
        head_block = get_latest_block_number(blocks) or 0
    return filter_valid_rows(
        extract_block_transactions(
            filter_block_range(blocks, *get_lookback_range(head_block, hours))
        )
    )


def chain_head(
    blocks: DataFrame, network: str = "ethereum", chain_id: int = 1
) -> DataFrame:
    """Return the latest block's number and median gas price in Wei. The result is empty if there are no blocks."""
    head_block = get_latest_block_number(blocks)
    rows = []
    if head_block is not None:
        valid_price_df = extract_block_transactions(
            filter_block_range(blocks, head_block, head_block)
        ).filter(col("gas_price") >= 0)
        rows.append(
            (
                head_block,
                exact_quantile(valid_price_df, "gas_price", 0.5) or 0.0,
                network,
                chain_id,
            )
        )
    return create_small_df(
        blocks.sparkSession,
        rows,
        "latest_block bigint, gas_price double, network string, chain_id int",
    )


def missing_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per contiguous range of missing block numbers between the lowest and highest present.

    Block numbers are range-partitioned and gaps are detected within each partition. Only each partition's
    first and last rows are shuffled to a single partition, to detect gaps across partition boundaries.
    """
    number = col("number")
    prev_number = col("before")
    follows_gap = number - prev_number > 1
    partition_window = Window.partitionBy("range").orderBy(number)
    boundary_window = Window.partitionBy(when(~col("is_end"), col("range"))).orderBy(
        number
    )
    return (
        blocks.filter(number >= 0)
        .select(number)
        .distinct()
        .repartitionByRange(number)
        .withColumn("range", spark_partition_id())
        .withColumn("before", lag(number).over(partition_window))
        .withColumn(
            "is_end",
            prev_number.isNull() | lead(number).over(partition_window).isNull(),
        )
        .filter(col("is_end") | follows_gap)
        .withColumn("before", coalesce(prev_number, lag(number).over(boundary_window)))
        .filter(follows_gap)
        .select(
            (prev_number + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - prev_number - 1).alias("missing_count"),
        )
    )
