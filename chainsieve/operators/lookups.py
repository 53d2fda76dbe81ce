"""Skew-resistant left joins to lookup tables with one row per join key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from chainsieve.session import create_small_df

# A key is hot once its rows fill more than MIN_PIECES salt buckets. A single task can easily handle fewer rows.
ROWS_PER_PIECE = 10_000
MIN_PIECES = 10
MAX_PIECES = 10_000
# Only the hottest keys are salted. Each remaining key has too small a share of the rows to cause skew.
MAX_BUSY_KEYS = 50_000
SAMPLE_FRACTION = 0.001
MAX_BROADCAST_ROWS = 100_000

# Columns that distinguish most rows with the same key. They are included in the salt when present.
_ROW_IDS = ("hash", "transaction_hash")

# Maps the 64-bit hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]


def find_hot_keys(counts: DataFrame, keys: Sequence[str], row_count: Column) -> HotKeys:
    """Find the keys that need salting, given a DataFrame of row counts per key."""
    sizes_df = counts.select(xxhash64(*keys).alias("key"), row_count.alias("rows"))
    hot_df = (
        sizes_df.filter(col("rows") > MIN_PIECES * ROWS_PER_PIECE)
        .orderBy(desc("rows"))
        .limit(MAX_BUSY_KEYS)
    )
    return {
        key_hash: min(math.ceil(num_rows / ROWS_PER_PIECE), MAX_PIECES)
        for key_hash, num_rows in hot_df.collect()
    }


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Run ``find_hot_keys`` on counts estimated from a sample. Sampling error affects join skew, not correctness."""
    counts = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    return find_hot_keys(counts, keys, col("count") / SAMPLE_FRACTION)


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    busy: HotKeys | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, salting hot keys to avoid skew.

    Rows with a hot key, which may be null, are spread across salt buckets, and the matching row in
    ``lookup_df`` is replicated for each bucket. Other keys join as usual. Pass the hot keys as ``busy``
    if they are already known or if ``rows`` is expensive to compute twice.
    """
    if busy is None:
        busy = estimate_hot_keys(rows, keys)
    if not busy:
        return _left_join(rows, lookup_df, keys)

    # Safe to broadcast: at most MAX_BUSY_KEYS rows of two integers.
    hot_keys_df = broadcast(
        create_small_df(rows.sparkSession, busy.items(), "_key bigint, _pieces int")
    )
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, key_hash == col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_pieces")
        )

    # Hashing the input partition ID spreads even duplicate rows. Unlike a random salt, it is stable on task retries.
    row_hash = xxhash64(
        spark_partition_id(), *(name for name in _ROW_IDS if name in rows.columns)
    )
    left_df = add_salt(rows, pmod(row_hash, num_buckets))
    right_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return _left_join(left_df, right_df, [*keys, "_salt"]).drop("_salt")


def join_small_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join a narrow lookup table to avoid a shuffle, or use ``salted_left_join`` if it has too many rows."""
    arrow_table = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return salted_left_join(rows, lookup_df, keys)
    return _left_join(
        rows,
        broadcast(rows.sparkSession.createDataFrame(arrow_table, lookup_df.schema)),
        keys,
    )


def _left_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join, keeping the columns of ``rows`` first and in their original order."""
    return rows.join(lookup_df, list(keys), "left").select(
        *dict.fromkeys([*rows.columns, *lookup_df.columns])
    )
