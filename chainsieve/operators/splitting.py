"""Exact-size random splits determined by row content and seed, independent of row order and file layout."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from chainsieve.functions.numeric import column
from chainsieve.operators.cleaning import count_duplicates
from chainsieve.operators.distributions import describe_columns, values_at_ranks
from chainsieve.sources.workspace import stored

SEED = 42
TEST_SHARE = 0.2
DRAW = "_draw"
COPIES_PER_CHUNK = 10_000

_DRAW_BITS = 53


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 64 - _DRAW_BITS) / 2.0**_DRAW_BITS


def with_random_key(
    rows: DataFrame, seed: int = SEED, distinct: bool = False
) -> DataFrame:
    """Add ``DRAW``, an independent uniform random key for each row, including each duplicate.

    An existing key is kept. Set ``distinct`` only if the input has no duplicates; it skips the shuffle
    that counts them. The row hashes are materialized, so scanning the keys reads no data columns.
    """
    if DRAW in rows.columns:
        return rows
    cols = [column(name) for name in rows.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *cols, *(col.isNull() for col in cols))
    hashed_df = stored(
        (rows if distinct else count_duplicates(rows, "_copies")).withColumn(
            "_content", row_hash
        )
    )
    indexed_df = (
        hashed_df.withColumn("_copy", lit(0).cast("bigint"))
        if distinct
        else _explode_duplicates(hashed_df)
    )
    return indexed_df.select(
        *cols, uniform(F.col("_content"), F.col("_copy")).alias(DRAW)
    )


def train_test_split(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    distinct: bool = False,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(n * test_share)`` random rows, ``train`` for the rest."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, got {test_share}")
    keyed_df = with_random_key(rows, seed, distinct)
    split_number = _assign_split_number(keyed_df, [Fraction(str(test_share))])
    return keyed_df.select(
        *map(column, rows.columns),
        when(split_number == 1, "test").otherwise("train").alias("split"),
    )


def compute_test_size(rows: int, test_share: float = TEST_SHARE) -> int:
    """Return the size of the test set that ``train_test_split`` produces for the given row count."""
    return math.ceil(Fraction(str(test_share)) * rows)


def with_folds(rows: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold``, numbered from 1 to ``folds``. Fold sizes differ by at most one row."""
    if folds < 2:
        raise ValueError(f"At least two folds are needed, got {folds}")
    keyed_df = with_random_key(rows, seed)
    fold_number = _assign_split_number(
        keyed_df, [Fraction(i, folds) for i in range(1, folds)]
    )
    return keyed_df.select(*map(column, rows.columns), fold_number.alias("fold"))


def _assign_split_number(keyed_df: DataFrame, cuts: Sequence[Fraction]) -> Column:
    """Return each row's 1-based split number, bucketing the random key at the quantiles in ``cuts``."""
    distributions = describe_columns(keyed_df, [DRAW])
    ranks = [math.ceil(quantile * distributions[DRAW].count) for quantile in cuts]
    boundaries = values_at_ranks(
        keyed_df, distributions, {DRAW: [rank for rank in ranks if rank]}
    )[DRAW]
    return sum(
        ((F.col(DRAW) > boundaries.get(rank, -1.0)).cast("int") for rank in ranks),
        lit(1),
    )


def _explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, with a 0-based index in ``_copy``.

    Numbering with a window would send all duplicates of a row to one task. To avoid that skew, heavily
    duplicated rows are split into chunks, which are repartitioned before being exploded.
    """
    num_copies = F.col("_copies")
    start = F.col("_start")
    chunk_size = lit(COPIES_PER_CHUNK).cast("bigint")
    chunks_df = counts_df.withColumn("_start", lit(0).cast("bigint"))
    skewed_df = counts_df.filter(num_copies > chunk_size)
    if skewed_df.count():
        # Chunks are small until exploded. An explicit partition count stops AQE from coalescing their partitions.
        num_partitions = int(
            counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        extra_chunks_df = skewed_df.withColumn(
            "_start", explode(sequence(chunk_size, num_copies - 1, chunk_size))
        )
        chunks_df = chunks_df.unionByName(
            extra_chunks_df.repartition(num_partitions, "_content", "_start")
        )
    return chunks_df.withColumn(
        "_copy", explode(sequence(start, least(start + chunk_size, num_copies) - 1))
    )
