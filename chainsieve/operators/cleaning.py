"""Data cleaning for training: imputation, deduplication and removal of identifier columns."""

import logging
import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when, xxhash64

from chainsieve.functions.numeric import column, is_finite, is_infinite, numeric_columns
from chainsieve.functions.units import ETH_DECIMALS
from chainsieve.operators.distributions import (
    Distribution,
    describe_columns,
    interpolate,
    values_at_ranks,
)
from chainsieve.schemas import IDENTIFIERS
from chainsieve.sources.workspace import materialize

log = logging.getLogger(__name__)

# Maximum number of duplicated 64-bit row fingerprints to broadcast.
MAX_REPEATED_FINGERPRINTS = 500_000


class FillValues(NamedTuple):
    """Replacements for a column's missing (null or NaN) and infinite values. ``None`` if it has no finite values."""

    missing: float | None
    infinite: float | None


class CleaningResult(NamedTuple):
    rows: DataFrame
    removed: int


def fill_non_finite(
    number: Column,
    missing_fill: Column | float | None,
    infinite_fill: Column | float | None,
) -> Column:
    """Cast to double, replacing missing and infinite values with the corresponding fill value."""
    value = number.cast("double")
    return (
        when(is_finite(value), value)
        .when(is_infinite(value), infinite_fill)
        .otherwise(missing_fill)
    )


def compute_median_fill_values(
    df: DataFrame, distributions: Mapping[str, Distribution]
) -> dict[str, FillValues]:
    """Compute the exact medians for two-step imputation of each column.

    Missing values get the median of the non-missing values, including infinities. Any remaining non-finite
    values get the median of the finite values, including the imputed ones. Imputation only inserts a run
    of equal values into the sorted column, so both medians can be derived from ranks in the original.
    """
    median_ranks = {
        name: _median_ranks(dist) for name, dist in distributions.items() if dist.count
    }
    required_ranks = {
        name: {
            rank
            for pair in pairs
            for rank in pair
            if 1 <= rank <= distributions[name].count
        }
        for name, pairs in median_ranks.items()
    }
    values = values_at_ranks(df, distributions, required_ranks)
    return {
        name: (
            _compute_fill_values(median_ranks[name], values[name])
            if name in median_ranks
            else FillValues(None, None)
        )
        for name in distributions
    }


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast ``columns`` (default: all numeric) to double and impute them using ``compute_median_fill_values``."""
    fills = compute_median_fill_values(
        df, describe_columns(df, numeric_columns(df) if columns is None else columns)
    )
    return df.withColumns(
        {name: fill_non_finite(column(name), *fill) for name, fill in fills.items()}
    )


def count_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias(name))


def count_sparse_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return the same result as ``count_duplicates``, with a much smaller shuffle when most rows are unique.

    The first pass shuffles only fingerprints. Rows with a unique fingerprint have no duplicates and are not shuffled;
    the rest are compared in full. Falls back to comparing all rows if too many fingerprints repeat to be broadcast.
    """
    hash_cols = [
        *numeric_columns(df),
        *(col_name for col_name, dtype in df.dtypes if dtype == "string"),
    ]
    fingerprint = xxhash64(lit(0), *map(column, hash_cols))
    repeated_fingerprints_df = (
        df.groupBy(fingerprint.alias("_fingerprint"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    collected_fingerprints = repeated_fingerprints_df.limit(
        MAX_REPEATED_FINGERPRINTS + 1
    ).toArrow()
    if not collected_fingerprints.num_rows:
        return df.withColumn(name, lit(1).cast("bigint"))
    if collected_fingerprints.num_rows > MAX_REPEATED_FINGERPRINTS:
        return count_duplicates(df, name)
    broadcast_df = broadcast(
        df.sparkSession.createDataFrame(
            collected_fingerprints, repeated_fingerprints_df.schema
        )
    )
    unique_df, candidates_df = (
        df.join(broadcast_df, fingerprint == col("_fingerprint"), how)
        for how in ("anti", "semi")
    )
    return unique_df.withColumn(name, lit(1).cast("bigint")).union(
        count_duplicates(candidates_df, name)
    )


def deduplicate(df: DataFrame) -> CleaningResult:
    """Return the distinct rows with a ``copies`` count, and the number of duplicates removed."""
    deduplicated_df = materialize(count_duplicates(df))
    removed_count = deduplicated_df.agg(F.sum(col("copies") - 1)).first()[0] or 0
    log.info("Removed %d repeated rows", removed_count)
    return CleaningResult(deduplicated_df, removed_count)


def drop_identifiers(features: DataFrame) -> DataFrame:
    """Drop the hash and address columns, if present."""
    return features.drop(*IDENTIFIERS)


def preprocess(features: DataFrame) -> CleaningResult:
    """Impute, deduplicate, then drop identifiers, so rows that differ only in their identifiers are all retained."""
    deduplicated_df, removed_count = deduplicate(impute_median(features))
    return CleaningResult(
        drop_identifiers(deduplicated_df.drop("copies")), removed_count
    )


def filter_value_range(
    transactions: DataFrame, min_eth: float = 0.01, max_eth: float = 1000
) -> DataFrame:
    """Return transactions with a value from ``min_eth`` to ``max_eth`` inclusive, compared at Wei precision."""
    min_wei, max_wei = (
        Decimal(str(eth)).scaleb(ETH_DECIMALS) for eth in (min_eth, max_eth)
    )
    return transactions.filter(
        col("value").between(Decimal(math.ceil(min_wei)), Decimal(math.floor(max_wei)))
    )


def _median_ranks(distribution: Distribution) -> tuple[tuple[int, int], ...]:
    """Return three pairs of ranks among the finite values. An out-of-range rank represents an infinity.

    The first pair locates the median before imputation. The middle values after imputation equal the fill
    value, clamped between the values at the second pair (lower bounds) and the third pair (upper bounds).
    """

    def get_middle_ranks(size: int, offset: int) -> tuple[int, int]:
        return (size + 1) // 2 - offset, size // 2 + 1 - offset

    finite_count = distribution.count
    neg_inf_count = distribution.negative_infinities
    initial_ranks = get_middle_ranks(
        neg_inf_count + finite_count + distribution.positive_infinities, neg_inf_count
    )
    imputed_count = (
        distribution.missing
        if initial_ranks[0] >= 1 and initial_ranks[1] <= finite_count
        else 0
    )
    return (
        initial_ranks,
        get_middle_ranks(finite_count + imputed_count, imputed_count),
        get_middle_ranks(finite_count + imputed_count, 0),
    )


def _compute_fill_values(
    median_ranks: Sequence[tuple[int, int]], values_by_rank: Mapping[int, float]
) -> FillValues:
    def value_at(rank: int) -> float:
        return values_by_rank.get(rank, -math.inf if rank < 1 else math.inf)

    middle_values, lower_bounds, upper_bounds = (
        list(map(value_at, pair)) for pair in median_ranks
    )
    initial_median = interpolate(*middle_values, 0.5)
    imputed_middle_values = (
        min(max(initial_median, lower), upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    )
    imputed_median = interpolate(*imputed_middle_values, 0.5)
    return FillValues(
        initial_median if math.isfinite(initial_median) else imputed_median,
        imputed_median,
    )
