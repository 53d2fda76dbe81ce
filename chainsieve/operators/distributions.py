"""Moments and exact quantiles of numeric columns, without a global sort or moving a column to a single task.

The first pass builds a histogram of each column with narrow log-scale buckets, which locates the bucket
containing a target rank. Each later pass splits only those buckets into thousands of sub-buckets, until
the bucket holds one distinct value. Every pass is a hash aggregation with map-side partial aggregation
and covers all columns and ranks at once. Millions of rows take two passes, trillions about four.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    log,
    posexplode,
    stddev_pop,
    when,
)

from chainsieve.functions.numeric import column, nan_to_null
from chainsieve.session import create_small_df

# Each first-pass bucket has a relative width of about 6%. Fewer than 50,000 buckets cover all doubles.
BANDS_PER_LOG_UNIT = 16
FINER_BANDS = 8_192
# Buckets with at most this many values are split by distinct value.
SORTABLE_VALUES = 250_000
# Rescale magnitudes above about 1e100 or below 1e-100 by this factor so their squares do not overflow or underflow.
_HUGE_UNIT = 2.0**600
_FIRST_HUGE_BAND = 230 * BANDS_PER_LOG_UNIT


class ValueBucket(NamedTuple):
    """A range of a column's sorted finite values, with the number of values before and within it."""

    low: float
    high: float
    before: int
    size: int


@dataclass(frozen=True)
class Moments:
    """Count, mean and population standard deviation. Unlike a sum of squares, these cannot overflow."""

    count: int
    mean: float
    population_std: float = 0.0

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        non_empty = [part for part in partials if part.count]
        count = sum(part.count for part in non_empty)
        if not count:
            return cls(0, 0.0)
        scale = (
            _HUGE_UNIT
            if max(abs(part.mean) for part in non_empty) > _HUGE_UNIT
            else 1.0
        )
        scaled = [
            (part.count / count, part.mean / scale, part.population_std / scale)
            for part in non_empty
        ]
        offset = max(scaled)[1]
        mean = offset + sum(weight * (avg - offset) for weight, avg, _ in scaled)
        stddev = math.hypot(
            *(
                math.sqrt(weight) * math.hypot(std, avg - mean)
                for weight, avg, std in scaled
            )
        )
        return cls(count, mean * scale, stddev * scale)

    @property
    def sample_std(self) -> float | None:
        return (
            self.population_std * math.sqrt(self.count / (self.count - 1))
            if self.count > 1
            else None
        )


@dataclass(frozen=True)
class Distribution:
    """Single-pass summary of a column. ``moments`` and ``bands`` cover only its finite values."""

    moments: Moments
    bands: Sequence[ValueBucket]
    missing: int
    negative_infinities: int
    positive_infinities: int

    @property
    def count(self) -> int:
        return self.moments.count

    @property
    def minimum(self) -> float | None:
        return self.bands[0].low if self.bands else None

    @property
    def maximum(self) -> float | None:
        return self.bands[-1].high if self.bands else None

    def band_of(self, rank: int) -> ValueBucket:
        if not 1 <= rank <= self.count:
            raise ValueError(f"No rank {rank} among {self.count} values")
        return self.bands[
            bisect_left(
                self.bands, rank, key=lambda bucket: bucket.before + bucket.size
            )
        ]


def unpivot_columns(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per cell, with its 0-based index in ``columns`` (``place``) and its ``value`` as a double."""
    values = array(*(column(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    return df.select(*keep, posexplode(values).alias("place", "value"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Distribution]:
    """Compute the distribution of each column in a single pass."""
    value = col("value")
    # Missing values, zero and each infinity fall into separate groups.
    bucket = col("band")
    bucket_expr = floor(log(F.abs(value)) * BANDS_PER_LOG_UNIT)
    scale = (
        when(bucket > _FIRST_HUGE_BAND, _HUGE_UNIT)
        .when(bucket < -_FIRST_HUGE_BAND, 1 / _HUGE_UNIT)
        .otherwise(1.0)
    )
    histogram_df = (
        unpivot_columns(df, columns)
        .withColumn("value", nan_to_null(value))
        .withColumn("band", bucket_expr)
        .groupBy("place", (value < 0).alias("negative"), bucket)
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (F.avg(value / scale) * scale).alias("mean"),
            (stddev_pop(value / scale) * scale).alias("deviation"),
        )
    )
    groups_by_column = [[] for _ in columns]
    for group in histogram_df.toArrow().to_pylist():
        groups_by_column[group["place"]].append(group)
    return {
        name: _build_distribution(groups)
        for name, groups in zip(columns, groups_by_column, strict=True)
    }


def values_at_ranks(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    ranks: Mapping[str, Iterable[int]],
) -> dict[str, dict[int, float]]:
    """Return the values at the given 1-based ranks among each column's sorted finite values."""
    buckets = {
        (name, rank): distributions[name].band_of(rank)
        for name in ranks
        for rank in ranks[name]
    }
    while unresolved := {
        target: bucket for target, bucket in buckets.items() if bucket.low < bucket.high
    }:
        buckets |= _refine_buckets(df, unresolved)
    values = {name: {} for name in ranks}
    for (name, rank), bucket in buckets.items():
        values[name][rank] = bucket.low
    return values


def exact_quantiles(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    probabilities: Sequence[float],
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of finite values, omitting columns that have none."""
    positions = {
        name: [
            (distribution.count - 1) * probability + 1 for probability in probabilities
        ]
        for name, distribution in distributions.items()
        if distribution.count
    }
    ranks = {
        name: {*map(math.floor, targets), *map(math.ceil, targets)}
        for name, targets in positions.items()
    }
    values = values_at_ranks(df, distributions, ranks)

    def interpolate_at(name: str, position: float) -> float:
        return interpolate(
            values[name][math.floor(position)],
            values[name][math.ceil(position)],
            position % 1,
        )

    return {
        name: [interpolate_at(name, position) for position in targets]
        for name, targets in positions.items()
    }


def exact_quantile(df: DataFrame, name: str, probability: float) -> float | None:
    """Return a single quantile of a column, or ``None`` if it has no finite values."""
    quantiles = exact_quantiles(df, describe_columns(df, [name]), [probability])
    return quantiles[name][0] if quantiles else None


def interpolate(low: float, high: float, weight: float) -> float:
    if low == high:
        return low
    return low * (1 - weight) + high * weight


def _build_distribution(groups: list[dict]) -> Distribution:
    def get_count(value: float | None) -> int:
        return sum(group["size"] for group in groups if group["low"] == value)

    finite = [
        group
        for group in groups
        if group["low"] is not None and math.isfinite(group["low"])
    ]
    finite.sort(key=lambda group: group["low"])
    offsets = accumulate((group["size"] for group in finite), initial=0)
    buckets = [
        ValueBucket(group["low"], group["high"], offset, group["size"])
        for group, offset in zip(finite, offsets)
    ]
    # Floating-point error gives even identical values a small variance, but a constant column must have exactly zero.
    moments = Moments.pooled(
        (
            Moments(group["size"], group["low"])
            if group["low"] == group["high"]
            else Moments(group["size"], group["mean"], group["deviation"])
        )
        for group in finite
    )
    return Distribution(
        moments, buckets, get_count(None), get_count(-math.inf), get_count(math.inf)
    )


def _refine_buckets(
    df: DataFrame, buckets: Mapping[tuple[str, int], ValueBucket]
) -> dict[tuple[str, int], ValueBucket]:
    """Narrow the bucket of each (column, rank) pair in a single pass."""
    columns = list(dict.fromkeys(name for name, _ in buckets))
    ranks_by_bucket = {}
    for (name, rank), bucket in buckets.items():
        ranks_by_bucket.setdefault((columns.index(name), *bucket), []).append(rank)
    # Safe to broadcast: at most one row per target rank, regardless of input size.
    targets_df = create_small_df(
        df.sparkSession,
        [(*bucket_key, ranks) for bucket_key, ranks in ranks_by_bucket.items()],
        "place int, low double, high double, before bigint, size bigint, ranks array<bigint>",
    )

    value = col("value")
    low = col("low")
    high = col("high")
    sub_bucket = floor((value - low) / (high - low) * FINER_BANDS)
    group_key = when(col("size") <= SORTABLE_VALUES, value).otherwise(sub_bucket)
    bucket_window = Window.partitionBy("place", "before").orderBy("low")
    refined_df = (
        unpivot_columns(df, columns)
        .join(broadcast(targets_df.drop("ranks")), "place")
        .filter(value.between(low, high))
        .groupBy("place", "before", group_key.alias("part"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
        .withColumn("last_rank", col("before") + F.sum("size").over(bucket_window))
        .join(
            broadcast(
                targets_df.select("place", "before", explode("ranks").alias("rank"))
            ),
            ["place", "before"],
        )
        .withColumn("before", col("last_rank") - col("size"))
        .filter(col("rank").between(col("before") + 1, col("last_rank")))
        .select("place", "rank", *ValueBucket._fields)
    )
    refined_buckets = {
        (columns[index], rank): ValueBucket(*fields)
        for index, rank, *fields in refined_df.collect()
    }
    if refined_buckets.keys() != buckets.keys():
        raise RuntimeError("The table changed between two passes over it")
    return refined_buckets
