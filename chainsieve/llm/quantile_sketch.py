"""Mergeable quantile sketches stored as DataFrames (based on Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in logarithmic buckets, each identified by a representative ``level`` with a relative error of
at most ``ACCURACY``. A few hundred buckets span many orders of magnitude. Merging sums the counts, so the result is
exactly the sketch of the combined values, regardless of partitioning or order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, ln, signum, when

ACCURACY = 0.005

_GROWTH = (1 + ACCURACY) / (1 - ACCURACY)


def build_sketch(df: DataFrame, group_keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch per group as rows of ``level`` and ``count``, ignoring null and non-finite values."""
    upper_bound = F.pow(_GROWTH, ceil(ln(F.abs(value)) / math.log(_GROWTH)))
    level = when(value == 0, 0.0).otherwise(
        signum(value) * (1 - ACCURACY) * upper_bound
    )
    return (
        df.filter(F.abs(value) < math.inf)
        .groupBy(*group_keys, level.alias("level"))
        .count()
    )


def merge(sketches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge unioned or finer-grained sketches into one sketch per group."""
    return sketches.groupBy(*group_keys, "level").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and a column per named quantile: the lowest level whose CDF reaches its probability."""
    window = Window.partitionBy(*group_keys)
    cumulative_df = sketches.withColumn(
        "share",
        F.sum("count").over(window.orderBy("level")) / F.sum("count").over(window),
    )
    quantile_exprs = [
        F.min(when(col("share") >= probability, col("level"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )
