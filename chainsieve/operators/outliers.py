"""Outlier detection for numeric columns, using z-scores or the interquartile range (IQR).

Bounds are computed from a column's finite values. Infinities fall outside any bounds; null and NaN are never flagged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, zeroifnull

from chainsieve.functions.numeric import column, nan_to_null, numeric_columns
from chainsieve.operators.distributions import (
    Moments,
    describe_columns,
    exact_quantiles,
    unpivot_columns,
)
from chainsieve.operators.summaries import QUANTILE_ACCURACY, approx_numeric_summary
from chainsieve.session import create_small_df

Z_SCORE_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5


def flag_extremes(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    deviations: float = Z_SCORE_THRESHOLD,
    suffix: str = "_extreme",
) -> DataFrame:
    """Add a flag per numeric column for values more than ``deviations`` sample standard deviations from the mean."""
    columns = _validate_columns(table, columns, suffix)
    flags = {
        name: _abs_z_score(_to_double_or_null(name), distribution.moments) > deviations
        for name, distribution in describe_columns(table, columns).items()
        if distribution.moments.sample_std
    }
    return _with_outlier_flags(table, columns, flags, suffix)


def flag_outliers(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    reach: float = IQR_MULTIPLIER,
    suffix: str = "_outlier",
) -> DataFrame:
    """Add a flag per numeric column for values more than ``reach`` IQRs below Q1 or above Q3, using exact quartiles."""
    columns = _validate_columns(table, columns, suffix)
    quartiles = exact_quantiles(table, describe_columns(table, columns), [0.25, 0.75])
    flags = {
        name: ~_to_double_or_null(name).between(*_iqr_bounds(q1, q3, reach))
        for name, (q1, q3) in quartiles.items()
    }
    return _with_outlier_flags(table, columns, flags, suffix)


def approx_outlier_counts(
    table: DataFrame, reach: float = IQR_MULTIPLIER, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return each numeric column's approximate quartiles, IQR bounds and exact count of values outside the bounds."""
    columns = numeric_columns(table)
    summary = (
        approx_numeric_summary(table, accuracy)
        .select("column_name", "value_count", "p25", "p75")
        .collect()
    )
    # Materialize the quartiles (one row per column) so the counts use the same bounds that are returned.
    quartiles_df = create_small_df(
        table.sparkSession,
        [(columns.index(row.column_name), *row) for row in summary],
        "place int, column_name string, value_count bigint, q1 double, q3 double",
    )
    lower, upper = _iqr_bounds(col("q1"), col("q3"), reach)
    values_df = unpivot_columns(table, columns).join(broadcast(quartiles_df), "place")
    counts_df = (
        values_df.filter(~_to_double_or_null("value").between(lower, upper))
        .groupBy("place")
        .count()
    )
    return quartiles_df.join(counts_df, "place", "left").select(
        "column_name",
        "value_count",
        "q1",
        "q3",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        zeroifnull("count").alias("outlier_count"),
    )


def _abs_z_score(value: Column, moments: Moments) -> Column:
    """Return the absolute z-score using the sample standard deviation. Divides large values by 4 to avoid overflow."""
    scale = 4.0 if moments.population_std > 1 else 1.0
    scaled = Moments(
        moments.count, moments.mean / scale, moments.population_std / scale
    )
    return F.abs(value / scale - scaled.mean) / scaled.sample_std


def _iqr_bounds(q1: float | Column, q3: float | Column, reach: float) -> tuple:
    return q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)


def _to_double_or_null(name: str) -> Column:
    return nan_to_null(column(name).cast("double"))


def _validate_columns(
    table: DataFrame, columns: Sequence[str] | None, suffix: str
) -> Sequence[str]:
    columns = numeric_columns(table) if columns is None else columns
    if conflicts := [
        name + suffix for name in columns if name + suffix in table.columns
    ]:
        raise ValueError(
            f"Flags would replace the columns {', '.join(conflicts)}; choose another suffix"
        )
    return columns


def _with_outlier_flags(
    table: DataFrame, columns: Sequence[str], flags: Mapping[str, Column], suffix: str
) -> DataFrame:
    default = lit(False)
    return table.withColumns(
        {name + suffix: coalesce(flags.get(name, default), default) for name in columns}
    )
