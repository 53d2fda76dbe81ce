"""Feature drift between two periods, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, greatest, lit, log, when

from chainsieve.functions.numeric import is_finite, numeric_columns, share
from chainsieve.operators.distributions import describe_columns, values_at_ranks
from chainsieve.operators.summaries import unpivot_finite_values, align_stats_to_columns
from chainsieve.session import create_small_df

# Lower bound on a bin's fraction, to avoid log(0) for empty bins.
MIN_BIN_FRACTION = 1e-4


def feature_drift(
    features: DataFrame,
    current_start: float,
    columns: Sequence[str] | None = None,
    time_column: str = "block_time",
    num_bins: int = 10,
) -> DataFrame:
    """Compute ``psi`` per feature, comparing rows before ``current_start`` with rows at or after it.

    Bin edges are the baseline's exact quantiles. Only finite values are counted, and ``psi`` is null
    if either period has none. As a rule of thumb, 0.1 indicates moderate drift and 0.25 major drift.
    """
    if columns is None:
        columns = [
            name
            for name in numeric_columns(features)
            if name not in (time_column, "risk_score")
        ]
    event_time = col(time_column)
    is_baseline = col("_is_baseline")
    tagged_df = features.filter(is_finite(event_time)).withColumn(
        "_is_baseline", event_time < current_start
    )

    edges_df = broadcast(
        _compute_bin_edges(tagged_df.filter(is_baseline), columns, num_bins)
    )
    bin_index = sum(
        ((col("edges")[i] < col("value")).cast("int") for i in range(num_bins - 1)),
        lit(0),
    )
    bin_counts_df = (
        unpivot_finite_values(tagged_df, columns, "_is_baseline")
        .join(edges_df, "place", "left")
        .groupBy("place", bin_index.alias("bin"))
        .agg(
            count_if(is_baseline).alias("baseline"),
            count_if(~is_baseline).alias("current"),
        )
    )

    baseline_frac = _bin_fraction("baseline")
    current_frac = _bin_fraction("current")
    psi_df = (
        bin_counts_df.withColumn(
            "shift", (current_frac - baseline_frac) * log(current_frac / baseline_frac)
        )
        .groupBy("place")
        .agg(
            F.sum("baseline").alias("baseline_count"),
            F.sum("current").alias("current_count"),
            when(
                (F.sum("baseline") > 0) & (F.sum("current") > 0), F.sum("shift")
            ).alias("psi"),
        )
    )
    drift_df = align_stats_to_columns(psi_df, columns).withColumnRenamed(
        "column_name", "feature"
    )
    return drift_df.fillna(0, ["baseline_count", "current_count"])


def _compute_bin_edges(
    baseline_df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Return one row of interior bin edges for each column that has baseline values."""
    distributions = describe_columns(baseline_df, columns)
    ranks = {
        name: [
            (i * distribution.count + num_bins - 1) // num_bins
            for i in range(1, num_bins)
        ]
        for name, distribution in distributions.items()
        if distribution.count
    }
    values = values_at_ranks(baseline_df, distributions, ranks)
    rows = [
        (columns.index(name), [values[name][rank] for rank in ranks[name]])
        for name in ranks
    ]
    return create_small_df(
        baseline_df.sparkSession, rows, "place int, edges array<double>"
    )


def _bin_fraction(period: str) -> Column:
    return greatest(
        share(col(period), F.sum(period).over(Window.partitionBy("place"))),
        lit(MIN_BIN_FRACTION),
    )
