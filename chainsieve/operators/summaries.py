"""Table profiling: shape, data quality issues, column statistics and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from chainsieve.functions.numeric import (
    column,
    is_finite,
    is_infinite,
    null_if_nan,
    numeric_columns,
)
from chainsieve.functions.packing import packed, unpack_value
from chainsieve.operators.cleaning import count_sparse_duplicates
from chainsieve.operators.distributions import (
    describe_columns,
    exact_quantiles,
    unpivot_columns,
)
from chainsieve.schemas import DOUBLE, LONG, STRING, build_schema
from chainsieve.session import create_small_df

WHOLE_TABLE = "*"
QUANTILE_ACCURACY = 5_000

FINDING_SCHEMA = build_schema(finding=STRING, column_name=STRING, occurrences=LONG)
NUMERIC_SUMMARY_SCHEMA = build_schema(
    column_name=STRING,
    value_count=LONG,
    mean=DOUBLE,
    std=DOUBLE,
    min=DOUBLE,
    max=DOUBLE,
    median=DOUBLE,
)


def table_overview(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, null/NaN count and the table's shape."""
    row_count = F.count("*")
    column_summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            row_count.alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            (row_count - F.count(null_if_nan(field))).alias("missing_count"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.agg(array(*column_summaries).alias("columns")).select(
        inline("columns")
    )


def table_findings(table: DataFrame, expected_columns: Sequence[str] = ()) -> DataFrame:
    """Report missing columns, nulls, infinite values and duplicate rows, or only ``empty`` for an empty table."""
    copies = col("_copies")
    row_count = zeroifnull(F.sum(copies))

    def finding(kind: str, name: str, count: Column) -> Column:
        return struct(
            lit(kind).alias("finding"),
            lit(name).alias("column_name"),
            count.alias("occurrences"),
        )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, copies))

    missing_columns = [
        name for name in dict.fromkeys(expected_columns) if name not in table.columns
    ]
    findings = [
        finding("empty", WHOLE_TABLE, when(row_count == 0, 1)),
        finding("duplicate_rows", WHOLE_TABLE, row_count - F.count("*")),
        *(
            finding("missing_column", name, when(row_count > 0, 1))
            for name in missing_columns
        ),
        *(
            finding("null_values", name, count_where(column(name).isNull()))
            for name in table.columns
        ),
        *(
            finding("infinite_values", name, count_where(is_infinite(column(name))))
            for name in numeric_columns(table)
        ),
    ]
    normalized = table.select(
        *(null_if_nan(field).alias(field.name) for field in table.schema)
    )
    aggregated = count_sparse_duplicates(normalized, "_copies").agg(
        array(*findings).alias("findings")
    )
    return aggregated.select(inline("findings")).filter(col("occurrences") > 0)


def numeric_summary(table: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact median of each numeric column's finite values."""
    distributions = describe_columns(table, numeric_columns(table))
    medians = exact_quantiles(table, distributions, [0.5])
    rows = [
        (
            (
                name,
                stats.count,
                stats.moments.mean,
                stats.moments.sample_std,
                stats.minimum,
                stats.maximum,
                *medians[name],
            )
            if stats.count
            else {"column_name": name, "value_count": 0}
        )
        for name, stats in distributions.items()
    ]
    return create_small_df(table.sparkSession, rows, NUMERIC_SUMMARY_SCHEMA)


def approx_numeric_summary(
    table: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute count, mean, min, max and approximate quartiles in a single pass.

    The relative rank error of each quartile is at most ``1 / accuracy``.
    """
    columns = numeric_columns(table)
    values = unpivot_finite_values(table, columns)
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = values.groupBy("place").agg(
        F.count("*").alias("value_count"),
        avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        quartiles[0].alias("p25"),
        quartiles[1].alias("median"),
        quartiles[2].alias("p75"),
    )
    return align_stats_to_columns(stats, columns).fillna({"value_count": 0})


def categorical_summary(table: DataFrame) -> DataFrame:
    """Compute the exact distinct count and mode of each string column, breaking ties by the smallest value."""
    columns = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    value_array = array(*map(column, columns)).cast("array<string>")
    non_null_values = table.select(
        posexplode(value_array).alias("place", "value")
    ).dropna()
    packed_counts = non_null_values.groupBy(
        "place", packed(col("value")).alias("value")
    ).count()
    frequencies = packed_counts.withColumn("value", unpack_value(col("value")))
    mode = F.min(struct((-col("count")).alias("negated_count"), "value"))
    stats = frequencies.groupBy("place").agg(
        F.count("*").alias("unique_count"),
        mode["value"].alias("most_common"),
        (-mode["negated_count"]).alias("most_common_count"),
    )
    return align_stats_to_columns(stats, columns).fillna(0)


def histogram(table: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count each column's finite values in equal-width bins between its min and max, including empty bins."""
    if bins < 1:
        raise ValueError(f"At least one bin is needed, got {bins}")
    values = unpivot_finite_values(table, columns)
    bounds = values.groupBy("place").agg(F.min("value"), F.max("value")).collect()
    # One row per column, so this is small enough to broadcast.
    ranges = create_small_df(
        table.sparkSession,
        [
            (position, columns[position], low, high - low)
            for position, low, high in bounds
        ],
        "place int, column_name string, low double, span double",
    )
    low = col("low")
    span = col("span")
    bin_index = col("bin")
    value_bin = when(
        span > 0, least(floor(bins * (col("value") - low) / span), lit(bins - 1))
    ).otherwise(0)
    counts = (
        values.join(broadcast(ranges), "place")
        .groupBy("place", value_bin.cast("int").alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.join(counts, ["place", "bin"], "left").select(
        "column_name",
        bin_index,
        (low + bin_index * span / bins).alias("bin_start"),
        (low + (bin_index + 1) * span / bins).alias("bin_end"),
        zeroifnull("count").alias("value_count"),
    )


def unpivot_finite_values(
    table: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Apply ``unpivot_columns`` and drop null, NaN and infinite values."""
    return unpivot_columns(table, columns, *id_columns).filter(is_finite(col("value")))


def align_stats_to_columns(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map statistics keyed by column index (``place``) to one row per ``column_name``, with nulls where missing."""
    column_names = create_small_df(
        stats.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return column_names.join(stats, "place", "left").drop("place")
