"""Apply a retention policy to datasets without modifying the inputs.

For an unpartitioned dataset, all retained rows are rewritten. For a date-partitioned dataset, recent partitions stay
in place and only those that span the cutoff are rewritten. ``read_retention_outcomes`` then reports which partitions
are no longer needed, and ``read_retained_rows`` reads the remaining rows.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from chainsieve.functions.numeric import column, null_if_nan
from chainsieve.functions.times import DAY_SECONDS, utc_date
from chainsieve.schemas import LONG, STRING, build_schema
from chainsieve.session import run_concurrently, create_small_df
from chainsieve.sources.stores import PartitionedTable
from chainsieve.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)

RETENTION_DAYS = 30
ROW_COUNTS = build_schema(rows_before=LONG, rows_expired=LONG, rows_kept=LONG)


class RetentionDataset(NamedTuple):
    """A dataset with its timestamp column (epoch seconds) and optional date partition column."""

    rows: DataFrame
    time_column: str
    date_column: str | None = None

    @property
    def time(self) -> Column:
        return null_if_nan(self.rows.schema[self.time_column])


def store_by_date(
    dataset: RetentionDataset, path: str, date_column: str = "date"
) -> RetentionDataset:
    """Append the rows to a table partitioned by the UTC date of their timestamp, and return the full table."""
    dated_df = dataset.rows.withColumn(date_column, utc_date(dataset.time))
    table = PartitionedTable(dated_df.sparkSession, path, dated_df.schema, date_column)
    table.append(dated_df)
    return RetentionDataset(table.read(), dataset.time_column, date_column)


def sweep(
    spark: SparkSession,
    datasets: Mapping[str, RetentionDataset],
    output: str,
    as_of: datetime,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Expire rows older than ``days`` in each dataset, write results to ``<output>/<name>``, and return row counts.

    Rows without a timestamp are retained. ``as_of`` is truncated to whole seconds and treated as UTC if naive.
    """
    cutoff = (
        int(as_of.replace(tzinfo=as_of.tzinfo or UTC).timestamp()) - days * DAY_SECONDS
    )
    tasks = [
        partial(_apply_dataset_retention, dataset, cutoff, f"{output}/{name}")
        for name, dataset in datasets.items()
    ]
    dataset_counts = run_concurrently(spark, *tasks)
    totals = map(sum, zip((0, 0, 0), *dataset_counts, strict=True))
    report = [
        *(
            (name, *counts)
            for name, counts in zip(datasets, dataset_counts, strict=True)
        ),
        ("total", *totals),
    ]
    return create_small_df(
        spark, report, build_schema(build_schema(dataset=STRING), ROW_COUNTS)
    )


def read_retention_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read each partition's ``date``, ``ROW_COUNTS`` and ``outcome`` from the retention output at ``path``.

    The outcome is ``kept``, ``expired`` or ``rewritten``. Only ``kept`` partitions are still read from the source.
    """
    return spark.read.parquet(f"{path}/dates")


def read_retained_rows(dataset: RetentionDataset, path: str) -> DataFrame:
    """Read the rows kept by the retention run at ``path``, plus any date partitions added since."""
    spark = dataset.rows.sparkSession
    schema = dataset.rows.schema
    if dataset.date_column is None:
        return read_parquet(spark, path, schema)
    in_obsolete_partition = _date_partition_filter(
        dataset.date_column,
        read_retention_outcomes(spark, path).filter("outcome != 'kept'"),
    )
    return dataset.rows.filter(~in_obsolete_partition).union(
        _rewritten_partitions_table(dataset, path).read()
    )


def _apply_dataset_retention(
    dataset: RetentionDataset, cutoff: int, path: str
) -> tuple[int, int, int]:
    is_expired = dataset.time < cutoff
    is_retained = dataset.time.isNull() | (dataset.time >= cutoff)
    if dataset.date_column is None:
        total_count, expired_count = dataset.rows.agg(
            count("*"), count_if(is_expired)
        ).first()
        dataset.rows.filter(is_retained).write.parquet(path)
    else:
        outcomes = write_parquet(_outcome_by_date(dataset, is_expired), f"{path}/dates")
        total_count, expired_count = outcomes.agg(
            *(zeroifnull(F.sum(name)) for name in ("rows_before", "rows_expired"))
        ).first()
        in_boundary_partition = _date_partition_filter(
            dataset.date_column, outcomes.filter("outcome = 'rewritten'")
        )
        _rewritten_partitions_table(dataset, path).append(
            dataset.rows.filter(in_boundary_partition & is_retained)
        )
    retained_count = read_retained_rows(dataset, path).count()
    log.info("Expired %d of %d rows; see %s", expired_count, total_count, path)
    return total_count, expired_count, retained_count


def _outcome_by_date(dataset: RetentionDataset, is_expired: Column) -> DataFrame:
    """Compute row counts and the retention outcome for each date partition.

    Expiry depends on the timestamp rather than the partition value, so rows in the wrong partition are handled too.
    """
    counts = dataset.rows.groupBy(column(dataset.date_column).alias("date")).agg(
        count("*").alias("rows_before"), count_if(is_expired).alias("rows_expired")
    )
    retained_count = col("rows_before") - col("rows_expired")
    outcome = (
        when(col("rows_expired") == 0, "kept")
        .when(retained_count == 0, "expired")
        .otherwise("rewritten")
    )
    return counts.withColumns({"rows_kept": retained_count, "outcome": outcome})


def _date_partition_filter(date_column: str, dates_df: DataFrame) -> Column:
    """Build a predicate that matches the given dates and allows partition pruning."""
    dates = [
        value for (value,) in dates_df.select(col("date").cast("string")).collect()
    ]
    partition_col = column(date_column).cast("string")
    return when(partition_col.isNull(), None in dates).otherwise(
        partition_col.isin([value for value in dates if value is not None])
    )


def _rewritten_partitions_table(
    dataset: RetentionDataset, path: str
) -> PartitionedTable:
    return PartitionedTable(
        dataset.rows.sparkSession,
        f"{path}/rewritten",
        dataset.rows.schema,
        dataset.date_column,
    )
