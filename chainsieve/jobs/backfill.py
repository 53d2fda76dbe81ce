"""Backfill features and run metadata from the stored history, with one run per UTC day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsieve import schemas
from chainsieve.functions.times import DAY_SECONDS, processing_time, utc_date
from chainsieve.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    fraud_features,
)
from chainsieve.operators.profiles import compute_run_metadata
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.sources.json_files import read_json, write_json
from chainsieve.sources.stores import RebuildableTable

_RUN_DATE = schemas.build_schema(run_date=schemas.DATE)
DAILY_RUN = schemas.build_schema(
    _RUN_DATE, schemas.RUN_METADATA, processed_at=schemas.UTC_TIME
)


def daily_feature_table(spark: SparkSession, output: str) -> RebuildableTable:
    return RebuildableTable(
        spark,
        f"{output}/features",
        schemas.build_schema(_RUN_DATE, schemas.FEATURES),
        "run_date",
    )


def backfill_features(
    transactions: DataFrame,
    output: str,
    dates: Sequence[date] = (),
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> None:
    """Compute features for the given dates (all by default) and overwrite only those partitions.

    All dates are processed together but grouped by date, so each day's features are independent of other days.
    """
    features = fraud_features(
        _build_daily_runs(transactions, dates), ["run_date"], settings
    )
    daily_feature_table(transactions.sparkSession, output).replace(features, dates)


def record_daily_runs(
    transactions: DataFrame, output: str, dates: Sequence[date] = ()
) -> None:
    """Append one JSON record per date with its counts, network statistics and processing time."""
    records = compute_run_metadata(
        _build_daily_runs(transactions, dates), ["run_date"]
    ).withColumn("processed_at", processing_time())
    write_json(records, f"{output}/runs", append=True)


def read_daily_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read all recorded runs. A date that was run twice has two rows, distinguished by ``processed_at``."""
    return read_json(spark, f"{output}/runs", DAILY_RUN)


def _build_daily_runs(transactions: DataFrame, dates: Sequence[date]) -> DataFrame:
    dated_df = filter_valid_rows(transactions).withColumn(
        "run_date", utc_date(col("timestamp"))
    )
    if not dates:
        return dated_df
    # Unlike the filter on the derived date, a range predicate on the stored timestamp lets the scan skip files.
    first_day_ts, last_day_ts = (
        (day - date(1970, 1, 1)).days * DAY_SECONDS for day in (min(dates), max(dates))
    )
    return dated_df.filter(
        col("timestamp").between(first_day_ts, last_day_ts + DAY_SECONDS - 1)
        & col("run_date").isin(*dates)
    )
