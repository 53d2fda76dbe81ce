"""Persist address and network profiles so that scoring uses the same historical context as training."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve import schemas
from chainsieve.operators import profiles
from chainsieve.operators.profiles import FEATURE_WINDOW_HOURS, History
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.session import run_concurrently
from chainsieve.sources.bucketed import read_bucketed, write_bucketed
from chainsieve.sources.tables import read_parquet, write_parquet


def store_profiles(
    transactions: DataFrame,
    output: str,
    window_hours: float = FEATURE_WINDOW_HOURS,
    buckets: int | None = None,
) -> None:
    """Compute and write profiles from valid transactions, bucketing the address profiles by address."""
    valid_df = filter_valid_rows(transactions)
    network_df = profiles.network_profile(
        valid_df, window_hours=window_hours, strict=False
    )
    run_concurrently(
        transactions.sparkSession,
        lambda: write_bucketed(
            profiles.address_profile(valid_df),
            f"{output}/addresses",
            "address",
            buckets,
        ),
        lambda: profiles.warn_on_overflow(
            write_parquet(network_df, f"{output}/network").first()
        ),
    )


def load_profiles(spark: SparkSession, path: str) -> History:
    """Load the stored address and network profiles.

    Micro-batches read only the buckets for their addresses, and large batches join without shuffling the profiles.
    """
    network_df = read_parquet(spark, f"{path}/network", schemas.NETWORK_PROFILE)
    return History(read_bucketed(spark, f"{path}/addresses"), network_df)
