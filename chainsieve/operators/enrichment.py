"""Enrich transactions with receipts and account balances fetched from a node."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from chainsieve.operators.lookups import estimate_hot_keys, salted_left_join
from chainsieve.session import create_small_df

# Maximum number of address balances to broadcast: about 2 MB, regardless of table size.
MAX_FREQUENT_ADDRESSES = 20_000
ADDRESS_SAMPLE_FRACTION = 0.05

_BALANCE_OF = {"from_address": "sender_balance", "to_address": "receiver_balance"}


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Return gas used, status and log count from each transaction's most recently fetched receipt."""
    return receipts.groupBy(col("transaction_hash").alias("hash")).agg(
        max_by("gas_used", "fetched_at").alias("gas_used"),
        max_by("status", "fetched_at").alias("status"),
        max_by(array_size("logs"), "fetched_at").alias("log_count"),
    )


def with_receipts(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``has_receipt`` and the receipt's gas used, status and log count, which are null if there is no receipt."""
    summary_df = summarize_receipts(receipts).select(
        "hash",
        lit(True).alias("has_receipt"),
        col("gas_used").alias("receipt_gas_used"),
        col("status").alias("receipt_status"),
        col("log_count").alias("receipt_log_count"),
    )
    return salted_left_join(transactions, summary_df, ["hash"]).fillna(
        {"has_receipt": False}
    )


def get_latest_balances(snapshots: DataFrame) -> DataFrame:
    """Return the most recently fetched balance for each address, or null if that fetch failed."""
    return snapshots.groupBy("address").agg(
        max_by("balance", "fetched_at").alias("balance")
    )


def with_balances(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``sender_balance`` and ``receiver_balance`` in Wei, defaulting to 0 when unknown.

    A few hot addresses, such as exchanges and popular contracts, account for much of a chain's traffic. Their balances
    are broadcast, and a row is shuffled once for each of its remaining addresses. ``rows`` is evaluated several times,
    so it must be deterministic.
    """
    addresses = rows.select(explode(array(*_BALANCE_OF)).alias("address")).dropna()
    balances = get_latest_balances(snapshots)
    hot_balances = broadcast(_get_hot_address_balances(addresses, snapshots))
    hot_keys = estimate_hot_keys(
        addresses.join(hot_balances, "address", "anti"), ["address"]
    )

    def join_balance(df: DataFrame, address_col: str) -> DataFrame:
        balance_col = _BALANCE_OF[address_col]
        return salted_left_join(
            df.drop(balance_col),
            balances.toDF(address_col, balance_col),
            [address_col],
            hot_keys,
        )

    joined_df = rows
    for address_col, balance_col in _BALANCE_OF.items():
        joined_df = salted_left_join(
            joined_df,
            hot_balances.toDF(address_col, balance_col),
            [address_col],
            busy={},
        )
    sender_unmatched, receiver_unmatched = (
        isnotnull(address) & isnull(balance) for address, balance in _BALANCE_OF.items()
    )
    matched_df = joined_df.filter(~sender_unmatched & ~receiver_unmatched)
    sender_joined_df = join_balance(
        joined_df.filter(sender_unmatched & receiver_unmatched), "from_address"
    )
    # Swap sender and receiver where only the sender balance is missing, so one join fills all remaining balances.
    one_unmatched_df = _swap_sender_and_receiver(
        joined_df.filter(sender_unmatched != receiver_unmatched).withColumn(
            "_swap", sender_unmatched
        )
    )
    filled_df = join_balance(
        one_unmatched_df.unionByName(sender_joined_df.withColumn("_swap", lit(False))),
        "to_address",
    )
    enriched_df = matched_df.unionByName(
        _swap_sender_and_receiver(filled_df).drop("_swap")
    )
    return enriched_df.withColumns(
        {balance_col: zeroifnull(balance_col) for balance_col in _BALANCE_OF.values()}
    )


def _get_hot_address_balances(addresses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return non-null balances for the most frequent addresses in a sample. The selection only affects performance."""
    spark = addresses.sparkSession
    counts_df = (
        addresses.sample(ADDRESS_SAMPLE_FRACTION, seed=1)
        .groupBy("address")
        .count()
        .filter(col("count") > 1)
    )
    hot_addresses = (
        counts_df.orderBy(desc("count"), "address")
        .limit(MAX_FREQUENT_ADDRESSES)
        .select("address")
        .collect()
    )
    hot_snapshots = snapshots.join(
        broadcast(create_small_df(spark, hot_addresses, addresses.schema)),
        "address",
        "semi",
    )
    balances = get_latest_balances(hot_snapshots)
    balance_map = dict(balances.collect())
    return create_small_df(
        spark,
        [(address, balance_map.get(address) or 0) for (address,) in hot_addresses],
        balances.schema,
    )


def _swap_sender_and_receiver(rows: DataFrame) -> DataFrame:
    """Swap the sender and receiver addresses and balances in rows where ``_swap`` is true."""
    pairs = [*permutations(_BALANCE_OF), *permutations(_BALANCE_OF.values())]
    return rows.withColumns(
        {
            name: when(col("_swap"), col(other)).otherwise(col(name))
            for name, other in pairs
        }
    )
