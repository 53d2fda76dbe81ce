"""Per-address and network-wide statistics.

Wei amounts are summed as decimals and converted once, so totals and means do not depend on row order.
``by`` lists additional grouping columns, such as a date. Each group is aggregated independently.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    length,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from chainsieve import schemas
from chainsieve.functions.numeric import checked_sum, ratio
from chainsieve.functions.times import HOUR_SECONDS
from chainsieve.functions.units import to_eth, to_gwei
from chainsieve.sources.workspace import stored

log = logging.getLogger(__name__)

# Frequencies are counts divided by this many hours, regardless of the data's actual time span.
FEATURE_WINDOW_HOURS = 24

# Up to this many addresses are pushed down to the profile scan, and their profiles (one row each) are broadcast.
MAX_NAMED_ADDRESSES = 2_000

# Ten trillion values below this threshold fit in a decimal sum. Larger values are summed separately as doubles.
_OUTSIZED_WEI = Decimal(10**25)

# The aggregate function for each flow column, followed by the columns that are also summed for the recipient.
_FLOW_MERGES = {
    "transactions": F.sum,
    "wei": F.sum,
    "outsized_wei": F.sum,
    "gas_price_wei": F.sum,
    "contract_calls": F.sum,
    "greatest_wei": F.max,
    "least_wei": F.min,
    "first_time": F.min,
    "last_time": F.max,
}
_RECEIVED = ("transactions", "wei", "outsized_wei", "counterparties")


@dataclass(frozen=True)
class History:
    """The ``address_profile`` and ``network_profile`` tables used to compute features."""

    addresses: DataFrame
    network: DataFrame
    by: Sequence[str] = ()

    def involving(self, transactions: DataFrame) -> "History":
        """Filter to the addresses in ``transactions``. Other profiles are not shuffled, nor read if bucketed."""
        addresses_df = transactions.select(
            explode(array("from_address", "to_address")).alias("address")
        ).distinct()
        collected_addresses = addresses_df.limit(MAX_NAMED_ADDRESSES + 1).toArrow()[
            "address"
        ]
        if len(collected_addresses) > MAX_NAMED_ADDRESSES:
            return replace(
                self,
                addresses=self.addresses.join(addresses_df, "address", "left_semi"),
            )
        filtered_df = self.addresses.filter(
            col("address").isin(collected_addresses.drop_null().to_pylist())
        )
        return replace(
            self, addresses=filtered_df if self.by else broadcast(filtered_df)
        )


def is_contract_call(call_data: Column) -> Column:
    """Check whether there is call data beyond the ``0x`` prefix."""
    return zeroifnull(length(call_data)) > 2


def transaction_flows(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each transaction to a flow: partial aggregates for an address pair that can be merged in any order."""
    value = zeroifnull("value")
    timestamp = zeroifnull("timestamp")
    fits_decimal_sum = F.abs(value) < lit(_OUTSIZED_WEI)
    return transactions.select(
        *by,
        "from_address",
        "to_address",
        lit(1).alias("transactions"),
        when(fits_decimal_sum, value).alias("wei"),
        when(~fits_decimal_sum, value.cast("double")).alias("outsized_wei"),
        col("gas_price").cast(schemas.WEI).alias("gas_price_wei"),
        is_contract_call(col("input")).cast("int").alias("contract_calls"),
        value.alias("greatest_wei"),
        value.alias("least_wei"),
        timestamp.alias("first_time"),
        timestamp.alias("last_time"),
    )


def profiles_from_flows(flows_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build address profiles from flows. ``counterparties`` must sum to 1 for each address pair.

    A null or empty address gets no profile, but counts as a counterparty.
    """
    return (
        _aggregate_flows_by_address(flows_df, by)
        .filter(col("address") != "")
        .select(*by, "address", *_profile_columns())
    )


def address_profile(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute sent and received amounts, activity times and exact counterparty counts per address.

    Rows are pre-aggregated by address pair. This reduces skew by spreading a hot address across its
    counterparties, and turns both distinct counts into sums.
    """
    return profiles_from_flows(_aggregate_flows_by_pair(transactions, by), by)


def network_profile(
    transactions: DataFrame,
    by: Sequence[str] = (),
    window_hours: float = FEATURE_WINDOW_HOURS,
    strict: bool = True,
) -> DataFrame:
    """Compute gas prices in Gwei, volume in ETH, transaction frequency, gas usage and contract interaction rate.

    Empty input returns no rows. The job fails if total gas overflows 64 bits. Callers that only record the total can
    pass ``strict=False`` to get null instead, and must then call ``warn_on_overflow``.
    """
    return _network_statistics(transactions, by, window_hours, strict).drop(
        "total_transactions"
    )


def warn_on_overflow(statistics: Row | None) -> None:
    if (
        statistics
        and statistics.total_gas_used is None
        and statistics.avg_gas_used is not None
    ):
        log.warning(
            "total_gas_used exceeds 64 bits and is recorded as null; the mean is %g",
            statistics.avg_gas_used,
        )


def compute_run_metadata(
    transactions: DataFrame,
    by: Sequence[str] = (),
    window_hours: float = FEATURE_WINDOW_HOURS,
    strict: bool = True,
) -> DataFrame:
    """Compute a feature run's metadata: transaction, feature and address counts, plus its ``network_profile``."""
    addresses_df = transactions.select(
        *by, explode(array("from_address", "to_address")).alias("address")
    )
    non_empty_df = addresses_df.filter(col("address") != "")
    counts_df = non_empty_df.groupBy(*by).agg(
        count_distinct("address").alias("address_count")
    )
    network_df = _network_statistics(transactions, by, window_hours, strict)
    metadata_df = (
        network_df.join(counts_df, list(by), "left")
        if by
        else network_df.withColumn("address_count", counts_df.scalar())
    )
    return metadata_df.select(
        *by,
        "total_transactions",
        col("total_transactions").alias("processed_transactions"),
        lit(len(schemas.FEATURES)).alias("feature_count"),
        "address_count",
        *schemas.NETWORK_PROFILE.names,
    )


def build_history(
    transactions: DataFrame, window_hours: float = FEATURE_WINDOW_HOURS
) -> History:
    """Build the full address and network profiles lazily, so only the parts that are used get computed."""
    return History(
        address_profile(transactions),
        network_profile(transactions, window_hours=window_hours),
    )


def summarize_history(
    transactions: DataFrame,
    by: Sequence[str] = (),
    window_hours: float = FEATURE_WINDOW_HOURS,
) -> History:
    """Eagerly materialize the address and network statistics needed for features, in a single pass."""
    totals_df = _aggregate_flows_by_address(
        _aggregate_flows_by_pair(transactions, by), by
    )
    sum_cols = (
        "transactions",
        "wei",
        "outsized_wei",
        "gas_price_wei",
        "contract_calls",
    )
    unused_cols = ("max_transaction_value", "min_transaction_value")
    profiles_df = totals_df.select(
        *by, "address", *_profile_columns(), "received_transactions", *sum_cols
    )
    addresses_df = stored(profiles_df.drop(*unused_cols))

    count = zeroifnull(F.sum("transactions"))
    network_df = addresses_df.groupBy(*by).agg(
        ratio(to_gwei(F.sum("gas_price_wei")), count, 0.0).alias("avg_gas_price"),
        ratio(_total_eth(F.sum("wei"), F.sum("outsized_wei")), count, 0.0).alias(
            "avg_transaction_value"
        ),
        (count / window_hours).alias("transaction_frequency"),
        ratio(F.sum("contract_calls"), count, 0.0).alias("contract_interaction_rate"),
    )
    return History(
        addresses_df.filter(col("address") != "").drop(*sum_cols), network_df, tuple(by)
    )


def approx_counterparties(transactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute exact row counts and approximate distinct counterparty counts per address in a single shuffle.

    The HyperLogLog sketches are practically exact for small counts and within about 1% for large ones.
    """
    exploded_df = transactions.select(
        inline(
            array(
                _address_struct(
                    "from_address", recipient=col("to_address"), sender=lit(None)
                ),
                _address_struct(
                    "to_address", recipient=lit(None), sender=col("from_address")
                ),
            )
        )
    )
    sketches_df = exploded_df.groupBy("address").agg(
        F.count("recipient").alias("sent_count"),
        F.count("sender").alias("received_count"),
        hll_sketch_agg("recipient", lg_config_k).alias("unique_recipients"),
        hll_sketch_agg("sender", lg_config_k).alias("unique_senders"),
    )
    # Union each sketch with itself, because the estimate of an unmerged sketch depends on row order.
    return sketches_df.withColumns(
        {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in ("unique_recipients", "unique_senders")
        }
    )


def _address_struct(address: str, recipient: Column, sender: Column) -> Column:
    return struct(
        col(address).alias("address"),
        recipient.alias("recipient"),
        sender.alias("sender"),
    )


def _total_eth(wei: Column, outsized_wei: Column) -> Column:
    return to_eth(zeroifnull(wei).cast("double") + zeroifnull(outsized_wei))


def _aggregate_flows_by_pair(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in _FLOW_MERGES.items()]
    pairs_df = (
        transaction_flows(transactions, by)
        .groupBy(*by, "from_address", "to_address")
        .agg(*agg_exprs)
    )
    return pairs_df.withColumn("counterparties", lit(1))


def _aggregate_flows_by_address(flows_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate outgoing and incoming flows per address. Incoming totals get the ``received_`` prefix."""
    exploded_df = flows_df.select(
        "*", posexplode(array("from_address", "to_address")).alias("side", "address")
    )
    is_sender = col("side") == 0
    agg_fns = {**_FLOW_MERGES, "counterparties": F.sum}
    return exploded_df.groupBy(*by, "address").agg(
        *(
            agg_fn(when(is_sender, col(name))).alias(name)
            for name, agg_fn in agg_fns.items()
        ),
        *(
            F.sum(when(~is_sender, col(name))).alias(f"received_{name}")
            for name in _RECEIVED
        ),
    )


def _profile_columns() -> list[Column]:
    total_sent = _total_eth(col("wei"), col("outsized_wei"))
    return [
        total_sent.alias("total_sent"),
        zeroifnull("transactions").alias("transaction_count"),
        ratio(total_sent, col("transactions"), 0.0).alias("avg_transaction_value"),
        greatest(to_eth(col("greatest_wei")), lit(0.0)).alias("max_transaction_value"),
        to_eth(zeroifnull("least_wei")).alias("min_transaction_value"),
        zeroifnull("first_time").alias("first_transaction_time"),
        greatest("last_time", lit(0)).alias("last_transaction_time"),
        zeroifnull("counterparties").alias("unique_recipients_count"),
        _total_eth(col("received_wei"), col("received_outsized_wei")).alias(
            "total_received"
        ),
        zeroifnull("received_counterparties").alias("unique_senders_count"),
    ]


def _network_statistics(
    transactions: DataFrame, by: Sequence[str], window_hours: float, strict: bool
) -> DataFrame:
    flows_df = transaction_flows(transactions, [*by, "value", "gas_price", "gas_used"])
    count = F.count("*")
    gas_price_gwei = to_gwei(col("gas_price"))
    value_eth = to_eth(col("value"))
    volume = _total_eth(F.sum("wei"), F.sum("outsized_wei"))
    total_gas = F.sum(col("gas_used").cast(schemas.WEI))
    stats_df = flows_df.groupBy(*by).agg(
        count.alias("total_transactions"),
        ratio(to_gwei(F.sum("gas_price_wei")), count, None).alias("avg_gas_price"),
        F.max(gas_price_gwei).alias("max_gas_price"),
        F.min(gas_price_gwei).alias("min_gas_price"),
        stddev_samp(gas_price_gwei).alias("gas_price_std"),
        volume.alias("total_transaction_volume"),
        ratio(volume, count, None).alias("avg_transaction_value"),
        F.max(value_eth).alias("max_transaction_value"),
        stddev_samp(value_eth).alias("transaction_value_std"),
        (count / window_hours).alias("transaction_frequency"),
        ((F.max("last_time") - F.min("first_time")) / HOUR_SECONDS).alias(
            "time_span_hours"
        ),
        ratio(total_gas.cast("double"), count, None).alias("avg_gas_used"),
        (
            checked_sum(col("gas_used"), "total_gas_used")
            if strict
            else total_gas.try_cast("bigint").alias("total_gas_used")
        ),
        avg("contract_calls").alias("contract_interaction_rate"),
    )
    return stats_df.filter(col("total_transactions") > 0)
