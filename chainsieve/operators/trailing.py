"""Sender and recipient statistics over the time just before each transaction, with no look-ahead.

Time is cut into periods as long as the window. The window that ends at some second then consists of
its own period up to that second and of the period before from the same second on: two running
aggregates. They run over one row per address and second, so even the busiest address puts no more
than two windows' worth of seconds into one task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    when,
    zeroifnull,
)

from chainsieve.functions.times import DAY_SECONDS, HOUR_SECONDS, floor_to
from chainsieve.functions.units import to_eth
from chainsieve.operators.features import RECEIVER_FEATURES, SENDER_FEATURES
from chainsieve.operators.lookups import find_hot_keys, salted_left_join
from chainsieve.sources.workspace import stored

_ADDRESS_PAIR_COLUMNS = ("from_address", "to_address")


def trailing_address_features(
    transactions: DataFrame, window_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Each valid transaction with exact statistics of the window up to it, both ends included."""
    windows = stored(
        _window_totals(
            _aggregate_activity(transactions, window_seconds), window_seconds
        )
    )
    amount = col("amount")
    count = col("transactions")
    counterparties = col("counterparties")
    age = (col("timestamp") - col("earliest")) / HOUR_SECONDS
    statistics = {
        "from_address": zip(
            SENDER_FEATURES,
            (amount, count, amount / count, counterparties, age),
            strict=True,
        ),
        "to_address": zip(RECEIVER_FEATURES, (amount, counterparties), strict=True),
    }

    rows = transactions.select("hash", *_ADDRESS_PAIR_COLUMNS, "timestamp")
    for side, address in enumerate(_ADDRESS_PAIR_COLUMNS):
        seen = windows.filter(col("side") == side)
        busy = find_hot_keys(seen, ["address", "timestamp"], col("simultaneous"))
        named = [value.alias(name) for name, value in statistics[address]]
        table = seen.select(col("address").alias(address), "timestamp", *named)
        rows = salted_left_join(rows, table, [address, "timestamp"], busy)
    return rows


def _build_counterparty_events(
    transactions: DataFrame, window_seconds: int
) -> DataFrame:
    """When each pair of addresses comes into view and drops out of it.

    Only a pair's first and last transaction of a period matter. The first either brings the pair
    into view (``arriving``) or finds it still in view, so that it counts for the whole period
    (``staying``). The last keeps it in view into the next period (``leaving``), unless the pair
    stays there anyway.
    """
    period = floor_to(col("timestamp"), window_seconds).alias("period")
    first, last = col("first"), col("last")
    pair = Window.partitionBy(*_ADDRESS_PAIR_COLUMNS).orderBy("period")
    spans = (
        transactions.groupBy(*_ADDRESS_PAIR_COLUMNS, period)
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumns(
            {
                "continues": when(
                    first - lag(last).over(pair) <= window_seconds, 1
                ).otherwise(0),
                "continued": when(
                    lead(first).over(pair) - last <= window_seconds, 1
                ).otherwise(0),
            }
        )
    )
    ends = spans.withColumn(
        "timestamp",
        explode(when(first < last, array(first, last)).otherwise(array(last))),
    )
    is_first = col("timestamp") == first
    is_last = col("timestamp") == last
    return ends.select(
        *_ADDRESS_PAIR_COLUMNS,
        "timestamp",
        when(is_first, 1 - col("continues")).alias("arriving"),
        when(is_first, col("continues")).alias("staying"),
        when(is_last, 1 - col("continued")).alias("leaving"),
    )


def _aggregate_activity(transactions: DataFrame, window_seconds: int) -> DataFrame:
    """Transfers and contacts per side, address and second."""
    transfers = transactions.select(
        *_ADDRESS_PAIR_COLUMNS,
        "timestamp",
        lit(1).alias("transactions"),
        to_eth(col("value")).alias("amount"),
    )
    return (
        transfers.unionByName(
            _build_counterparty_events(transactions, window_seconds),
            allowMissingColumns=True,
        )
        .select("*", posexplode(array(*_ADDRESS_PAIR_COLUMNS)).alias("side", "address"))
        .groupBy("side", "address", "timestamp")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("transactions", "amount", "arriving", "staying", "leaving")
            )
        )
    )


def _window_totals(activity: DataFrame, window_seconds: int) -> DataFrame:
    """The statistics of the window that ends at each active second."""
    time = col("timestamp")
    carried = col("carried")
    # Each second counts in its own period and is carried over into the next.
    twice = activity.select(
        "*", explode(lit([False, True])).alias("carried")
    ).withColumns(
        {
            "period": floor_to(time, window_seconds)
            - when(carried, 0).otherwise(window_seconds),
            "second": pmod(time, lit(window_seconds)),
        }
    )
    # Sorts compare a prefix of their first key before whole rows, so the most telling key leads.
    period = Window.partitionBy("address", "side", "period")
    up_to_now = period.orderBy("second")
    from_now_on = period.orderBy(desc("second"))
    throughout = up_to_now.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def own(
        aggregate: Callable[[Column], Column], name: str, frame: WindowSpec = up_to_now
    ) -> Column:
        return aggregate(when(~carried, col(name))).over(frame)

    def earlier(aggregate: Callable[[Column], Column], name: str) -> Column:
        return aggregate(when(carried, col(name))).over(from_now_on)

    def total(*parts: Column) -> Column:
        return sum(map(zeroifnull, parts))

    in_view = total(
        own(F.sum, "arriving"),
        own(F.sum, "staying", throughout),
        earlier(F.sum, "leaving"),
    )
    totals = twice.select(
        "side",
        "address",
        time,
        carried,
        col("transactions").alias("simultaneous"),
        total(own(F.sum, "transactions"), earlier(F.sum, "transactions")).alias(
            "transactions"
        ),
        total(own(F.sum, "amount"), earlier(F.sum, "amount")).alias("amount"),
        in_view.alias("counterparties"),
        least(own(F.min, "timestamp"), earlier(F.min, "timestamp")).alias("earliest"),
    )
    return totals.filter(~carried).drop("carried")
