"""Network statistics over long sliding windows with a short slide interval.

Transactions are pre-aggregated into one pane per step, and panes are then combined into windows. Only
panes are replicated across overlapping windows, and their count depends on the time range, not data volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from chainsieve.functions.times import DAY_SECONDS, HOUR_SECONDS, floor_to
from chainsieve.functions.units import to_eth, to_gwei
from chainsieve.operators.profiles import is_contract_call
from chainsieve.schemas import DOUBLE, LONG, build_schema

WINDOW_SCHEMA = build_schema(
    window_start=LONG,
    window_end=LONG,
    transaction_count=LONG,
    transaction_frequency=DOUBLE,
    avg_gas_price=DOUBLE,
    max_gas_price=DOUBLE,
    total_transaction_volume=DOUBLE,
    avg_transaction_value=DOUBLE,
    contract_interaction_rate=DOUBLE,
)


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned windows of ``length`` seconds that slide every ``step`` seconds."""

    length: int = DAY_SECONDS
    step: int = 300

    def __post_init__(self) -> None:
        if not 0 < self.step <= self.length or self.length % self.step:
            raise ValueError(
                f"The length {self.length} must be a positive multiple of the step {self.step}"
            )

    def panes(self, transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate a batch or stream of valid transactions into one pane per step, including any ``extra_aggs``."""
        gas_price_gwei = to_gwei(col("gas_price"))
        return transactions.groupBy(
            floor_to(col("timestamp"), self.step).alias("pane_start")
        ).agg(
            count("*").alias("transactions"),
            F.sum(gas_price_gwei).alias("gwei"),
            F.max(gas_price_gwei).alias("max_gwei"),
            F.sum(to_eth(col("value"))).alias("eth"),
            count_if(is_contract_call(col("input"))).alias("contract_calls"),
            *extra_aggs,
        )

    def memberships(self, panes: DataFrame) -> DataFrame:
        """Explode each pane into one row per window that contains it, identified by ``window_start``."""
        pane_start = col("pane_start")
        window_starts = sequence(
            pane_start - (self.length - self.step),
            pane_start,
            lit(self.step).cast(LONG),
        )
        return panes.withColumn("window_start", explode(window_starts))

    def windows(self, panes: DataFrame) -> DataFrame:
        """Compute statistics for every window that contains at least one pane."""
        transaction_count = F.sum("transactions")
        return (
            self.memberships(panes)
            .groupBy(
                "window_start", (col("window_start") + self.length).alias("window_end")
            )
            .agg(
                transaction_count.alias("transaction_count"),
                (transaction_count / (self.length / HOUR_SECONDS)).alias(
                    "transaction_frequency"
                ),
                (F.sum("gwei") / transaction_count).alias("avg_gas_price"),
                F.max("max_gwei").alias("max_gas_price"),
                F.sum("eth").alias("total_transaction_volume"),
                (F.sum("eth") / transaction_count).alias("avg_transaction_value"),
                (F.sum("contract_calls") / transaction_count).alias(
                    "contract_interaction_rate"
                ),
            )
        )
