"""Monitor the hourly fraud rate as predictions are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainsieve.operators.predictions import MAX_FRAUD_RATE, hourly_fraud_rate
from chainsieve.schemas import BOOLEAN, DOUBLE, LONG, UTC_TIME, build_schema
from chainsieve.sources.stores import UpsertedTable
from chainsieve.streaming.runner import BLOCK_SECONDS, start_upserts

HOURLY_RATE = build_schema(
    hour_start=UTC_TIME,
    total_predictions=LONG,
    fraud_count=LONG,
    fraud_rate=DOUBLE,
    alert=BOOLEAN,
)


def fraud_rate_table(spark: SparkSession, output: str) -> UpsertedTable:
    return UpsertedTable(spark, f"{output}/fraud_rate", HOURLY_RATE, ["hour_start"])


def start_fraud_rate(
    log: DataFrame,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    max_fraud_rate: float = MAX_FRAUD_RATE,
) -> StreamingQuery:
    """Upsert each hour's latest fraud rate and alert flag into the ``fraud_rate_table``.

    The state is two counters per hour and is never evicted, so a late row can still raise or
    clear the alert for its hour.
    """
    table = fraud_rate_table(log.sparkSession, output)
    return start_upserts(
        hourly_fraud_rate(log, max_fraud_rate), table, output, interval_seconds
    )
