"""Streaming validation and scoring of individual JSON transaction messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chainsieve import schemas
from chainsieve.operators.features import DEFAULT_SETTINGS, FeatureSettings
from chainsieve.operators.messages import (
    SCORED_MESSAGE_SCHEMA,
    check_messages,
    score_messages,
)
from chainsieve.operators.profiles import History
from chainsieve.session import cached
from chainsieve.sources.stores import AppendOnlyTable
from chainsieve.streaming.runner import BLOCK_SECONDS, start_foreach_batch


def scored_message_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    schema = schemas.build_schema(SCORED_MESSAGE_SCHEMA, received_date=schemas.DATE)
    hour = F.hour("received_at")
    return AppendOnlyTable(
        spark,
        f"{output}/scored_messages",
        schema,
        "received_date",
        ["message_id"],
        hour,
    )


def start_message_scoring(
    messages: DataFrame,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    history: History | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a query that writes one row per message ID, with its features and risk score or its validation errors.

    A redelivered message is identical to the original, so it is deduplicated against the results for the same hour
    no matter how late it arrives.
    """

    def score_batch(batch_df: DataFrame, _: int) -> None:
        with cached(check_messages(batch_df).distinct()) as validated_df:
            scored_df = score_messages(
                validated_df, history and history.involving(validated_df), settings
            )
            output_df = scored_df.withColumn(
                "received_date", col("received_at").cast("date")
            )
            scored_message_table(batch_df.sparkSession, output).append(output_df)

    return start_foreach_batch(messages, score_batch, output, interval_seconds)
