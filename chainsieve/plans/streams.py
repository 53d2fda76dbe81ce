"""Queries that stream an input table until all available data is processed, then return the sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from chainsieve import schemas
from chainsieve.jobs.scoring import scoring_audit_trail
from chainsieve.plans.models import save_default_model
from chainsieve.sources.chain_tables import transaction_table
from chainsieve.sources.tables import stream_table
from chainsieve.sources.workspace import new_scratch_folder
from chainsieve.streaming.chain_monitor import start_chain_monitor
from chainsieve.streaming.fraud_rate import fraud_rate_table, start_fraud_rate
from chainsieve.streaming.message_scoring import (
    scored_message_table,
    start_message_scoring,
)
from chainsieve.streaming.network_windows import (
    network_window_table,
    start_network_windows,
)
from chainsieve.streaming.request_scoring import start_request_scoring
from chainsieve.streaming.runner import UNTIL_CAUGHT_UP


def monitor_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated transactions emitted by the chain monitor."""
    output_dir = new_scratch_folder(spark, "chain-monitor")
    start_chain_monitor(
        stream_table(spark, data_dir, "chain_blocks"), output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return (
        transaction_table(spark, output_dir).read().select(*schemas.TRANSACTION.names)
    )


def stream_transaction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and risk score of each incoming JSON transaction, or its validation errors."""
    output_dir = new_scratch_folder(spark, "message-scoring")
    start_message_scoring(
        stream_table(spark, data_dir, "tx_messages"), output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return (
        scored_message_table(spark, output_dir)
        .read()
        .drop("received_at", "received_date")
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests with a saved model and return the audit event for each scored request."""
    requests = stream_table(spark, data_dir, "scoring_requests")
    output_dir = new_scratch_folder(spark, "request-scoring")
    start_request_scoring(
        requests, save_default_model(spark, data_dir), output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    amounts = from_json(
        "input_data", schemas.build_schema(value=schemas.WEI, gas_price=schemas.LONG)
    )
    events = (
        scoring_audit_trail(spark, output_dir).read().withColumn("amounts", amounts)
    )
    return events.select(
        "request_id",
        "event_type",
        "prediction_id",
        "amounts.*",
        "risk_score",
        "prediction",
        "confidence",
        "model_version",
    )


def stream_network_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network statistics over a 24-hour window that slides every five minutes."""
    transactions = stream_table(spark, data_dir, "chain_transactions")
    output_dir = new_scratch_folder(spark, "windows")
    start_network_windows(transactions, output_dir, UNTIL_CAUGHT_UP).awaitTermination()
    return network_window_table(spark, output_dir).read()


def stream_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rate of predictions flagged as fraud, with an alert when it exceeds 5%."""
    output_dir = new_scratch_folder(spark, "fraud-rate")
    start_fraud_rate(
        stream_table(spark, data_dir, "prediction_log"), output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return fraud_rate_table(spark, output_dir).read()
