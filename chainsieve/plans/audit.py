"""Queries over the audit trail and the service log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsieve import schemas
from chainsieve.jobs.audit import load_audit_trail
from chainsieve.operators import service_log
from chainsieve.operators.tracing import trace_predictions
from chainsieve.sources.tables import read_table
from chainsieve.sources.workspace import new_scratch_folder


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events in the unified audit table: predictions, model changes, data access and security events."""
    events = _load_audit_trail(
        spark,
        data_dir,
        predictions="prediction_log",
        registry="model_registry",
        service_log="service_log",
    )
    return events.select(
        "event_type", "event_id", "event_time", "event_date", "model_version", "user_id"
    )


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit event for each logged prediction, including its input and result."""
    return _load_audit_trail(spark, data_dir, predictions="prediction_log").select(
        col("event_id").cast("bigint").alias("log_id"),
        "event_type",
        "event_time",
        "prediction_id",
        "model_version",
        "input_data",
        "prediction",
        "confidence",
    )


def model_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model version history as audit events."""
    return _load_audit_trail(spark, data_dir, registry="model_registry").select(
        col("model_version").alias("new_version"),
        "old_version",
        "event_type",
        "event_time",
        "change_reason",
        *schemas.MODEL_METRICS.names,
    )


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data access and security events from the raw service log as typed audit events."""
    return _load_audit_trail(spark, data_dir, service_log="service_log").select(
        col("event_id").cast("bigint").alias("line_id"),
        "event_type",
        "event_time",
        "user_id",
        "data_type",
        "access_reason",
        "data_size",
        "severity",
        "description",
    )


def prediction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged prediction can be traced to its source transaction and registered model."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("prediction_log", "chain_transactions", "model_registry")
    )
    return trace_predictions(*tables).select(
        "log_id",
        "transaction_hash",
        "source_status",
        "model_version",
        "algorithm",
        "newest_version",
        "model_status",
    )


def data_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compliance report of access count, data volume and access times by user and data type."""
    return service_log.data_access_report(
        service_log.parse_log(read_table(spark, data_dir, "service_log"))
    )


def api_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API response times and failures by day and route."""
    return service_log.api_latency(
        service_log.parse_log(read_table(spark, data_dir, "service_log"))
    )


def _load_audit_trail(spark: SparkSession, data_dir: str, **tables: str) -> DataFrame:
    """Load the named tables into a new audit trail and read it back."""
    sources = {
        source: read_table(spark, data_dir, table_name)
        for source, table_name in tables.items()
    }
    return load_audit_trail(spark, new_scratch_folder(spark, "audit"), **sources).read()
