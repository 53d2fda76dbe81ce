"""Load service logs and the model registry into the audit trail."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from chainsieve import schemas
from chainsieve.functions.times import floor_to
from chainsieve.operators.audit import (
    logged_prediction_events,
    model_change_events,
    service_events,
)
from chainsieve.operators.service_log import is_access_event, parse_log
from chainsieve.sources.audit_trail import AuditTrail
from chainsieve.sources.stores import AppendOnlyTable
from chainsieve.sources.workspace import materialize

_LINE_IDS_PER_PARTITION = 1_000_000_000


def unreadable_line_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    schema = schemas.build_schema(schemas.SERVICE_LOG, line_bucket=schemas.LONG)
    line_id_group = floor(col("line_id") / 1_000_000)
    return AppendOnlyTable(
        spark,
        f"{output}/unreadable_lines",
        schema,
        "line_bucket",
        ["line_id"],
        line_id_group,
    )


def load_audit_trail(
    spark: SparkSession,
    output: str,
    predictions: DataFrame | None = None,
    registry: DataFrame | None = None,
    service_log: DataFrame | None = None,
) -> AuditTrail:
    """Append events from the given sources to ``<output>/audit`` and quarantine unparseable log lines.

    The load is idempotent: a rerun or a retry after a failure appends only the missing rows.
    """
    event_dfs = []
    if predictions is not None:
        event_dfs.append(logged_prediction_events(predictions))
    if registry is not None:
        event_dfs.append(model_change_events(registry))
    if service_log is not None:
        event_dfs.append(
            _parse_service_log(service_log, unreadable_line_table(spark, output))
        )

    trail = AuditTrail(spark, f"{output}/audit")
    if event_dfs:
        trail.append(reduce(DataFrame.unionByName, event_dfs))
    return trail


def _parse_service_log(
    service_log: DataFrame, quarantine_table: AppendOnlyTable
) -> DataFrame:
    """Quarantine unparseable lines and return the audit events. Parsing is expensive, so it runs once for both."""
    is_unreadable = ~col("is_readable")
    relevant_entries = parse_log(service_log).filter(is_unreadable | is_access_event())
    entries = materialize(
        relevant_entries.withColumn("line", when(is_unreadable, col("line")))
    )
    bucket = floor_to(col("line_id"), _LINE_IDS_PER_PARTITION)
    quarantine_table.append(
        entries.filter(is_unreadable).withColumn("line_bucket", bucket)
    )
    return service_events(entries)
