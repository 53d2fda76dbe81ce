"""The audit trail: an append-only, deduplicated event table, partitioned by date and bucketed by hour."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chainsieve import schemas
from chainsieve.sources.stores import AppendOnlyTable


@dataclass(frozen=True)
class AuditTrail:
    """Audit event table keyed by ``event_type`` and ``event_id``."""

    spark: SparkSession
    path: str
    rebalance: bool = True

    def append(self, events: DataFrame) -> None:
        """Append ``AUDIT_EVENT`` rows idempotently, skipping events already in the table."""
        self._table.append(
            events.withColumn("event_date", col("event_time").cast("date"))
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> AppendOnlyTable:
        schema = schemas.build_schema(schemas.AUDIT_EVENT, event_date=schemas.DATE)
        keys = ("event_id", "event_type")
        # A retried model change has a later timestamp, so these rare events share one daily bucket for deduplication.
        hour = when(col("event_type") != "model_change", F.hour("event_time"))
        return AppendOnlyTable(
            self.spark,
            self.path,
            schema,
            "event_date",
            keys,
            hour,
            rebalance=self.rebalance,
        )
