"""Convert predictions, model changes, data accesses and security events to a common audit event schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from chainsieve import schemas
from chainsieve.functions.numeric import finite_or_null
from chainsieve.operators.predictions import get_scored_predictions
from chainsieve.operators.registry import with_previous_version
from chainsieve.operators.service_log import is_access_event

_LOGGED_INPUT_COLUMNS = (
    "transaction_hash",
    "from_address",
    "to_address",
    "value_eth",
    "gas_price",
    "gas_used",
    "block_number",
)


def input_json(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object. NaN and infinity become null, as JSON does not support them."""
    values = [
        (
            finite_or_null(col(name)).alias(name)
            if df.schema[name].dataType == schemas.DOUBLE
            else col(name)
        )
        for name in columns
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def logged_prediction_events(prediction_log: DataFrame) -> DataFrame:
    """Return one event per scored row in the prediction log, with its input and result."""
    return _to_audit_events(
        get_scored_predictions(prediction_log),
        event_type=lit("prediction"),
        event_id=col("log_id"),
        event_time=col("timestamp"),
        prediction_id=col("transaction_hash"),
        input_data=input_json(prediction_log, _LOGGED_INPUT_COLUMNS),
        prediction=col("is_fraud"),
        confidence=col("fraud_score"),
    )


def request_prediction_events(predictions: DataFrame) -> DataFrame:
    """Return one event per scored request. Event IDs are prefixed to avoid collisions with logged predictions."""
    return _scoring_events(predictions, "request", col("request_id"))


def transaction_prediction_events(predictions: DataFrame) -> DataFrame:
    """Return one event per scored transaction, keyed by ``input_digest`` because transaction hashes may repeat."""
    return _scoring_events(predictions, "transaction", col("input_digest"))


def model_change_events(registry: DataFrame) -> DataFrame:
    """Return one event per registered model, with its training metrics and the previous version."""
    return _to_audit_events(
        with_previous_version(registry).select("*", "train_metrics.*"),
        event_type=lit("model_change"),
        event_id=col("version"),
        event_time=col("training_date"),
        model_version=col("version"),
    )


def service_events(log_entries: DataFrame) -> DataFrame:
    """Return one event per data access or security incident in the parsed service log."""
    return _to_audit_events(
        log_entries.filter(is_access_event()), event_id=col("line_id")
    )


def _scoring_events(predictions: DataFrame, id_prefix: str, key: Column) -> DataFrame:
    return _to_audit_events(
        predictions,
        event_type=lit("prediction"),
        event_id=concat(lit(f"{id_prefix}-"), key.cast("string")),
        event_time=col("prediction_time"),
        prediction_id=col("transaction_hash"),
    )


def _to_audit_events(df: DataFrame, **overrides: Column) -> DataFrame:
    """Project to the ``AUDIT_EVENT`` schema. Each field uses its override, else the same-named column, else null."""
    exprs_by_name = {name: col(name) for name in df.columns} | overrides
    return df.select(
        *(
            exprs_by_name.get(field.name, lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schemas.AUDIT_EVENT
        )
    )
