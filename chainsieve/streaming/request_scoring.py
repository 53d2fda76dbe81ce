"""Score streaming requests with a saved model and record every prediction in the audit trail."""

from collections.abc import Callable
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from chainsieve import schemas
from chainsieve.functions.times import processing_time, utc_now
from chainsieve.jobs.scoring import predict_requests, scoring_audit_trail
from chainsieve.ml.model import FraudModel
from chainsieve.ml.store import ActivationLog, ModelStore
from chainsieve.operators.audit import request_prediction_events
from chainsieve.operators.profiles import History
from chainsieve.operators.requests import normalize_requests
from chainsieve.session import cached
from chainsieve.sources.stores import AppendOnlyTable
from chainsieve.streaming.runner import BLOCK_SECONDS, start_foreach_batch


def rejected_request_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    metadata = schemas.build_schema(
        reason=schemas.STRING, rejected_at=schemas.UTC_TIME, rejected_date=schemas.DATE
    )
    schema = schemas.build_schema(schemas.SCORING_REQUEST, metadata)
    hour = F.hour("rejected_at")
    return AppendOnlyTable(
        spark, f"{output}/rejected", schema, "rejected_date", ["request_id"], hour
    )


def start_request_scoring(
    requests: DataFrame,
    model_path: str,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    history: History | None = None,
) -> StreamingQuery:
    """Start a query that scores every request with a fixed model loaded from ``model_path``."""
    model = FraudModel.load(requests.sparkSession, model_path)
    return _start(requests, lambda _: model, output, interval_seconds, history)


def start_scoring_with_active_model(
    requests: DataFrame,
    store: ModelStore,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    history: History | None = None,
) -> StreamingQuery:
    """Score each micro-batch with the store's active model, so retraining and rollbacks do not require a restart.

    A ``model_change`` event is written to the stream's own audit trail when it actually starts serving a version.
    """
    load_model = lru_cache(maxsize=1)(store.load)
    activation_log = ActivationLog(
        store.spark,
        f"{output}/served_versions",
        scoring_audit_trail(store.spark, output),
    )

    def refresh_active_model(timestamp: datetime) -> FraudModel:
        model = load_model(store.active_version())
        activation_log.switch(
            model.version, model.metrics, "taken up by the scoring stream", timestamp
        )
        return model

    refresh_active_model(utc_now())
    return _start(requests, refresh_active_model, output, interval_seconds, history)


def _start(
    requests: DataFrame,
    get_model: Callable[[datetime], FraudModel],
    output: str,
    interval_seconds: float | None,
    history: History | None,
) -> StreamingQuery:
    def score_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            # A replayed batch keeps its original timestamp, so its rows are deduplicated within the same hour.
            first_row = batch_df.select("batch_time").first()
            if first_row is None:
                return
            model = get_model(first_row.batch_time)
            batch_time = lit(str(first_row.batch_time)).cast("timestamp_ntz")
            accepted_df, rejected_df = normalize_requests(batch_df)
            dead_letters = rejected_df.withColumns(
                {"rejected_at": batch_time, "rejected_date": batch_time.cast("date")}
            )
            rejected_request_table(spark, output).append(dead_letters)
            batch_history = history and history.involving(accepted_df)
            predictions = predict_requests(
                accepted_df, model, batch_history
            ).withColumn("prediction_time", batch_time)
            scoring_audit_trail(spark, output).append(
                request_prediction_events(predictions)
            )

    timestamped_df = requests.withColumn("batch_time", processing_time())
    return start_foreach_batch(timestamped_df, score_batch, output, interval_seconds)
