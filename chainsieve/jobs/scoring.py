"""Score requests with a saved model."""

import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from chainsieve import schemas
from chainsieve.jobs.collection import quarantine_rows
from chainsieve.ml.model import FraudModel
from chainsieve.operators.audit import input_json, request_prediction_events
from chainsieve.operators.features import features_from_history
from chainsieve.operators.profiles import History
from chainsieve.operators.requests import normalize_requests
from chainsieve.session import run_concurrently
from chainsieve.sources.audit_trail import AuditTrail
from chainsieve.sources.tables import write_parquet

log = logging.getLogger(__name__)


class ScoringRun(NamedTuple):
    """The written predictions, request counts and duration of a scoring run."""

    predictions: DataFrame
    scored: int
    flagged: int
    rejected: int
    seconds: float


def scoring_audit_trail(spark: SparkSession, output: str) -> AuditTrail:
    """Return the audit trail for a scoring run or stream. All events in a single append share the same date."""
    return AuditTrail(spark, f"{output}/audit", rebalance=False)


def predict_requests(
    normalized_df: DataFrame, model: FraudModel, history: History | None = None
) -> DataFrame:
    """Return the features and prediction for each normalised request, with the request JSON in ``input_data``.

    Models are trained with historical context, so they perform better when ``history`` is provided.
    """
    input_df = normalized_df.withColumn(
        "input_data", input_json(normalized_df, schemas.TRANSACTION.names)
    )
    return model.predict(
        features_from_history(input_df, history, keep=["request_id", "input_data"])
    )


def score_requests(
    requests: DataFrame, model_path: str, output: str, history: History | None = None
) -> ScoringRun:
    """Score requests and write ``predictions`` with the features used, ``audit`` events and ``rejected`` requests."""
    spark = requests.sparkSession
    start_time = time.monotonic()
    model = FraudModel.load(spark, model_path)
    accepted_df, rejected_df = normalize_requests(requests)
    scored_df = predict_requests(accepted_df, model, history).withColumn(
        "features_used", lit(model.feature_names)
    )
    predictions = write_parquet(scored_df, f"{output}/predictions")
    (scored_count, flagged_count), rejected_count, _ = run_concurrently(
        spark,
        predictions.agg(count("*"), count_if("is_fraud")).first,
        lambda: quarantine_rows(rejected_df, f"{output}/rejected"),
        lambda: scoring_audit_trail(spark, output).append(
            request_prediction_events(predictions)
        ),
    )
    log.info(
        "Model %s scored %d requests and flagged %d",
        model.version,
        scored_count,
        flagged_count,
    )
    return ScoringRun(
        predictions,
        scored_count,
        flagged_count,
        rejected_count,
        time.monotonic() - start_time,
    )
