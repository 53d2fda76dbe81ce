"""Score and audit new transactions from the chain head onward, and alert on those flagged as fraud.

Blocks that landed before the first start are never scored. They are used to build the historical profiles from
which the features of new transactions are computed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2
from pyspark.sql.streaming import StreamingQuery

from chainsieve.functions.times import processing_time
from chainsieve.jobs.scoring import scoring_audit_trail
from chainsieve.jobs.stored_profiles import load_profiles
from chainsieve.ml.model import FraudModel
from chainsieve.operators.audit import input_json, transaction_prediction_events
from chainsieve.operators.blocks import extract_block_transactions
from chainsieve.operators.features import features_from_history
from chainsieve.operators.profiles import History
from chainsieve.operators.validation import filter_invalid_rows, filter_valid_rows
from chainsieve.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    STRING,
    TRANSACTION,
    UTC_TIME,
    build_schema,
)
from chainsieve.session import cached, run_concurrently
from chainsieve.sources.chain_tables import (
    quarantine_table,
    block_partitioned_table,
    with_block_bucket,
)
from chainsieve.sources.stores import AppendOnlyTable
from chainsieve.streaming.runner import BLOCK_SECONDS, start_foreach_batch
from chainsieve.streaming.starting_point import StartingPoint

LIVE_PREDICTION = build_schema(
    build_schema(block_number=LONG, input_digest=STRING),
    FEATURES,
    build_schema(
        prediction=INT,
        is_fraud=BOOLEAN,
        confidence=DOUBLE,
        model_version=STRING,
        prediction_time=UTC_TIME,
    ),
)


def live_prediction_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    return block_partitioned_table(
        spark, f"{output}/predictions", LIVE_PREDICTION, ["input_digest"]
    )


def start_live_scoring(
    blocks: DataFrame,
    landed_blocks: DataFrame,
    model_path: str,
    output: str,
    interval_seconds: float | None = BLOCK_SECONDS,
    on_fraud: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Score streamed ``blocks`` above the head of ``landed_blocks``, and write to the ``live_prediction_table``.

    Each distinct valid transaction produces exactly one prediction and one event in the ``scoring_audit_trail``, even
    after redelivery or replay. Invalid transactions go to the ``quarantine_table``.

    ``on_fraud`` receives a micro-batch's newly flagged rows, if any, after they are audited. Delivery is at-least-once:
    an exception in the callback fails the stream, and the latest rows may be sent again after any restart.
    """
    spark = blocks.sparkSession
    model = FraudModel.load(spark, model_path)
    starting_point = StartingPoint.of(output, landed_blocks, with_profiles=True)
    history = load_profiles(spark, f"{output}/{starting_point.profiles}")

    def audit_and_alert(new_df: DataFrame) -> None:
        scoring_audit_trail(new_df.sparkSession, output).append(
            transaction_prediction_events(new_df)
        )
        flagged = new_df.filter("is_fraud").select(*LIVE_PREDICTION.names)
        if on_fraud and not flagged.isEmpty():
            on_fraud(flagged)

    def score_batch(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        with cached(batch), cached(extract_block_transactions(batch)) as tx_df:
            # A replayed batch keeps its timestamp, so its events fall in the same hourly bucket and are deduplicated.
            first_row = batch.select("batch_time").first()
            if first_row is None:
                return
            batch_time = lit(str(first_row.batch_time)).cast(UTC_TIME)
            with cached(
                _predict(filter_valid_rows(tx_df), model, history).withColumn(
                    "prediction_time", batch_time
                )
            ) as predictions:
                run_concurrently(
                    session,
                    lambda: quarantine_table(session, output).append(
                        with_block_bucket(filter_invalid_rows(tx_df))
                    ),
                    lambda: live_prediction_table(session, output).append(
                        predictions, audit_and_alert
                    ),
                )

    timestamped_blocks = starting_point.later(blocks).withColumn(
        "batch_time", processing_time()
    )
    return start_foreach_batch(
        timestamped_blocks, score_batch, output, interval_seconds
    )


def _predict(transactions: DataFrame, model: FraudModel, history: History) -> DataFrame:
    input_df = transactions.withColumn(
        "input_data", input_json(transactions, TRANSACTION.names)
    )
    features = features_from_history(
        input_df, history.involving(transactions), keep=["block_number", "input_data"]
    )
    return with_block_bucket(model.predict(features)).withColumn(
        "input_digest", sha2("input_data", 256)
    )
