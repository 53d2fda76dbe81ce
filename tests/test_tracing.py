"""Tests for tracing the lineage of logged predictions, with hand-computed expected results."""

from datetime import datetime, timedelta

from chainsieve import schemas
from chainsieve.operators.tracing import trace_predictions
from chainsieve.session import create_small_df
from tests.support import NAN, address, collect_rows, transaction, tx_hash


def test_trace_reports_first_failed_check_in_source_and_model_lineage(spark):
    noon = datetime(2025, 3, 9, 12)
    hour = timedelta(hours=1)
    transactions = [
        transaction(1, eth=1.0005),
        transaction(1, eth=2),
        transaction(2, timestamp=None),
    ] * 2
    training_dates = {
        "old": noon - 99 * hour,
        "b": noon,
        "a": noon,
        "next": noon + hour,
    }
    registry = [
        {"version": name, "algorithm": "svm", "training_date": time}
        for name, time in training_dates.items()
    ]
    base_row = transaction() | {
        "transaction_hash": tx_hash(1),
        "value_eth": 2,
        "gas_price": 20,
        "timestamp": noon,
    }
    cases = [
        (
            {"model_version": "b", "value_eth": 1.0004991, "gas_price": 20.009},
            ("traced", "b", "newest"),
        ),
        ({"model_version": "a", "value_eth": 1.0005009}, ("traced", "b", "superseded")),
        (
            {"model_version": "next", "value_eth": 1.0005011},
            ("differs", "b", "premature"),
        ),
        (
            {"model_version": "old", "gas_price": 19.98, "timestamp": noon - hour},
            ("differs", "old", "newest"),
        ),
        (
            {"model_version": "B", "gas_price": NAN, "timestamp": noon + 99 * hour},
            ("differs", "next", "unregistered"),
        ),
        (
            {"to_address": address("B"), "timestamp": noon - 999 * hour},
            ("differs", None, "unregistered"),
        ),
        ({"block_number": None}, ("differs", "b", "unregistered")),
        (
            {"transaction_hash": tx_hash(2), "value_eth": 1},
            ("invalid", "b", "unregistered"),
        ),
        ({"transaction_hash": tx_hash(1) + " "}, ("missing", "b", "unregistered")),
    ]
    log_rows = [
        base_row | overrides | {"log_id": log_id}
        for log_id, (overrides, _) in enumerate(cases)
    ]
    traced_df = trace_predictions(
        create_small_df(spark, log_rows, schemas.PREDICTION_LOG),
        create_small_df(spark, transactions, schemas.TRANSACTION),
        create_small_df(spark, registry, schemas.MODEL_REGISTRY),
    )
    actual_df = traced_df.orderBy("log_id").select(
        "source_status", "newest_version", "model_status"
    )
    assert collect_rows(actual_df) == [expected for _, expected in cases]
