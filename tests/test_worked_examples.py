"""Test queries on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import date, datetime

import pytest

from chainsieve.plans.catalog import all_queries
from chainsieve.sources.tables import TABLES
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    block,
    request,
    collect_rows,
    transaction,
    tx_hash,
    write_files,
)

FEBRUARY = 1_738_368_000


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables):
        for table, rows in tables.items():
            write_files(tmp_path / f"{table}.parquet", TABLES[table], rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def make_prediction_log(columns: str, *rows: tuple) -> list[dict]:
    """Build prediction log records with the given columns, where ``day`` is a day of January 2025."""
    entries = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return [
        {
            "log_id": i,
            "transaction_hash": tx_hash(i),
            "timestamp": datetime(2025, 1, entry.get("day", 1)),
            **entry,
        }
        for i, entry in enumerate(entries)
    ]


def test_overview_kpis(query):
    log = make_prediction_log(
        "day fraud_score",
        (1, 0.9),
        (1, 0.6),
        (2, 0.7),
        (2, 0.7),
        (2, 0.7),
        (2, 0.1),
        (2, NAN),
        (4, 0.1),
    )
    expected = [
        (date(2025, 1, 1), 2, 1, 0.5, None, None, None),
        (date(2025, 1, 2), 4, 3, 0.25, 1.0, 2.0, -0.25),
        (date(2025, 1, 4), 1, 0, 1.0, None, None, None),
    ]
    assert_same_rows(query("overview_kpis", prediction_log=log), expected)


def test_threshold_alerts(query):
    at_both_thresholds = [(1, 0.9, 1), *[(1, 0.1, 1)] * 3, *[(1, 0.1, 0)] * 16]
    log = make_prediction_log(
        "day fraud_score label",
        *at_both_thresholds,
        (2, 0.9, 0),
        (2, 0.1, 0),
        (2, 0.1, None),
        (3, 0.1, None),
    )
    expected = [
        (date(2025, 1, 2), "fraud_rate", 1 / 3, 0.05),
        (date(2025, 1, 2), "accuracy", 0.5, 0.85),
    ]
    assert_same_rows(query("threshold_alerts", prediction_log=log), expected)


def test_confusion_matrix(query):
    log = make_prediction_log(
        "fraud_score label",
        (0.9, 1),
        (0.6, 1),
        (0.2, 1),
        (0.1, 0),
        (0.9, None),
        (1.5, 0),
    )
    expected = [
        (0, 0, 1, 1.0, 1 / 3),
        (0, 1, 0, 0.0, 0.0),
        (1, 0, 2, 2 / 3, 2 / 3),
        (1, 1, 1, 1 / 3, 1.0),
    ]
    assert_same_rows(query("confusion_matrix", prediction_log=log), expected)


def test_model_comparison(query):
    predictions = [
        ("v1", 0.9, 1),
        ("v1", 0.4, 1),
        ("v1", 0.4, 0),
        ("v1", 0.1, 0),
        (None, 0.7, 0),
    ]
    registry = [
        {
            "version": version,
            "algorithm": "svm",
            "validation_metrics": {"f1_score": 0.8},
        }
        for version in ("v1", "v2")
    ]
    expected = [
        ("v1", "svm", 4, 0.75, 1.0, 0.5, 2 / 3, 0.5, 0.25, 3.5 / 4, 0.8),
        ("unknown", None, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, None, None),
    ]
    log = make_prediction_log("model_version fraud_score label", *predictions)
    assert_same_rows(
        query("model_comparison", prediction_log=log, model_registry=registry), expected
    )


def test_audit_page_filters_only_latest_fifty_records(query):
    log = make_prediction_log(
        "fraud_score", *((0.3 if i % 10 == 0 else 0.31,) for i in range(75))
    )
    page_df = query("audit_page", prediction_log=log).select(
        "position", "log_id", "risk_level", "is_fraud"
    )
    assert_same_rows(
        page_df,
        [
            (pos, log_id, "Low", False)
            for pos, log_id in enumerate((30, 40, 50, 60, 70), 1)
        ],
    )


def test_histogram(query):
    log = make_prediction_log(
        "gas_price", *zip([10.0, 11.9, 12.0, 50.0, INF, NAN, None])
    )
    bin_counts = {0: 2, 1: 1, 19: 1}
    expected = [
        ("gas_price", i, 10 + 2 * i, 12 + 2 * i, bin_counts.get(i, 0))
        for i in range(20)
    ]
    assert_same_rows(query("histogram", prediction_log=log), expected)


def test_feature_drift(query):
    baseline = [
        {"block_time": FEBRUARY - 1, "gas_price": price, "gas_used": 1}
        for price in range(1, 11)
    ]
    current = [{"block_time": FEBRUARY, "gas_price": price} for price in (1, 99, NAN)]
    drift = {
        row[0]: row[1:]
        for row in collect_rows(
            query("feature_drift", feature_exports=baseline + current)
        )
    }
    # Expected PSI: the two outer bin proportions rise from 0.1 to 0.5; the inner eight fall from 0.1 to the 1e-4 floor.
    assert drift["gas_price"] == (
        10,
        2,
        pytest.approx(2 * 0.4 * math.log(5) + 8 * 0.0999 * math.log(1_000)),
    )
    assert (drift["gas_used"], len(drift)) == ((10, 0, None), 20)


def test_chain_head_aggregates_blocks_at_same_height(query):
    original_txs = [transaction(gas_price=price) for price in (10, 30, -1)]
    fork_txs = [transaction(gas_price=price) for price in (30, 90, 20)]
    blocks = [
        block(7, [transaction()]),
        block(8, original_txs),
        block(8, fork_txs, hash="rival"),
    ]
    assert collect_rows(query("chain_head", chain_blocks=blocks)) == [
        (8, 25.0, "ethereum", 1)
    ]


def test_missing_blocks(query):
    blocks = [block(number) for number in (20, -4, 3, 5, 5, 6, 21)]
    assert_same_rows(
        query("missing_blocks", chain_blocks=blocks), [(4, 4, 1), (7, 19, 13)]
    )


def test_rule_backtest(query):
    history = [
        transaction(0),
        transaction(1),
        transaction(2, input="0xab"),
        transaction(3, sender="c", input="0xab"),
    ]
    log = make_prediction_log(
        "transaction_hash label",
        (tx_hash(0), 1),
        (tx_hash(2), None),
        (tx_hash(3), 0),
        (tx_hash(3), 1),
    )
    results = collect_rows(
        query("rule_backtest", chain_transactions=history, prediction_log=log)
    )
    # Only the new-sender and contract-call rules fire. Each detects one of the two fraudulent transactions.
    assert sorted(row[1:] for row in results) == [
        *[(0, 0, 0, 0, 0)] * 6,
        (1, 1, 1, 1, 0.5),
        (2, 1, 1, 1, 0.5),
    ]


def test_quick_score(query):
    requests = [
        request(1, gas_price=51.0),
        request(2, value=5.5, gas_price=51.0),
        request(3, value=INF, gas_price=51.0, gas_used=50_001),
        request(4, value=5.0, gas_price=NAN),
        request(5, value=None),
    ]
    expected = [
        (1, 0.3, "Low", False),
        (2, 0.6, "Medium", False),
        (3, 0.7, "Medium", True),
        (4, 0.2, "Low", False),
    ]
    assert_same_rows(
        query("quick_score", scoring_requests=requests).drop("transaction_hash"),
        expected,
    )


def test_validation_report(query):
    history = [
        transaction(),
        transaction(),
        transaction(value=-1),
        transaction(value=-1, to_address=None),
    ]
    messages = [
        {"message_id": 1, "payload": json.dumps(transaction())},
        *[{"message_id": 2, "payload": "{"}] * 2,
    ]
    expected = [
        ("transactions", 4, 2, 2, 0.5, 3, 2),
        ("blocks", 0, 0, 0, 0.0, 0, 0),
        ("messages", 2, 1, 1, 0.5, 1, 1),
    ]
    report_df = query(
        "validation_report",
        chain_transactions=history,
        chain_blocks=[],
        tx_messages=messages,
    )
    assert_same_rows(report_df, expected)
