"""Tests for features and profiles against hand-computed or brute-force results."""

from random import Random

import pytest

from chainsieve import schemas
from chainsieve.functions.rules import Rule
from chainsieve.operators.features import (
    FeatureSettings,
    context_free_features,
    features_from_history,
    fraud_features,
)
from chainsieve.operators.network_windows import SlidingWindows
from chainsieve.operators.profiles import (
    address_profile,
    build_history,
    network_profile,
)
from chainsieve.operators.trailing import trailing_address_features
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.session import create_small_df
from chainsieve.sources.tables import read_table
from tests.support import (
    ETH,
    GWEI,
    address,
    assert_same_rows,
    collect_rows,
    transaction,
)

TRANSFER_SELECTOR = "0xa9059cbb"


def table(spark, *rows: dict):
    return create_small_df(spark, rows, schemas.TRANSACTION)


@pytest.fixture
def seven_transfers(spark):
    transfers = [
        ("a", "b", 1, 10, "0x"),
        ("a", "b", 2, 10, "0x"),
        ("a", "c", 3, 10, TRANSFER_SELECTOR),
        ("b", "b", 1, 10, "0x"),
        ("d", "c", 202, 80, TRANSFER_SELECTOR),
        ("d", "e", 1, 10, "0x"),
        ("b", "f", 0, 10, "0x"),
    ]
    rows = [
        transaction(
            number, sender, recipient, eth, gas_price=gwei * GWEI, input=call_data
        )
        for number, (sender, recipient, eth, gwei, call_data) in enumerate(transfers)
    ]
    return table(spark, *rows)


def test_fraud_features_match_expected_values(seven_transfers):
    features_df = fraud_features(seven_transfers).select(
        "sender_total_sent",
        "sender_transaction_count",
        "receiver_total_received",
        "gas_price_anomaly",
        "transaction_value_anomaly",
        "sender_to_receiver_ratio",
        "risk_score",
    )
    expected = [
        (6, 3, 4, 0.5, 1 / 30, 1.5, 0),
        (6, 3, 4, 0.5, 2 / 30, 1.5, 0),
        (6, 3, 205, 0.5, 3 / 30, 6 / 205, 0.1),
        (1, 2, 4, 0.5, 1 / 30, 0.25, 0.15),
        (203, 2, 205, 4, 202 / 30, 203 / 205, 0.75),
        (203, 2, 1, 0.5, 1 / 30, 203, 0.25),
        (1, 2, 0, 0.5, 0, 0, 0.15),
    ]
    assert_same_rows(features_df, expected)


def test_network_profile_matches_expected_values(seven_transfers):
    network = network_profile(seven_transfers).first()
    assert (network.avg_gas_price, network.avg_transaction_value) == (20, 30)
    assert (network.gas_price_std, network.transaction_value_std) == pytest.approx(
        (26.457513, 75.850731)
    )
    assert (network.transaction_frequency, network.contract_interaction_rate) == (
        7 / 24,
        2 / 7,
    )


def test_single_transaction_has_null_stddev_and_zero_means_give_neutral_ratios(spark):
    zero_cost_df = table(spark, transaction(eth=0, gas_price=0, gas_used=0))
    assert network_profile(zero_cost_df).first().gas_price_std is None
    row = fraud_features(zero_cost_df).first()
    assert (
        row.gas_price_anomaly,
        row.transaction_value_anomaly,
        row.sender_to_receiver_ratio,
    ) == (1, 1, 0)
    assert row.gas_efficiency == 0


def test_empty_history_gives_context_free_features(spark, seven_transfers):
    features_df = features_from_history(seven_transfers, build_history(table(spark)))
    assert_same_rows(features_df, context_free_features(seven_transfers))


def test_features_use_custom_settings(spark):
    settings = FeatureSettings(
        usd_per_eth=3, window_hours=2, rules=[Rule("dear", 40, "value_usd", above=5)]
    )
    row = fraud_features(table(spark, transaction(eth=2)), settings=settings).first()
    assert (row.value_usd, row.network_transaction_frequency, row.risk_score) == (
        6,
        0.5,
        0.4,
    )


def test_null_or_empty_address_counts_as_counterparty_but_has_no_profile(spark):
    df = table(
        spark,
        transaction(to_address=None),
        transaction(to_address=""),
        transaction(recipient="a"),
    )
    profiles_df = address_profile(df).select(
        "address", "unique_recipients_count", "unique_senders_count"
    )
    assert collect_rows(profiles_df) == [(address("a"), 3, 1)]


def test_features_are_identical_regardless_of_row_order(spark, sample_dir):
    valid_df = filter_valid_rows(read_table(spark, sample_dir, "chain_transactions"))
    reordered_df = valid_df.repartition(7).sortWithinPartitions("gas_price")
    assert_same_rows(
        fraud_features(reordered_df), fraud_features(valid_df), tolerance=0
    )


@pytest.mark.parametrize("window", [1, 10])
def test_trailing_features_match_brute_force(spark, window):
    rng = Random(window)
    pairs = [(rng.choice("aaabc"), rng.choice("abcdef")) for _ in range(150)]
    rows = [
        transaction(n, *pair, rng.randrange(5), timestamp=rng.randrange(90))
        for n, pair in enumerate(pairs)
    ]
    rows += rows[:20]

    def compute_expected(row: dict) -> tuple:
        window_rows = [
            other
            for other in rows
            if 0 <= row["timestamp"] - other["timestamp"] <= window
        ]
        sent = [
            other
            for other in window_rows
            if other["from_address"] == row["from_address"]
        ]
        received = [
            other for other in window_rows if other["to_address"] == row["to_address"]
        ]
        total = sum(other["value"] for other in sent) / ETH
        return (
            *(
                row[name]
                for name in ("hash", "from_address", "to_address", "timestamp")
            ),
            *(
                total,
                len(sent),
                total / len(sent),
                len({other["to_address"] for other in sent}),
            ),
            (row["timestamp"] - min(other["timestamp"] for other in sent)) / 3600,
            *(
                sum(other["value"] for other in received) / ETH,
                len({other["from_address"] for other in received}),
            ),
        )

    assert_same_rows(
        trailing_address_features(table(spark, *rows), window),
        map(compute_expected, rows),
    )


def test_window_includes_start_and_excludes_end(spark):
    sliding = SlidingWindows(length=20, step=10)
    windows_df = sliding.windows(
        sliding.panes(
            table(spark, *(transaction(timestamp=time) for time in (0, 19, 20)))
        )
    )
    counts_df = windows_df.select("window_start", "window_end", "transaction_count")
    assert_same_rows(counts_df, [(-10, 10, 1), (0, 20, 2), (10, 30, 2), (20, 40, 1)])
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(length=25, step=10)
