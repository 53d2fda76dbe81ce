"""Test that balance enrichment gives the same results with broadcast and shuffle joins."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, sha2, when

from chainsieve import schemas
from chainsieve.operators import enrichment
from chainsieve.session import create_small_df
from tests.support import assert_same_rows
from tests.test_compact_shuffles import shuffled_bytes

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = "hash string, from_address string, to_address string"
MAX_WEI = 10**38 - 1


@pytest.fixture
def snapshots(spark):
    balances = [
        ("a", 1, 1),
        ("a", MAX_WEI, 2),
        ("a", MAX_WEI, 2),
        ("A", 3, 1),
        ("", 4, 1),
        ("z", 5, 1),
        (None, 6, 1),
    ]
    balances += [("failed", 7, 1), ("failed", None, 2)]
    records = [
        {
            "address": address,
            "balance": wei and Decimal(wei),
            "fetched_at": datetime(2025, 1, day),
        }
        for address, wei, day in balances
    ]
    return create_small_df(spark, records, schemas.BALANCE_SNAPSHOT)


@pytest.mark.parametrize("broadcast", [0, 3, 5, 100])
def test_enriches_edge_case_and_duplicate_rows_with_any_join_strategy(
    spark, monkeypatch, snapshots, broadcast
):
    monkeypatch.setattr(enrichment, "ADDRESS_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(enrichment, "MAX_FREQUENT_ADDRESSES", broadcast)
    expected_balances = {
        "a": MAX_WEI,
        "A": 3,
        "": 4,
        "z": 5,
        "a ": 0,
        "failed": 0,
        "unknown": 0,
        None: 0,
    }
    rows = list(product(["h", "h", None], expected_balances, expected_balances))
    result_df = enrichment.with_balances(create_small_df(spark, rows, ROWS), snapshots)
    assert result_df.dtypes[3:] == [
        ("sender_balance", "decimal(38,0)"),
        ("receiver_balance", "decimal(38,0)"),
    ]
    assert_same_rows(
        result_df,
        [(*row, expected_balances[row[1]], expected_balances[row[2]]) for row in rows],
    )


def test_handles_empty_transactions_or_snapshots(spark, snapshots):
    df = create_small_df(spark, [("h", "a", "z")] * 200, ROWS)
    assert enrichment.with_balances(df.limit(0), snapshots).isEmpty()
    assert_same_rows(
        enrichment.with_balances(df, snapshots.limit(0)), [("h", "a", "z", 0, 0)] * 200
    )


def test_frequent_address_lookup_avoids_shuffle(spark, snapshots):
    # The hashes are synthetic test data.
    row_count = 6_000
    id_str = col("id").cast("string")
    sender, recipient = (
        when(col("id") % 4 == remainder, id_str).otherwise("a") for remainder in (0, 1)
    )
    df = (
        spark.range(row_count)
        .select(sha2(id_str, 512), sender, recipient)
        .toDF("hash", "from_address", "to_address")
    )
    bytes_before = shuffled_bytes(spark)
    assert len(enrichment.with_balances(df, snapshots).collect()) == row_count
    assert 0 < shuffled_bytes(spark) - bytes_before < row_count * 128
