"""Tests for bucket pruning and shuffle avoidance when joining a batch to stored profiles."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chainsieve import schemas
from chainsieve.jobs.stored_profiles import load_profiles, store_profiles
from chainsieve.operators import profiles
from chainsieve.operators.features import features_from_history
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.session import create_small_df
from chainsieve.sources.bucketed import MAX_BUCKETS, _choose_bucket_count
from chainsieve.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, transaction

BUCKETS = 32


@pytest.fixture
def transactions(spark, sample_dir, output):
    valid_df = filter_valid_rows(read_table(spark, sample_dir, "chain_transactions"))
    store_profiles(valid_df, output, buckets=BUCKETS)
    return valid_df


def test_micro_batch_scans_only_matching_address_buckets(
    spark, transactions, output, as_if_large
):
    rows = transactions.take(3)
    batch_df = create_small_df(spark, rows, schemas.TRANSACTION)
    addresses = {address for row in rows for address in row[1:3]}
    bucket_files = list(Path(output, "addresses").glob("*.parquet"))
    pruned_files = [
        path
        for path in bucket_files
        if addresses.isdisjoint(pq.read_table(path)["address"].to_pylist())
    ]
    assert len(bucket_files) == BUCKETS and len(pruned_files) >= BUCKETS - 6
    for path in pruned_files:
        path.write_text("Deliberately corrupted: opening this file fails the test.")

    history = load_profiles(spark, output)
    features_df = features_from_history(batch_df, history.involving(batch_df))
    assert_same_rows(
        features_df,
        features_from_history(batch_df, profiles.build_history(transactions)),
    )
    assert not re.search(
        r"^\(\d+\) Exchange", get_physical_plan(features_df), re.MULTILINE
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        history.addresses.collect()


def test_large_batch_join_does_not_shuffle_profiles(
    spark, transactions, output, as_if_large, monkeypatch
):
    monkeypatch.setattr(profiles, "MAX_NAMED_ADDRESSES", 10)
    unmatched_rows = [transaction(), transaction(from_address=None, to_address="")]
    batch_df = transactions.union(
        create_small_df(spark, unmatched_rows, schemas.TRANSACTION)
    )
    history = load_profiles(spark, output)
    expected = features_from_history(
        batch_df, profiles.build_history(transactions)
    ).toArrow()
    features_df = features_from_history(batch_df, history)
    # The batch is shuffled to match the profile buckets, once by sender and once by recipient.
    assert re.findall(
        r"hashpartitioning\((\w+)#\d+, 32\)", get_physical_plan(features_df)
    ) == ["from_address", "to_address"]
    assert_same_rows(features_df, expected)
    assert_same_rows(
        features_from_history(batch_df, history.involving(batch_df)), expected
    )


def test_profiles_are_stored_as_plain_parquet_without_catalog_entries(
    spark, transactions, output
):
    assert_same_rows(
        load_profiles(spark.newSession(), output).addresses,
        spark.read.parquet(f"{output}/addresses"),
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(FileExistsError):
        store_profiles(transactions, output)


def test_bucket_count_scales_with_table_size():
    sizes = (0, 5_000, 10**6, 3 * 10**8, 10**12)
    assert [_choose_bucket_count(size, shuffle_partitions=200) for size in sizes] == [
        1,
        5,
        200,
        3_000,
        MAX_BUCKETS,
    ]
