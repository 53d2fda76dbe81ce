"""Tests for correctness and partition balance under data skew from a hot key or a heavily duplicated row."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from chainsieve.operators import lookups, splitting
from chainsieve.plans import (
    collection,
    collection_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    run_sql,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the salting thresholds so that a key with only a few rows counts as a hot key."""
    monkeypatch.setattr(lookups, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(lookups, "MIN_PIECES", 1)
    monkeypatch.setattr(lookups, "SAMPLE_FRACTION", 0.5)


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        values(df.withColumn("partition", spark_partition_id()), "partition")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    "busy_key", [7, -1, None], ids=["matched", "unmatched", "null"]
)
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, busy_key):
    join_key = when(col("id") % 3 == 0, col("id")).otherwise(busy_key)
    skewed_df = spark.range(6_000, numPartitions=60).select(join_key.alias("k"))
    lookup_df = spark.range(3_000).selectExpr(
        "CAST(id AS INT) AS k", "id * 2 AS doubled"
    )
    unsalted_df = skewed_df.join(lookup_df, "k", "left")
    salted_df = lookups.salted_left_join(skewed_df, lookup_df, ["k"])
    assert_same_rows(salted_df, unsalted_df)
    assert largest_partition_share(unsalted_df) > 0.66
    assert largest_partition_share(salted_df) < 0.25


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 10)
    for size, is_broadcast in ((10, True), (11, False)):
        joined_df = lookups.join_small_lookup(
            spark.range(20), spark.range(size).withColumn("found", lit(1)), ["id"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert Counter(values(joined_df, "found")) == {1: size, None: 20 - size}


def test_duplicate_rows_are_distributed_and_split_proportionally(spark, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_PER_CHUNK", 70)
    split_df = splitting.train_test_split(
        spark.range(9_000).selectExpr("IF(id < 6000, -1, id) AS x")
    )
    assert largest_partition_share(split_df) < 0.25
    split_counts = Counter(
        (x == -1, split_label) for x, split_label in split_df.collect()
    )
    assert split_counts[True, "test"] + split_counts[False, "test"] == 1_800
    assert split_counts[True, "test"] + split_counts[True, "train"] == 6_000
    assert 0.17 < split_counts[False, "test"] / 3_000 < 0.23


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.fraud_features, features_sql.FRAUD_FEATURES),
        (features.trailing_address_features, features_sql.TRAILING_ADDRESS_FEATURES),
        (
            features.request_features_with_history,
            features_sql.REQUEST_FEATURES_WITH_HISTORY,
        ),
        (collection.account_balances, collection_sql.ACCOUNT_BALANCES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_salting_preserves_query_results(spark, awkward_dir, query, sql):
    result_df = query(spark, awkward_dir)
    assert "_salt" in get_physical_plan(result_df)
    assert_same_table(result_df.toArrow(), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (collection.missing_blocks, collection_sql.MISSING_BLOCKS),
        (monitoring.roc_auc, monitoring_sql.ROC_AUC),
        (monitoring.model_comparison, monitoring_sql.MODEL_COMPARISON),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_range_partitioning_preserves_query_results(spark, sample_dir, query, sql):
    assert_same_table(query(spark, sample_dir).toArrow(), run_sql(sql, sample_dir))
