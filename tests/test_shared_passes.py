"""Tests that reports and features reuse intermediate results to avoid extra scans without changing their output."""

import uuid

import pytest
from pyspark.sql.functions import col, lit

from chainsieve import schemas
from chainsieve.jobs.feature_files import build_table_report
from chainsieve.operators.features import build_features_and_metadata, fraud_features
from chainsieve.operators.summaries import (
    categorical_summary,
    numeric_summary,
    table_findings,
)
from chainsieve.operators.validation import REQUIRED_FEATURES
from chainsieve.session import create_small_df
from chainsieve.sources.tables import write_parquet
from tests.support import NAN, assert_same_rows, transaction


def count_input_records(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = spark._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_uniform_validation_results_need_no_extra_scan(spark, output):
    feature_columns = (lit(1.0).alias(name) for name in REQUIRED_FEATURES)
    df = write_parquet(
        spark.range(1_000).select(col("id").cast("string"), *feature_columns), output
    )
    steps = (table_findings, numeric_summary, categorical_summary)
    baseline_count = count_input_records(
        spark, lambda: [step(df).collect() for step in steps]
    )
    assert (
        0
        < count_input_records(spark, lambda: build_table_report(df, "table"))
        < baseline_count + 1_000
    )


@pytest.mark.parametrize(
    ("text_column", "rows", "faults"),
    [
        ("note", [], {}),
        ("note", [("a", 1.0), ("a", 1.0), ("", 2.0), (None, 0.0)], {}),
        ("note", [(None, None)] * 2, {"is None": 2}),
        (
            "note",
            [("a", 1.0), ("b", NAN), ("b", NAN), (None, None)],
            {"is NaN": 2, "is None": 1},
        ),
        ("errors", [("a", -1.0), ("b", -1.0)], {"outside valid range": 2}),
    ],
)
def test_report_counts_all_warnings_and_summarises_only_input_text_columns(
    spark, text_column, rows, faults
):
    other_features = {
        name: lit(1.0) for name in REQUIRED_FEATURES if name != "gas_price"
    }
    df = create_small_df(
        spark, rows, f"{text_column} string, gas_price double"
    ).withColumns(other_features)
    report = build_table_report(df, "table")
    assert report["row_count"] == len(rows)
    assert report["feature_warnings"] == {
        f"Feature gas_price {warning}": count for warning, count in faults.items()
    }
    assert_same_rows(
        [tuple(summary.values()) for summary in report["text_summary"]],
        categorical_summary(df),
    )


def test_network_statistics_are_computed_once(spark, output):
    row_count = 500
    rows = [
        transaction(i, from_address=f"s{i}", to_address=f"r{i}")
        for i in range(row_count)
    ]
    df = write_parquet(create_small_df(spark, rows, schemas.TRANSACTION), output)
    # Transactions are scanned once for profiles and once for totals. Counting profiles reads 2 * row_count more rows.
    assert (
        0
        < count_input_records(spark, lambda: build_features_and_metadata(df))
        < 5 * row_count
    )


def test_network_statistics_include_edge_case_and_duplicate_transactions(spark):
    rows = [
        transaction(1),
        transaction(1),
        transaction(2, from_address=None, to_address="", input="0x00"),
    ]
    rows += [
        transaction(3, value=None, gas_price=None, hash=None),
        transaction(4, "c", value=10**30),
    ]
    df = create_small_df(spark, rows, schemas.TRANSACTION)
    assert_same_rows(
        build_features_and_metadata(df)[0], fraud_features(df), tolerance=0
    )
