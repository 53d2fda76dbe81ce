"""Tests for custom validation rules, outlier flags, data cleaning and dataset splits."""

import json
import math
import statistics
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, randn

from chainsieve import schemas
from chainsieve.functions.fields import FieldRule
from chainsieve.operators import cleaning, outliers, predictions, summaries, validation
from chainsieve.operators.messages import check_messages
from chainsieve.operators.requests import normalize_requests
from chainsieve.operators.splitting import train_test_split, with_folds
from chainsieve.plans import preparation
from chainsieve.session import create_small_df
from chainsieve.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    request,
    collect_rows,
    transaction,
    values,
)


def test_errors_are_ordered_by_missing_then_type_then_constraint(spark):
    rules = [
        FieldRule("fee", "number", minimum=1, maximum=5),
        FieldRule("count", "integer"),
        FieldRule("code", "string", pattern="[A-Z]{2}"),
        FieldRule("absent", "string"),
    ]
    df = create_small_df(
        spark,
        [(9.0, 1.5, "abc"), (NAN, None, "AB")],
        "fee double, count double, code string",
    )
    assert [
        errors.split("; ")
        for errors in values(validation.validate_rows(df, rules), "errors")
    ] == [
        [
            "Missing required field: absent",
            "Invalid type for count",
            "Invalid value for fee: must be <= 5",
            "Invalid format for code: does not match pattern [A-Z]{2}",
        ],
        [
            "Missing required field: fee",
            "Missing required field: count",
            "Missing required field: absent",
        ],
    ]


def test_row_filters_match_full_validation(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "chain_transactions")
    validated_df = validation.validate_rows(df)
    assert_same_rows(
        validation.filter_valid_rows(df),
        validated_df.filter("is_valid").select(*df.columns),
    )
    assert_same_rows(
        validation.filter_invalid_rows(df),
        validated_df.filter("NOT is_valid").drop("is_valid"),
    )


def test_feature_check_reports_missing_column_and_both_negative_infinity_errors(spark):
    validated_df = validation.check_features(
        create_small_df(spark, [(-INF,)], "a double"), ["a", "b"]
    )
    assert values(validated_df, "errors") == [
        "Feature a is infinite; Missing required feature: b; Feature a outside valid range"
    ]


def test_parses_long_json_numbers_and_preserves_long_strings(spark):
    digits = "1" * 3_000
    call_data = f'0x"{digits}'
    template = json.dumps(transaction(value="?", block_number="?", input=call_data))
    payloads = [
        (template.replace('"?"', number),)
        for number in (digits, f"-{digits}", f"2.{digits}")
    ]
    validated_df = check_messages(create_small_df(spark, payloads, "payload string"))
    assert collect_rows(validated_df.select("value", "errors")) == [
        (INF, ""),
        (
            -INF,
            "Invalid value for value: must be >= 0; Invalid value for block_number: must be >= 0",
        ),
        (float(f"2.{digits}"), "Invalid type for block_number"),
    ]
    assert values(validated_df, "input") == [call_data] * 3


def test_rejected_requests_include_reason(spark):
    rows = [
        request(1),
        request(2, to_address=None, value=NAN),
        request(3, gas_price=9e9),
    ]
    accepted_df, rejected_df = normalize_requests(
        create_small_df(spark, rows, schemas.SCORING_REQUEST)
    )
    assert values(accepted_df, "request_id") == [1]
    assert values(rejected_df, "reason") == [
        "Missing required field: to_address; Invalid value for value: must be finite",
        "Invalid value for gas_price: too large",
    ]


@pytest.mark.parametrize("flag", [outliers.flag_extremes, outliers.flag_outliers])
def test_flags_only_outliers(spark, flag):
    df = create_small_df(
        spark,
        [(value,) for value in (*range(1, 12), NAN, None, 1000, -INF)],
        "x double",
    )
    assert values(flag(df, suffix="_far"), "x_far") == [False] * 13 + [True, True]
    with pytest.raises(ValueError, match="x_far"):
        flag(df.withColumn("x_far", lit("taken")), suffix="_far")


def test_summaries_are_empty_without_columns_of_matching_type(spark):
    assert summaries.numeric_summary(
        create_small_df(spark, [("a",)], "text string")
    ).isEmpty()
    assert summaries.categorical_summary(spark.range(3)).isEmpty()


def test_preprocess_counts_duplicates_and_keeps_rows_with_distinct_hashes(spark):
    df = create_small_df(
        spark,
        [("a", None), ("a", NAN), ("b", 2.0), ("c", 2.0)],
        "transaction_hash string, x double",
    )
    cleaned_df, removed_count = cleaning.preprocess(df)
    assert (collect_rows(cleaned_df), removed_count) == ([(2.0,)] * 3, 1)


def test_extreme_magnitudes_do_not_overflow_statistics_or_outlier_flags(spark):
    base_values = [float(number) for number in range(100)]
    columns = {
        "one": [*base_values, 50.0, 1e200],
        "two": [*base_values, 1.7e308, 1.69e308],
        "opposed": [*[-1.7e308] * 101, 1.7e308],
        "tiny": [*(number * 1e-250 for number in base_values), 0.0, 1e-240],
    }
    df = create_small_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    flagged = outliers.flag_extremes(df).toArrow()
    assert [sum(flagged[f"{name}_extreme"].to_pylist()) for name in columns] == [
        1,
        2,
        1,
        1,
    ]
    for row in summaries.numeric_summary(df).collect():
        expected = statistics.mean(columns[row.column_name]), statistics.stdev(
            columns[row.column_name]
        )
        assert (row.mean, row.std) == pytest.approx(expected, rel=1e-9, abs=0)


def test_ten_thousand_rows_are_preprocessed_within_ten_seconds(spark):
    df = spark.range(10_000).select(
        *(randn(seed).alias(f"feature_{seed}") for seed in range(4))
    )
    cleaning.preprocess(df.limit(100))
    start_time = time.monotonic()
    assert cleaning.preprocess(df).rows.count() == 10_000
    assert time.monotonic() - start_time < 10


@pytest.mark.parametrize(
    ("size", "share", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (101, 0.5, 51), (9, 0, 0)],
)
def test_split_sizes_are_exact(spark, size, share, held_out):
    split_labels = values(
        train_test_split(spark.range(size).select((col("id") % 4).alias("x")), share),
        "split",
    )
    assert (len(split_labels), split_labels.count("test")) == (size, held_out)


def test_split_preserves_rows_and_depends_on_seed_not_partitioning(spark, awkward_dir):
    features_df = read_table(spark, awkward_dir, "feature_exports")
    split_df = preparation.train_test_split(spark, awkward_dir)
    assert_same_rows(split_df.drop("split"), features_df, tolerance=0)
    assert values(split_df, "split").count("test") == math.ceil(features_df.count() / 5)
    assert_same_rows(
        train_test_split(features_df.repartition(5)), split_df, tolerance=0
    )
    assert not train_test_split(features_df, seed=7).exceptAll(split_df).isEmpty()


def test_split_distinguishes_rows_by_null_position(spark):
    df = create_small_df(spark, [(1, None), (None, 1)], "a int, b int")
    assert sorted(values(train_test_split(df, 0.5), "split")) == ["test", "train"]


def test_folds_are_balanced_and_independent_of_row_order(spark):
    rows = with_folds(spark.range(5_003)).collect()
    assert sorted(Counter(fold for _, fold in rows).values()) == [
        1_000,
        1_000,
        1_001,
        1_001,
        1_001,
    ]
    assert all(
        150 < count < 250
        for count in Counter(fold for row_id, fold in rows if row_id < 1_000).values()
    )


def test_prediction_queries_support_newest_first_and_reject_unknown_filters(
    spark, sample_dir
):
    log_df = read_table(spark, sample_dir, "prediction_log")
    timestamps = sorted(values(predictions.search(log_df), "timestamp"), reverse=True)
    assert (
        values(predictions.value_series(log_df, 3, newest=True), "timestamp")
        == timestamps[:3]
    )
    with pytest.raises(ValueError, match="Severe"):
        predictions.search(log_df, level="Severe")
