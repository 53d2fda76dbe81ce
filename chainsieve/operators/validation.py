"""Row-level validation of transactions, blocks and features, with summary reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    split,
    when,
    zeroifnull,
)

from chainsieve.functions.fields import (
    ERROR_SEPARATOR,
    TRANSACTION_RULES,
    Field,
    FieldRule,
    join_error_messages,
    passes,
    resolve_field,
)
from chainsieve.functions.numeric import is_infinite, share
from chainsieve.session import create_small_df

# Features a row must have before it can be used as model input.
REQUIRED_FEATURES = (
    "transaction_amount",
    "gas_price",
    "gas_used",
    "block_time",
    "sender_balance",
    "receiver_balance",
    "transaction_frequency",
)


def with_validation_result(df: DataFrame, errors: Column) -> DataFrame:
    """Add ``is_valid`` and ``errors`` (the concatenated error messages, empty for a valid row)."""
    other_columns = [name for name in df.columns if name not in ("is_valid", "errors")]
    return df.withColumn("errors", errors).select(
        *other_columns, (col("errors") == "").alias("is_valid"), "errors"
    )


def validate_rows(
    df: DataFrame, rules: Sequence[FieldRule] = TRANSACTION_RULES
) -> DataFrame:
    """Validate each row against ``rules``, adding ``is_valid`` and ``errors``."""
    return with_validation_result(df, join_error_messages(_fields(df, rules)))


def filter_valid_rows(
    df: DataFrame, rules: Sequence[FieldRule] = TRANSACTION_RULES
) -> DataFrame:
    """Return the rows that pass validation, unchanged."""
    return df.filter(passes(_fields(df, rules)))


def filter_invalid_rows(
    df: DataFrame, rules: Sequence[FieldRule] = TRANSACTION_RULES
) -> DataFrame:
    """Return the rows that fail validation, with an ``errors`` column."""
    fields = _fields(df, rules)
    return df.filter(~passes(fields)).withColumn("errors", join_error_messages(fields))


def check_features(
    features: DataFrame, required: Sequence[str] = REQUIRED_FEATURES
) -> DataFrame:
    """Check that the required features are present, finite and non-negative, adding ``is_valid`` and ``errors``."""
    value_errors, range_errors = [], []
    for name in required:
        if name not in features.columns:
            value_errors.append(lit(f"Missing required feature: {name}"))
            continue
        value = col(name).cast("double")
        value_errors.append(
            when(value.isNull(), f"Feature {name} is None")
            .when(isnan(value), f"Feature {name} is NaN")
            .when(is_infinite(value), f"Feature {name} is infinite")
        )
        range_errors.append(when(value < 0, f"Feature {name} outside valid range"))
    return with_validation_result(
        features, concat_ws(ERROR_SEPARATOR, *value_errors, *range_errors)
    )


def validation_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Report the pass, fail and error counts for each validated dataset."""
    row_count = col("rows")
    messages = col("messages")
    # Exploding repeats the row count for every message, so sum only the first to avoid double counting.
    is_first_message = zeroifnull("place") == 0
    totals = (
        _count_validation_results(datasets)
        .select(
            "dataset", row_count, posexplode_outer(messages).alias("place", "error")
        )
        .groupBy("dataset")
        .agg(
            F.sum(when(is_first_message, row_count)).alias("total_validations"),
            F.sum(when(isnull("error"), row_count)).alias("passed_validations"),
            F.sum(when(col("place") == 0, row_count)).alias("failed_validations"),
            F.sum(when(isnotnull("error"), row_count)).alias("total_errors"),
            count_distinct("error").alias("unique_errors"),
        )
    )
    dataset_names = create_small_df(
        totals.sparkSession, [(name,) for name in datasets], "dataset string"
    )
    return (
        dataset_names.join(totals, "dataset", "left")
        .fillna(0)
        .select(
            "dataset",
            "total_validations",
            "passed_validations",
            "failed_validations",
            share(col("passed_validations"), col("total_validations")).alias(
                "success_rate"
            ),
            "total_errors",
            "unique_errors",
        )
    )


def count_errors(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with each error message in each validated dataset."""
    return (
        _count_validation_results(datasets)
        .select("dataset", "rows", explode_outer("messages").alias("error"))
        .filter(isnotnull("error"))
        .groupBy("dataset", "error")
        .agg(F.sum("rows").alias("occurrences"))
    )


def _fields(df: DataFrame, rules: Sequence[FieldRule]) -> dict[FieldRule, Field]:
    return {rule: resolve_field(df.schema, rule) for rule in rules}


def _count_validation_results(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by dataset and combination of errors. Aggregating first leaves fewer strings to split."""
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), "errors") for name, df in datasets.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("dataset", "errors")
        .agg(count("*").alias("rows"))
    )
    return counts.select(
        "dataset",
        "rows",
        array_remove(split("errors", ERROR_SEPARATOR), "").alias("messages"),
    )
