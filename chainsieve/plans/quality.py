"""Data quality queries that validate and profile feeds and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chainsieve import schemas
from chainsieve.functions.fields import BLOCK_RULES
from chainsieve.jobs.collection import validate_and_write_transactions
from chainsieve.operators import drift, outliers, summaries, validation
from chainsieve.operators.blocks import extract_block_transactions
from chainsieve.operators.enrichment import with_balances
from chainsieve.operators.messages import check_messages
from chainsieve.sources.tables import read_table, table_path
from chainsieve.sources.workspace import new_scratch_folder

# 2025-02-01 00:00:00 UTC
CURRENT_PERIOD_START = 1_738_368_000


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with their validation errors, read back from the valid and quarantine tables."""
    transactions = read_table(spark, data_dir, "chain_transactions")
    valid_df, quarantined_df = validate_and_write_transactions(
        transactions, new_scratch_folder(spark, "screened")
    )
    return validation.with_validation_result(
        valid_df.withColumn("errors", lit("")).unionByName(quarantined_df),
        col("errors"),
    )


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in ingested blocks that the collection job quarantines, with their errors."""
    return validation.filter_invalid_rows(
        extract_block_transactions(read_table(spark, data_dir, "chain_blocks"))
    )


def validate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block header with its validation errors."""
    headers = read_table(spark, data_dir, "chain_blocks").select(
        *schemas.BLOCK_HEADER.names
    )
    return validation.validate_rows(headers, BLOCK_RULES)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw JSON transactions and deduplicate the results for redelivered messages."""
    validated_df = check_messages(read_table(spark, data_dir, "tx_messages"))
    return validated_df.select("message_id", "is_valid", "errors").distinct()


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich feature rows with address balances and check that required features are present and in range."""
    features = read_table(spark, data_dir, "feature_exports")
    features_with_frequency = features.withColumn(
        "transaction_frequency", col("network_transaction_frequency")
    )
    validated_df = validation.check_features(
        with_balances(
            features_with_frequency, read_table(spark, data_dir, "balance_snapshots")
        )
    )
    return validated_df.select(
        "transaction_hash", "sender_balance", "receiver_balance", "is_valid", "errors"
    )


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, missing values, infinite values and duplicate rows in the feature table."""
    return summaries.table_findings(
        _read_features_with_inferred_schema(spark, data_dir),
        validation.REQUIRED_FEATURES,
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions, blocks and messages that pass validation."""
    return validation.validation_report(_validate_feeds(spark, data_dir))


def validation_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each validation error per feed."""
    return validation.count_errors(_validate_feeds(spark, data_dir))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values in each feature row that are more than three standard deviations from the column mean."""
    features = read_table(spark, data_dir, "feature_exports")
    return _select_flag_columns(outliers.flag_extremes(features), features)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values in each feature row that fall outside the column's interquartile range (IQR) fences."""
    features = read_table(spark, data_dir, "feature_exports")
    return _select_flag_columns(outliers.flag_outliers(features), features)


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers per feature using approximate quartiles."""
    return outliers.approx_outlier_counts(
        read_table(spark, data_dir, "feature_exports")
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feature table's shape, column types and missing values."""
    return summaries.table_overview(
        _read_features_with_inferred_schema(spark, data_dir)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact median of each numeric feature."""
    return summaries.numeric_summary(read_table(spark, data_dir, "feature_exports"))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and approximate quartiles of each numeric feature in a single pass."""
    return summaries.approx_numeric_summary(
        read_table(spark, data_dir, "feature_exports")
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct count and mode of each string column in the transactions table."""
    return summaries.categorical_summary(
        read_table(spark, data_dir, "chain_transactions")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, current_from: float = CURRENT_PERIOD_START
) -> DataFrame:
    """Measure the drift of each model feature since ``current_from`` (epoch seconds)."""
    return drift.feature_drift(
        read_table(spark, data_dir, "feature_exports"), current_from
    )


def _validate_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "transactions": validation.validate_rows(
            read_table(spark, data_dir, "chain_transactions")
        ),
        "blocks": validate_blocks(spark, data_dir),
        "messages": validate_messages(spark, data_dir),
    }


def _read_features_with_inferred_schema(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read the feature table with an inferred schema, since an explicit one would hide missing and extra columns."""
    return spark.read.parquet(table_path(data_dir, "feature_exports"))


def _select_flag_columns(flagged_df: DataFrame, features: DataFrame) -> DataFrame:
    return flagged_df.select(
        "transaction_hash", *flagged_df.columns[len(features.columns) :]
    )
