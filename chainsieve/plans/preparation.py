"""Queries that clean, split and scale data for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsieve import schemas
from chainsieve.functions.rules import risk_label
from chainsieve.jobs.feature_files import load_features, save_features
from chainsieve.ml.preparation import Preparation
from chainsieve.operators import cleaning, splitting
from chainsieve.operators.validation import REQUIRED_FEATURES
from chainsieve.sources.tables import read_table
from chainsieve.sources.workspace import new_scratch_folder


def value_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions worth 0.01 to 1000 ETH, excluding dust and very large transfers."""
    return cleaning.filter_value_range(
        read_table(spark, data_dir, "chain_transactions")
    )


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions and count the occurrences of each distinct row."""
    return cleaning.deduplicate(read_table(spark, data_dir, "chain_transactions")).rows


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and infinite feature values with column medians."""
    return cleaning.impute_median(read_table(spark, data_dir, "feature_exports"))


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and deduplicate the feature rows, then drop the identifier columns."""
    return cleaning.preprocess(read_table(spark, data_dir, "feature_exports")).rows


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to a reproducible random split, holding out exactly 20% for testing."""
    return splitting.train_test_split(read_table(spark, data_dir, "feature_exports"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, standardised features with their label. The fitted statistics are saved for reuse."""
    features = read_table(spark, data_dir, "feature_exports")
    path = new_scratch_folder(spark, "preparation")
    Preparation.fit(features).save(spark, path)
    scaled_cols = Preparation.load(spark, path).scaled()
    return features.select(
        "transaction_hash", *scaled_cols, risk_label(col("risk_score")).alias("label")
    )


def feature_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features to compressed CSV and read them back. The round trip is lossless."""
    path = new_scratch_folder(spark, "feature-files")
    save_features(
        read_table(spark, data_dir, "feature_exports"),
        path,
        expected_columns=REQUIRED_FEATURES,
    )
    return load_features(spark, path, schemas.FEATURES, REQUIRED_FEATURES)
