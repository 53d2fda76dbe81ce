"""Model training with a train/test split, using labels from rules, outlier detection or reviewed outcomes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from chainsieve.functions.rules import risk_label
from chainsieve.ml.isolation_forest import IsolationForest
from chainsieve.ml.model import (
    DEFAULT_ALGORITHM,
    FraudModel,
    resolve_algorithm,
    fit_model,
)
from chainsieve.ml.preparation import get_input_columns
from chainsieve.ml.stages import Algorithm
from chainsieve.operators.lookups import salted_left_join
from chainsieve.operators.risk import features_with_outcomes
from chainsieve.operators.splitting import (
    SEED,
    TEST_SHARE,
    train_test_split,
    with_random_key,
)
from chainsieve.sources.workspace import materialize


class TrainingResult(NamedTuple):
    """A model and all rows with their ``split`` and ``label``. The model is fitted on the ``train`` split only."""

    model: FraudModel
    rows: DataFrame


def with_known_labels(features: DataFrame) -> DataFrame:
    """Add a ``label`` column derived from the risk score, unless one already exists.

    Labels derived from the risk score train a model to imitate the rules rather than to detect actual fraud.
    """
    return (
        features
        if "label" in features.columns
        else features.withColumn("label", risk_label(col("risk_score")))
    )


def with_outlier_labels(
    df: DataFrame, train_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add ``anomaly_score`` and ``label`` (1 for outliers), using an isolation forest fitted on ``train_df``."""
    scored_df = fit_model(train_df, IsolationForest(), seed=seed).predict(df)
    return scored_df.select(
        *df.columns, "anomaly_score", col("prediction").alias("label")
    )


def train(
    features: DataFrame,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    input_cols: Sequence[str] | None = None,
) -> TrainingResult:
    """Split and label the data, then fit a model. Without ``label`` or ``risk_score``, outliers are labelled as fraud."""
    algorithm = resolve_algorithm(algorithm)
    input_cols = get_input_columns(features) if input_cols is None else input_cols
    split_df = train_test_split(with_random_key(features, seed), test_fraction, seed)
    if {"label", "risk_score"} & set(features.columns):
        split_df = with_known_labels(split_df)
    else:
        split_df = materialize(
            with_outlier_labels(split_df, _filter_train_split(split_df), seed)
        )
    return TrainingResult(
        fit_model(_filter_train_split(split_df), algorithm, input_cols, seed), split_df
    )


def train_on_outcomes(
    transactions: DataFrame,
    prediction_log: DataFrame,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> TrainingResult:
    """Fit a model on the reviewed outcomes in a prediction log, with features from all valid transactions.

    The split is by transaction hash, so duplicates of a test transaction cannot leak into the training set.
    """
    algorithm = resolve_algorithm(algorithm)
    reviewed_df = materialize(
        features_with_outcomes(transactions, prediction_log).filter(isnotnull("label"))
    )
    hash_splits_df = train_test_split(
        reviewed_df.select("transaction_hash").distinct(),
        test_fraction,
        seed,
        distinct=True,
    )
    split_df = salted_left_join(reviewed_df, hash_splits_df, ["transaction_hash"])
    return TrainingResult(
        fit_model(_filter_train_split(split_df), algorithm, seed=seed), split_df
    )


def _filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")
