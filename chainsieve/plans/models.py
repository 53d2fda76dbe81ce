"""Queries that train, inspect, tune and apply fraud models."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.jobs.first_model import build_first_model
from chainsieve.jobs.scoring import score_requests
from chainsieve.jobs.stored_profiles import load_profiles, store_profiles
from chainsieve.ml import inspection, tuning
from chainsieve.ml.model import FraudModel, fit_model
from chainsieve.ml.training import (
    TrainingResult,
    train,
    train_on_outcomes,
    with_known_labels,
)
from chainsieve.operators.features import fraud_features
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.session import create_small_df
from chainsieve.sources.tables import read_table
from chainsieve.sources.workspace import new_scratch_folder

_VERDICT = (
    "transaction_hash",
    "risk_score",
    "prediction",
    "is_fraud",
    "confidence",
    "model_version",
)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest (the default classifier) and return its train and test predictions."""
    return _predict_train_and_test(train(_features(spark, data_dir), "random_forest"))


def svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an RBF-kernel SVM and return its margins and calibrated predictions for the train and test sets."""
    return _predict_train_and_test(train(_features(spark, data_dir), "svm"), "margin")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on all rows and return its coefficients.

    The result is empty if there are fewer than two classes.
    """
    labelled_df = with_known_labels(_features(spark, data_dir))
    if labelled_df.select("label").distinct().count() < 2:
        return create_small_df(
            spark, [], "term string, coefficient double, objective double"
        )
    return inspection.coefficients(
        fit_model(labelled_df, "logistic_regression"), labelled_df
    )


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each feature row and flag the top 10%. No labels are required."""
    features = _features(spark, data_dir)
    scored_df = fit_model(features, "isolation_forest").predict(features)
    return scored_df.select("transaction_hash", "anomaly_score", "prediction")


def synthetic_label_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default classifier on outlier-derived labels instead of risk scores and return its predictions."""
    return _predict_train_and_test(
        train(_features(spark, data_dir).drop("risk_score")), "anomaly_score"
    )


def confirmed_label_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default classifier on raw transactions labelled with reviewed outcomes and return its predictions."""
    transactions, prediction_log = (
        read_table(spark, data_dir, name)
        for name in ("chain_transactions", "prediction_log")
    )
    return _predict_train_and_test(train_on_outcomes(transactions, prediction_log))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and rank its features by importance."""
    return inspection.feature_importance(spark, train(_features(spark, data_dir)).model)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forests with maximum depths of 5 and 10 using five-fold cross-validation."""
    return tuning.cross_validate(_features(spark, data_dir), {"max_depth": [5, 10]})


def predict_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid historical transaction with a saved and reloaded model."""
    model = FraudModel.load(spark, save_default_model(spark, data_dir))
    features = fraud_features(
        filter_valid_rows(read_table(spark, data_dir, "chain_transactions"))
    )
    return model.predict(features).select(*_VERDICT)


def batch_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved model to score every request that can be converted to a transaction."""
    requests = read_table(spark, data_dir, "scoring_requests")
    result = score_requests(
        requests,
        save_default_model(spark, data_dir),
        new_scratch_folder(spark, "scoring"),
    )
    return result.predictions.select("request_id", *_VERDICT)


def request_scoring_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with a saved model, using stored profiles for the same historical context as in training."""
    profiles_path = new_scratch_folder(spark, "profiles")
    output_path = new_scratch_folder(spark, "scoring")
    store_profiles(read_table(spark, data_dir, "chain_transactions"), profiles_path)
    requests = read_table(spark, data_dir, "scoring_requests")
    result = score_requests(
        requests,
        save_default_model(spark, data_dir),
        output_path,
        load_profiles(spark, profiles_path),
    )
    return result.predictions.select("request_id", *_VERDICT)


def blocks_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial model on the last 24 hours of ingested blocks and return predictions for all rows in the run."""
    blocks, registry = (
        read_table(spark, data_dir, name) for name in ("chain_blocks", "model_registry")
    )
    result = build_first_model(
        blocks, new_scratch_folder(spark, "first-model"), registry=registry
    )
    feature_cols = (
        "transaction_amount",
        "gas_price",
        "gas_used",
        "block_time",
        "risk_score",
    )
    return result.predictions.select(
        *feature_cols, "split", "label", "prediction", "confidence", "model_version"
    )


def save_default_model(spark: SparkSession, data_dir: str) -> str:
    """Train the default classifier on the exported features, save it, and return its path."""
    path = new_scratch_folder(spark, "model")
    train(_features(spark, data_dir)).model.save(spark, path)
    return path


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_exports")


def _predict_train_and_test(
    training_result: TrainingResult, *extra_cols: str
) -> DataFrame:
    predictions = training_result.model.predict(training_result.rows)
    return predictions.select(
        "transaction_hash", "split", "label", "prediction", "confidence", *extra_cols
    )
