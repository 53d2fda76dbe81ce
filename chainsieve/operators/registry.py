"""Queries over the model registry, a table with one row per training run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_join, array_size, col, desc, lag

from chainsieve.operators.evaluation import RATE_METRICS, metrics_with_auc
from chainsieve.operators.predictions import get_reviewed_predictions

NO_VERSION = "none"

_VERSION_ORDER = ("training_date", "version")


def get_latest_model_info(registry_df: DataFrame) -> DataFrame:
    """Return the latest model with its features and training metrics, or no rows if the registry is empty."""
    latest_df = registry_df.orderBy(*map(desc, _VERSION_ORDER)).limit(1)
    return latest_df.select(
        "version",
        "algorithm",
        "training_date",
        array_size("feature_names").alias("feature_count"),
        array_join("feature_names", ",").alias("feature_names"),
        "train_metrics.*",
    )


def with_previous_version(registry_df: DataFrame) -> DataFrame:
    """Add ``old_version``, the version of the previously trained model.

    An unpartitioned window is safe here because the registry does not grow with data volume.
    """
    return registry_df.withColumn(
        "old_version",
        lag("version", default=NO_VERSION).over(Window.orderBy(*_VERSION_ORDER)),
    )


def compare_models(log_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute each model version's metrics on reviewed predictions, alongside its validation F1 score."""
    reviewed_df = get_reviewed_predictions(log_df).fillna({"model_version": "unknown"})
    models_df = registry_df.select(
        col("version").alias("model_version"),
        "algorithm",
        col("validation_metrics.f1_score").alias("validation_f1"),
    )
    comparison_df = metrics_with_auc(reviewed_df, ["model_version"]).join(
        models_df, "model_version", "left"
    )
    return comparison_df.select(
        "model_version", "algorithm", "samples", *RATE_METRICS, "auc", "validation_f1"
    )
