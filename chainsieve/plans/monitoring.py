"""Queries over the prediction log and the model registry: model quality, alerts and dashboard views."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators import evaluation, predictions, registry, summaries
from chainsieve.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and fraud rates of logged predictions against reviewed outcomes."""
    return evaluation.classification_metrics(
        _read_reviewed_predictions(spark, data_dir)
    ).select("samples", *evaluation.RATE_METRICS)


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy, precision, recall, F1 and fraud rates of reviewed predictions."""
    reviewed_df = _read_reviewed_predictions(spark, data_dir).withColumn(
        "day", predictions.log_day()
    )
    return evaluation.classification_metrics(reviewed_df, ["day"]).select(
        "day", "samples", *evaluation.RATE_METRICS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of logged scores against reviewed outcomes."""
    metrics = evaluation.metrics_with_auc(_read_reviewed_predictions(spark, data_dir))
    return metrics.selectExpr("positives", "samples - positives AS negatives", "auc")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed predictions by true and predicted class, with per-class precision and recall."""
    return evaluation.confusion_matrix(_read_reviewed_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions on their production metrics and validation results."""
    return registry.compare_models(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "model_registry"),
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for the latest model in the registry."""
    return registry.get_latest_model_info(read_table(spark, data_dir, "model_registry"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for days when the predicted fraud rate is too high or accuracy is too low."""
    return predictions.threshold_alerts(_read_prediction_log(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily dashboard KPIs and their day-over-day changes."""
    return predictions.daily_overview(_read_prediction_log(spark, data_dir))


def prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and flagged prediction counts and the request rate per minute."""
    return predictions.prediction_totals(_read_prediction_log(spark, data_dir))


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged score as low, medium or high risk and add a fraud flag."""
    return predictions.with_risk_classification(
        _read_prediction_log(spark, data_dir).select(
            "log_id", "transaction_hash", "fraud_score"
        )
    )


def audit_filter(
    spark: SparkSession,
    data_dir: str,
    level: str = "Medium",
    status: str = "Fraudulent",
) -> DataFrame:
    """Filter the full prediction log by risk level and fraud status."""
    return predictions.search(_read_prediction_log(spark, data_dir), level, status)


def audit_page(
    spark: SparkSession,
    data_dir: str,
    level: str = "Low",
    status: str = predictions.ALL,
) -> DataFrame:
    """Filter the 50 latest predictions and return one page of results."""
    return predictions.get_latest_page(
        _read_prediction_log(spark, data_dir), level, status
    )


def value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 points of the transaction value time series."""
    return predictions.value_series(_read_prediction_log(spark, data_dir))


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions flagged as fraud."""
    return predictions.fraud_alerts(_read_prediction_log(spark, data_dir))


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest scored transactions with their risk levels."""
    return predictions.live_feed(_read_prediction_log(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of gas price and transaction value over all logged predictions."""
    return summaries.histogram(
        _read_prediction_log(spark, data_dir), ["gas_price", "value_eth"]
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_reviewed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.get_reviewed_predictions(_read_prediction_log(spark, data_dir))
