"""Queries over the prediction log: risk classification, feeds and pages, totals and daily metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    substring,
    timestamp_diff,
    when,
    zeroifnull,
)

from chainsieve.functions import rules
from chainsieve.functions.numeric import ratio
from chainsieve.functions.times import hour_start
from chainsieve.operators.ranking import get_top_n

ALL = "All"
# Score range for each filter option, as (exclusive lower bound, inclusive upper bound).
RISK_LEVELS = {
    "Low": (-1, rules.MEDIUM_RISK_THRESHOLD),
    "Medium": (rules.MEDIUM_RISK_THRESHOLD, rules.HIGH_RISK_THRESHOLD),
    "High": (rules.HIGH_RISK_THRESHOLD, 1),
}
FRAUD_STATUSES = {
    "Legitimate": (-1, rules.FRAUD_THRESHOLD),
    "Fraudulent": (rules.FRAUD_THRESHOLD, 1),
}
HASH_PREFIX_LENGTH = 20

MAX_FRAUD_RATE = 0.05
MIN_ACCURACY = 0.85

_TIME_ORDER = ("timestamp", "transaction_hash", "log_id")
_PAGE_COLUMNS = (
    "log_id",
    "timestamp",
    "transaction_hash",
    "value_eth",
    "fraud_score",
    "risk_level",
    "is_fraud",
)


def with_risk_classification(df: DataFrame) -> DataFrame:
    """Add ``risk_level`` and ``is_fraud`` columns derived from ``fraud_score``."""
    score = col("fraud_score")
    return df.withColumns(
        {"risk_level": rules.risk_level(score), "is_fraud": rules.is_fraud(score)}
    )


def get_scored_predictions(log_df: DataFrame) -> DataFrame:
    """The graded log rows that have a score between 0 and 1."""
    return with_risk_classification(
        log_df.filter(rules.is_valid_score(col("fraud_score")))
    )


def get_reviewed_predictions(log_df: DataFrame) -> DataFrame:
    """Return scored rows with a known label, adding the model output columns ``prediction`` and ``confidence``."""
    reviewed_df = get_scored_predictions(log_df).filter(col("label").isin(0, 1))
    return reviewed_df.withColumns(
        {"prediction": col("is_fraud").cast("int"), "confidence": col("fraud_score")}
    )


def get_reviewed_labels(log_df: DataFrame) -> DataFrame:
    """Return one ``label`` per reviewed transaction. Conflicting labels resolve to fraud."""
    return (
        log_df.filter(col("label").isin(0, 1))
        .groupBy("transaction_hash")
        .agg(F.max("label").alias("label"))
    )


def log_day() -> Column:
    return col("timestamp").cast("date").alias("day")


def search(log_df: DataFrame, level: str = ALL, status: str = ALL) -> DataFrame:
    """Filter scored predictions by risk level and fraud status. ``All`` disables a filter."""
    return (
        get_scored_predictions(log_df)
        .filter(_build_score_filter(level, status))
        .select(*_PAGE_COLUMNS)
    )


def get_latest_page(
    log_df: DataFrame,
    level: str = ALL,
    status: str = ALL,
    lookback: int = 50,
    limit: int = 20,
) -> DataFrame:
    """Return the first ``limit`` matches in the latest ``lookback`` predictions. Older rows never pad a short page."""
    matched_df = _get_latest_rows(get_scored_predictions(log_df), lookback).filter(
        _build_score_filter(level, status)
    )
    return get_top_n(matched_df, _time_sort_keys(), limit).select(
        "position", *_PAGE_COLUMNS
    )


def value_series(
    log_df: DataFrame, limit: int = 100, newest: bool = False
) -> DataFrame:
    """Return the oldest points of the transaction value time series, or the latest if ``newest`` is set."""
    return get_top_n(
        get_scored_predictions(log_df), _time_sort_keys(newest), limit
    ).select("position", "log_id", "timestamp", "value_eth")


def fraud_alerts(log_df: DataFrame, limit: int = 5, newest: bool = False) -> DataFrame:
    """Return the oldest transactions flagged as fraud, or the latest if ``newest`` is set."""
    alerts_df = get_top_n(
        get_scored_predictions(log_df).filter(
            col("fraud_score") > rules.FRAUD_THRESHOLD
        ),
        _time_sort_keys(newest),
        limit,
    )
    return alerts_df.select(
        "position", "log_id", _hash_prefix(), "value_eth", "fraud_score"
    )


def live_feed(log_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest scored transactions in chronological order."""
    feed_df = get_top_n(
        _get_latest_rows(get_scored_predictions(log_df), limit),
        _time_sort_keys(),
        limit,
    )
    return feed_df.select(
        "position", "log_id", _hash_prefix(), "value_eth", "fraud_score", "risk_level"
    )


def prediction_totals(log_df: DataFrame) -> DataFrame:
    """Return a single row with the prediction count, fraud count, time span and requests per minute."""
    span_seconds = (
        zeroifnull(
            timestamp_diff("MICROSECOND", F.min("timestamp"), F.max("timestamp"))
        )
        / 1e6
    )
    return get_scored_predictions(log_df).agg(
        count("*").alias("total_predictions"),
        count_if("is_fraud").alias("fraud_count"),
        span_seconds.alias("span_seconds"),
        (count("*") / greatest(span_seconds / 60, lit(1.0))).alias(
            "requests_per_minute"
        ),
    )


def daily_overview(log_df: DataFrame) -> DataFrame:
    """Compute daily metrics and their day-over-day changes, which are null if the previous calendar day has no data."""
    count_exprs = count("*").alias("total"), count_if("is_fraud").alias("flagged")
    daily_df = get_scored_predictions(log_df).groupBy(log_day()).agg(*count_exprs)
    # Emit each day twice: once for itself and once as the next day's baseline.
    exploded_df = daily_df.select("*", explode(lit([0, 1])).alias("days_ago"))

    def build_metrics(days_ago: int) -> tuple[Column, Column, Column]:
        total, flagged = (
            F.max(when(col("days_ago") == days_ago, col(name)))
            for name in ("total", "flagged")
        )
        return total, flagged, (total - flagged) / total

    (total, flagged, success_rate), (prev_total, prev_flagged, prev_success_rate) = (
        build_metrics(0),
        build_metrics(1),
    )
    return (
        exploded_df.groupBy(date_add("day", "days_ago").alias("day"))
        .agg(
            total.alias("total_transactions"),
            flagged.alias("fraud_detected"),
            success_rate.alias("success_rate"),
            ratio(total - prev_total, prev_total, None).alias("transactions_change"),
            ratio(flagged - prev_flagged, prev_flagged, None).alias("fraud_change"),
            (success_rate - prev_success_rate).alias("success_rate_change"),
        )
        .filter(isnotnull("total_transactions"))
    )


def hourly_fraud_rate(
    log_df: DataFrame, max_fraud_rate: float = MAX_FRAUD_RATE
) -> DataFrame:
    """Compute the hourly fraud rate and flag hours above ``max_fraud_rate``. Supports batch and streaming input."""
    fraud_rate = col("fraud_count") / col("total_predictions")
    return (
        get_scored_predictions(log_df)
        .groupBy(hour_start(col("timestamp")).alias("hour_start"))
        .agg(
            count("*").alias("total_predictions"),
            count_if("is_fraud").alias("fraud_count"),
        )
        .withColumns({"fraud_rate": fraud_rate, "alert": fraud_rate > max_fraud_rate})
    )


def threshold_alerts(
    log_df: DataFrame,
    max_fraud_rate: float = MAX_FRAUD_RATE,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Return one row per day and breached threshold: fraud rate above the maximum or accuracy below the minimum."""
    prediction = col("is_fraud").cast("int")
    label = col("label")
    is_correct = when(label.isin(0, 1), (prediction == label).cast("int"))
    daily_df = (
        get_scored_predictions(log_df)
        .groupBy(log_day())
        .agg(avg(prediction).alias("fraud_rate"), avg(is_correct).alias("accuracy"))
    )
    is_fraud_rate = col("metric") == "fraud_rate"
    observed = col("observed")
    threshold = col("threshold")
    return (
        daily_df.unpivot("day", ["fraud_rate", "accuracy"], "metric", "observed")
        .withColumn(
            "threshold",
            when(is_fraud_rate, float(max_fraud_rate)).otherwise(float(min_accuracy)),
        )
        .filter(
            when(is_fraud_rate, observed > threshold).otherwise(observed < threshold)
        )
    )


def _time_sort_keys(newest_first: bool = False) -> list[Column]:
    return [desc(name) if newest_first else asc(name) for name in _TIME_ORDER]


def _get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    return df.orderBy(*_time_sort_keys(newest_first=True)).limit(limit)


def _hash_prefix() -> Column:
    return substring("transaction_hash", 1, HASH_PREFIX_LENGTH).alias("hash_prefix")


def _build_score_filter(level: str, status: str) -> Column:
    """Express both filters as score ranges, which push down to the scan, unlike filters on the derived columns."""
    predicate = lit(True)
    score = col("fraud_score")
    for option, score_ranges in ((level, RISK_LEVELS), (status, FRAUD_STATUSES)):
        if option in score_ranges:
            lower_bound, upper_bound = score_ranges[option]
            predicate &= (score > lower_bound) & (score <= upper_bound)
        elif option != ALL:
            raise ValueError(
                f"Unknown filter {option!r}; choose from {', '.join((ALL, *score_ranges))}"
            )
    return predicate
