"""DuckDB SQL equivalents of the monitoring queries."""

RISK_COLUMNS = """
    CASE WHEN fraud_score > 0.7 THEN 'High' WHEN fraud_score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
    fraud_score > 0.6 AS is_fraud
"""

SCORED_PREDICTIONS = f"""
SELECT *, {RISK_COLUMNS}, is_fraud::INT AS prediction, timestamp::DATE AS day, left(transaction_hash, 20) AS hash_prefix
FROM prediction_log WHERE isfinite(fraud_score) AND fraud_score BETWEEN 0 AND 1
"""

_REVIEWED = f"""
SELECT * REPLACE (coalesce(model_version, 'unknown') AS model_version) FROM ({SCORED_PREDICTIONS}) WHERE label IN (0, 1)
"""

_METRIC_COLUMNS = """
    count(*) AS samples,
    avg((label = prediction)::INT) AS accuracy,
    sum(label * prediction) / greatest(sum(prediction), 1) AS precision,
    sum(label * prediction) / greatest(sum(label), 1) AS recall,
    2 * "precision" * recall / greatest("precision" + recall, 1e-8) AS f1_score,
    avg(label) AS fraud_rate,
    avg(prediction) AS predicted_fraud_rate
"""

# Compute AUC from the Mann-Whitney U statistic, using average ranks for tied scores.
_MEAN_RANK = "(rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank"
_AUC = """
    (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
"""

_POSITION = (
    "row_number() OVER (ORDER BY timestamp, transaction_hash, log_id)::INT AS position"
)
_NEWEST_FIRST = (
    f"{SCORED_PREDICTIONS} ORDER BY timestamp DESC, transaction_hash DESC, log_id DESC"
)
_PAGE_COLUMNS = (
    "log_id, timestamp, transaction_hash, value_eth, fraud_score, risk_level, is_fraud"
)

CLASSIFICATION_METRICS = (
    f"SELECT {_METRIC_COLUMNS} FROM ({_REVIEWED}) HAVING count(*) > 0"
)

DAILY_MODEL_METRICS = f"SELECT day, {_METRIC_COLUMNS} FROM ({_REVIEWED}) GROUP BY day"

ROC_AUC = f"""
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives, {_AUC}
FROM (SELECT label, {_MEAN_RANK} FROM ({_REVIEWED}) WINDOW by_score AS (ORDER BY fraud_score))
"""

CONFUSION_MATRIX = f"""
SELECT label, prediction, count(log_id) AS samples,
    samples / greatest(sum(samples) OVER (PARTITION BY label), 1) AS share_of_label,
    samples / greatest(sum(samples) OVER (PARTITION BY prediction), 1) AS share_of_prediction
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, prediction) LEFT JOIN ({_REVIEWED}) USING (label, prediction)
GROUP BY label, prediction
"""

MODEL_COMPARISON = f"""
SELECT model_version, any_value(algorithm) AS algorithm, {_METRIC_COLUMNS}, {_AUC},
    any_value(validation_metrics.f1_score) AS validation_f1
FROM (SELECT *, {_MEAN_RANK} FROM ({_REVIEWED}) WINDOW by_score AS (PARTITION BY model_version ORDER BY fraud_score))
LEFT JOIN model_registry ON version = model_version
GROUP BY model_version
"""

MODEL_INFO = """
SELECT version, algorithm, training_date, len(feature_names)::INT AS feature_count,
    coalesce(array_to_string(feature_names, ','), '') AS feature_names, train_metrics.*
FROM model_registry ORDER BY training_date DESC, version DESC LIMIT 1
"""

THRESHOLD_ALERTS = f"""
SELECT day, 'fraud_rate' AS metric, sum(prediction) / count(*) AS observed, 0.05::DOUBLE AS threshold
FROM ({SCORED_PREDICTIONS}) GROUP BY day HAVING 100 * sum(prediction) > 5 * count(*)
UNION ALL
SELECT day, 'accuracy', count(*) FILTER (label = prediction) / count(*), 0.85
FROM ({_REVIEWED}) GROUP BY day HAVING 100 * count(*) FILTER (label = prediction) < 85 * count(*)
"""

OVERVIEW_KPIS = f"""
WITH daily AS (
    SELECT day, count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_detected,
        avg(1 - prediction) AS success_rate
    FROM ({SCORED_PREDICTIONS}) GROUP BY day
)
SELECT t.*, (t.total_transactions - y.total_transactions) / y.total_transactions AS transactions_change,
    (t.fraud_detected - y.fraud_detected) / nullif(y.fraud_detected, 0) AS fraud_change,
    t.success_rate - y.success_rate AS success_rate_change
FROM daily t LEFT JOIN daily y ON y.day = t.day - 1
"""

PREDICTION_TOTALS = f"""
SELECT count(*) AS total_predictions, count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(epoch_us(max(timestamp)) - epoch_us(min(timestamp)), 0) / 1e6 AS span_seconds,
    total_predictions / greatest(span_seconds / 60, 1) AS requests_per_minute
FROM ({SCORED_PREDICTIONS})
"""

RISK_LEVEL = f"""
SELECT log_id, p.transaction_hash, p.fraud_score, risk_level, is_fraud
FROM prediction_log p LEFT JOIN ({SCORED_PREDICTIONS}) USING (log_id)
"""

AUDIT_FILTER = f"SELECT {_PAGE_COLUMNS} FROM ({SCORED_PREDICTIONS}) WHERE risk_level = 'Medium' AND is_fraud"

AUDIT_PAGE = f"""
SELECT {_POSITION}, {_PAGE_COLUMNS} FROM ({_NEWEST_FIRST} LIMIT 50) WHERE risk_level = 'Low' QUALIFY position <= 20
"""

VALUE_SERIES = f"SELECT {_POSITION}, log_id, timestamp, value_eth FROM ({SCORED_PREDICTIONS}) QUALIFY position <= 100"

FRAUD_ALERTS = f"""
SELECT {_POSITION}, log_id, hash_prefix, value_eth, fraud_score FROM ({SCORED_PREDICTIONS}) WHERE is_fraud QUALIFY position <= 5
"""

LIVE_FEED = f"""
SELECT {_POSITION}, log_id, hash_prefix, value_eth, fraud_score, risk_level FROM ({_NEWEST_FIRST} LIMIT 20)
"""

HISTOGRAM = """
WITH cells AS (
    SELECT * FROM (SELECT gas_price, value_eth FROM prediction_log)
    UNPIVOT (x FOR column_name IN (gas_price, value_eth))
    WHERE isfinite(x)
),
bins AS (SELECT column_name, min(x) AS lo, max(x) AS hi, unnest(range(20))::INT AS bin FROM cells GROUP BY column_name)
SELECT column_name, bin, lo + bin * (hi - lo) / 20 AS bin_start, lo + (bin + 1) * (hi - lo) / 20 AS bin_end,
    count(*) FILTER (bin = if(hi = lo, 0, least(19, floor(20 * (x - lo) / (hi - lo))))) AS value_count
FROM bins JOIN cells USING (column_name)
GROUP BY column_name, bin, lo, hi
"""
