"""DuckDB SQL equivalents of the feature queries."""

from chainsieve.plans.collection_sql import VALID_TRANSACTIONS
from chainsieve.plans.monitoring_sql import RISK_COLUMNS

_RULES = {
    "high_gas": (20, "gas_price_anomaly > 2"),
    "high_value": (20, "transaction_value_anomaly > 5"),
    "new_sender": (15, "sender_transaction_count < 3"),
    "contract_call": (10, "is_contract_interaction"),
    "high_frequency": (15, "transaction_frequency_anomaly > 10"),
    "lopsided": (10, "sender_to_receiver_ratio > 100"),
    "huge_amount": (10, "transaction_amount > 100"),
}
_SCORE = (
    "("
    + " + ".join(
        f"if({condition}, {points}, 0)" for points, condition in _RULES.values()
    )
    + ") / 100"
)
_REASONS = (
    "concat_ws(',', "
    + ", ".join(
        f"if({condition}, '{name}', NULL)" for name, (_, condition) in _RULES.items()
    )
    + ")"
)

_RUN_DATE = "DATE '1970-01-01' + (timestamp // 86400)::INT"

_BASIC_COLUMNS = """
    coalesce(hash, '') AS transaction_hash,
    coalesce(from_address, '') AS from_address,
    coalesce(to_address, '') AS to_address,
    coalesce(value, 0)::DOUBLE / 1e18 AS transaction_amount,
    coalesce(gas_price, 0) / 1e9 AS gas_price,
    coalesce(gas_used, 0)::DOUBLE AS gas_used,
    coalesce(timestamp, 0)::DOUBLE AS block_time,
    coalesce(length(input), 0) > 2 AS is_contract_interaction,
    coalesce(length(input), 0) AS input_data_length,
    if(gas_used > 0, transaction_amount / gas_used, 0) AS gas_efficiency,
    transaction_amount * 2000 AS value_usd
"""

_NETWORK_COLUMNS = """
    avg(gas_price / 1e9) AS avg_gas_price, max(gas_price / 1e9) AS max_gas_price,
    min(gas_price / 1e9) AS min_gas_price, stddev_samp(gas_price / 1e9) AS gas_price_std,
    sum(value::DOUBLE / 1e18) AS total_transaction_volume, avg(value::DOUBLE / 1e18) AS avg_transaction_value,
    max(value::DOUBLE / 1e18) AS max_transaction_value, stddev_samp(value::DOUBLE / 1e18) AS transaction_value_std,
    count(*) / 24 AS transaction_frequency, (max(timestamp) - min(timestamp)) / 3600 AS time_span_hours,
    avg(gas_used) AS avg_gas_used, sum(gas_used)::BIGINT AS total_gas_used,
    avg(if(length(input) > 2, 1, 0)) AS contract_interaction_rate
"""


def build_features_sql(
    transactions_sql: str, history: str, keep: str = "", run_key: str = "0"
) -> str:
    """Build the feature query for ``transactions_sql``, joining ``history`` aggregates with the same ``run_key``."""
    return f"""
    WITH history AS (SELECT *, value::DOUBLE / 1e18 AS eth, {run_key} AS run FROM ({history})),
    senders AS (
        SELECT run, from_address, sum(eth) AS total, count(*) AS n, count(DISTINCT to_address) AS others,
            (max(timestamp) - min(timestamp)) / 3600 AS age
        FROM history GROUP BY ALL
    ),
    receivers AS (
        SELECT run, to_address, sum(eth) AS total, count(DISTINCT from_address) AS others FROM history GROUP BY ALL
    ),
    network AS (SELECT run, {_NETWORK_COLUMNS} FROM history GROUP BY run),
    unscored AS (
        SELECT b.* EXCLUDE (run),
            coalesce(s.total, 0) AS sender_total_sent,
            coalesce(s.n, 0) AS sender_transaction_count,
            coalesce(s.total / s.n, 0) AS sender_avg_transaction_value,
            coalesce(s.others, 0) AS sender_unique_recipients,
            coalesce(s.age, 0) AS sender_account_age_hours,
            coalesce(r.total, 0) AS receiver_total_received,
            coalesce(r.others, 0) AS receiver_unique_senders,
            coalesce(w.avg_gas_price, 0) AS network_avg_gas_price,
            coalesce(w.transaction_frequency, 0) AS network_transaction_frequency,
            coalesce(w.contract_interaction_rate, 0) AS network_contract_interaction_rate,
            if(w.avg_gas_price > 0, b.gas_price / w.avg_gas_price, 1) AS gas_price_anomaly,
            if(w.avg_transaction_value > 0, transaction_amount / w.avg_transaction_value, 1)
                AS transaction_value_anomaly,
            if(r.total > 0, sender_total_sent / r.total, 0) AS sender_to_receiver_ratio,
            sender_transaction_count / 24 - network_transaction_frequency AS transaction_frequency_anomaly
        FROM (SELECT {keep} {_BASIC_COLUMNS}, {run_key} AS run FROM ({transactions_sql})) b
        LEFT JOIN senders s ON s.run = b.run AND s.from_address = b.from_address
        LEFT JOIN receivers r ON r.run = b.run AND r.to_address = b.to_address
        LEFT JOIN network w ON w.run = b.run
    )
    SELECT *, {_SCORE} AS risk_score FROM unscored
    """


def _build_run_metadata_sql(run_date_expr: str) -> str:
    return f"""
    SELECT {run_date_expr} AS run_date, count(*) AS total_transactions, count(*) AS processed_transactions, 26 AS feature_count,
        len(list_distinct(flatten(list([from_address, to_address])))) AS address_count, {_NETWORK_COLUMNS}
    FROM ({VALID_TRANSACTIONS}) GROUP BY run_date
    """


NO_HISTORY = "SELECT * FROM chain_transactions WHERE false"

BASIC_FEATURES = f"SELECT {_BASIC_COLUMNS} FROM chain_transactions"

ADDRESS_PROFILE = f"""
WITH history AS (SELECT *, value::DOUBLE / 1e18 AS eth FROM ({VALID_TRANSACTIONS})),
sent AS (
    SELECT from_address AS address, sum(eth) AS total_sent, count(*) AS transaction_count,
        avg(eth) AS avg_transaction_value, max(eth) AS max_transaction_value, min(eth) AS min_transaction_value,
        min(timestamp) AS first_transaction_time, max(timestamp) AS last_transaction_time,
        count(DISTINCT to_address) AS unique_recipients_count
    FROM history GROUP BY ALL
),
received AS (
    SELECT to_address AS address, sum(eth) AS total_received, count(DISTINCT from_address) AS unique_senders_count
    FROM history GROUP BY ALL
)
SELECT address, coalesce(COLUMNS(* EXCLUDE (address)), 0) FROM (SELECT * FROM sent FULL JOIN received USING (address))
"""

NETWORK_PROFILE = (
    f"SELECT {_NETWORK_COLUMNS} FROM ({VALID_TRANSACTIONS}) HAVING count(*) > 0"
)

BATCH_METADATA = (
    f"SELECT * EXCLUDE (run_date) FROM ({_build_run_metadata_sql('NULL::DATE')})"
)

RUN_MANIFEST_STORE = _build_run_metadata_sql(_RUN_DATE)

_ALL_FEATURES_WITH_HISTORY = build_features_sql(
    "SELECT * FROM chain_transactions",
    VALID_TRANSACTIONS,
    "hash, from_address AS sender, to_address AS recipient,",
)

SENDER_FEATURES = f"""
SELECT hash, sender AS from_address, sender_total_sent, sender_transaction_count, sender_avg_transaction_value,
    sender_unique_recipients, sender_account_age_hours
FROM ({_ALL_FEATURES_WITH_HISTORY})
"""

RECEIVER_FEATURES = f"""
SELECT hash, recipient AS to_address, receiver_total_received, receiver_unique_senders FROM ({_ALL_FEATURES_WITH_HISTORY})
"""

NETWORK_CONTEXT = f"""
SELECT transaction_hash, transaction_amount, gas_price, COLUMNS('^network_'),
    coalesce((SELECT avg_transaction_value FROM ({NETWORK_PROFILE})), 0) AS network_avg_transaction_value
FROM ({_ALL_FEATURES_WITH_HISTORY})
"""

FRAUD_FEATURES = build_features_sql(VALID_TRANSACTIONS, VALID_TRANSACTIONS)

CONTEXT_FREE_FEATURES = build_features_sql(
    "SELECT * FROM chain_transactions", NO_HISTORY
)

DAILY_FEATURE_BACKFILL = build_features_sql(
    VALID_TRANSACTIONS, VALID_TRANSACTIONS, f"{_RUN_DATE} AS run_date,", _RUN_DATE
)

TRAILING_ADDRESS_FEATURES = f"""
SELECT hash, from_address, to_address, timestamp,
    sum(eth) OVER sent AS sender_total_sent,
    count(*) OVER sent AS sender_transaction_count,
    avg(eth) OVER sent AS sender_avg_transaction_value,
    count(DISTINCT to_address) OVER sent AS sender_unique_recipients,
    (timestamp - min(timestamp) OVER sent) / 3600 AS sender_account_age_hours,
    sum(eth) OVER received AS receiver_total_received,
    count(DISTINCT from_address) OVER received AS receiver_unique_senders
FROM (SELECT *, value::DOUBLE / 1e18 AS eth FROM ({VALID_TRANSACTIONS}))
WINDOW sent AS (PARTITION BY from_address ORDER BY timestamp RANGE 86400 PRECEDING),
    received AS (PARTITION BY to_address ORDER BY timestamp RANGE 86400 PRECEDING)
"""

RISK_SCORE = f"""
SELECT transaction_hash, risk_score AS exported_score, {_SCORE} AS risk_score, {_REASONS} AS reasons
FROM (
    SELECT transaction_hash, risk_score, is_contract_interaction,
        coalesce(replace(COLUMNS('_(anomaly|count|ratio|amount)$')::VARCHAR, 'nan', '0')::DOUBLE, 0)
    FROM feature_exports
)
"""

RISKIEST_TRANSACTIONS = f"""
SELECT row_number() OVER (
        ORDER BY risk_score DESC, transaction_amount DESC, transaction_hash, from_address, to_address, reasons
    )::INT AS position, *
FROM (
    SELECT DISTINCT transaction_hash, from_address, to_address, transaction_amount, risk_score, {_REASONS} AS reasons
    FROM ({FRAUD_FEATURES})
)
QUALIFY position <= 100
"""

RULE_BACKTEST = f"""
WITH labelled AS (
    SELECT string_split({_REASONS} || if(risk_score > 0.5, ',overall', ''), ',') AS met,
        (SELECT max(label) FROM prediction_log p WHERE p.transaction_hash = f.transaction_hash AND label IN (0, 1))
            AS outcome
    FROM ({FRAUD_FEATURES}) f
)
SELECT rule, count(met) AS fired, count(outcome) AS fired_reviewed, count(*) FILTER (outcome = 1) AS fired_fraud,
    fired_fraud / greatest(fired_reviewed, 1) AS precision,
    fired_fraud / greatest((SELECT count(*) FROM labelled WHERE outcome = 1), 1) AS recall
FROM (SELECT unnest({[*_RULES, "overall"]}) AS rule) LEFT JOIN labelled ON list_contains(met, rule)
GROUP BY rule
"""


def _to_wei_sql(amount: str, decimals: int) -> str:
    """Build SQL that converts a double to wei by padding or truncating the digits of its shortest string form."""
    mantissa, exponent = (
        f"split_part(abs({amount})::VARCHAR, 'e', {part})" for part in (1, 2)
    )
    num_integer_digits = f"length(split_part({mantissa}, '.', 1)) + coalesce(try_cast({exponent} AS INT), 0) + {decimals}"
    digits = f"rpad(replace({mantissa}, '.', ''), greatest({num_integer_digits}, 0)::INT, '0')"
    return f"(if({amount} < 0, '-0', '0') || {digits})::HUGEINT"


_COMPLETE_REQUESTS = """
SELECT * FROM scoring_requests WHERE COLUMNS(* EXCLUDE (timestamp, nonce, input_data)) IS NOT NULL
"""

NORMALIZE_REQUESTS = f"""
SELECT request_id, transaction_hash AS hash, from_address, to_address,
    {_to_wei_sql("value", 18)}::DECIMAL(38, 0) AS value, {_to_wei_sql("gas_price", 9)}::BIGINT AS gas_price,
    gas_used, block_number, timestamp, coalesce(nonce, 0) AS nonce, coalesce(nullif(input_data, ''), '0x') AS input
FROM ({_COMPLETE_REQUESTS})
WHERE timestamp IS NOT NULL AND abs(value) < 1e20 AND abs(gas_price) < 9e9 AND isfinite(gas_used)
"""

REQUEST_FEATURES_WITH_HISTORY = build_features_sql(
    NORMALIZE_REQUESTS, VALID_TRANSACTIONS, keep="request_id,"
)


def _exceeds(col_name: str, threshold: int) -> str:
    """Build a predicate that matches non-NaN values above ``threshold``.

    NaN is detected by casting to a string because DuckDB can optimise ``isnan`` away using Parquet statistics,
    which omit NaN.
    """
    return f"{col_name} > {threshold} AND {col_name}::VARCHAR NOT LIKE '%nan'"


_LITE_POINTS = f"""
    CASE WHEN {_exceeds("value", 5)} THEN 30 WHEN {_exceeds("value", 1)} THEN 10 ELSE 0 END
    + if({_exceeds("gas_price", 50)}, 20, 0)
"""

QUICK_SCORE = f"""
SELECT request_id, transaction_hash,
    ({_LITE_POINTS} + if({_exceeds("gas_used", 50000)}, 10, 0) + 10) / 100 AS fraud_score, {RISK_COLUMNS}
FROM ({_COMPLETE_REQUESTS})
"""

QUICK_SCORE_LITE = f"""
SELECT request_id, transaction_hash, ({_LITE_POINTS} + 15) / 100 AS fraud_score, {RISK_COLUMNS} FROM scoring_requests
"""
