"""DuckDB SQL for the expected contents of the streaming sink tables once all input is processed."""

from chainsieve.plans.collection_sql import VALID_BLOCK_TRANSACTIONS, VALID_TRANSACTIONS
from chainsieve.plans.features_sql import NO_HISTORY, build_features_sql
from chainsieve.plans.monitoring_sql import SCORED_PREDICTIONS
from chainsieve.plans.quality_sql import VALIDATED_PAYLOADS, render_for_columns

MONITOR_TRANSACTIONS = VALID_BLOCK_TRANSACTIONS

_VALID_PAYLOADS = f"""
SELECT message_id, {render_for_columns("body ->> '$.{x}' AS {x}", ("hash", "from_address", "to_address"))},
    {render_for_columns("try_cast(body ->> '$.{x}' AS DOUBLE) AS {x}", ("value", "gas_price", "gas_used", "timestamp"))},
    if(json_type(body, '$.input') = 'VARCHAR', body ->> '$.input', '') AS input
FROM ({VALIDATED_PAYLOADS}) WHERE is_valid
"""

STREAM_TRANSACTION_SCORING = f"""
SELECT message_id, if(is_valid, 'success', 'invalid_transaction') AS status, errors,
    f.* EXCLUDE (message_id, from_address, to_address)
FROM ({VALIDATED_PAYLOADS}) LEFT JOIN ({build_features_sql(_VALID_PAYLOADS, NO_HISTORY, "message_id,")}) f USING (message_id)
"""

STREAM_NETWORK_WINDOWS = f"""
SELECT window_start, window_start + 86400 AS window_end, count(*) AS transaction_count,
    count(*) / 24 AS transaction_frequency,
    avg(gas_price / 1e9) AS avg_gas_price, max(gas_price / 1e9) AS max_gas_price,
    sum(eth) AS total_transaction_volume, avg(eth) AS avg_transaction_value, avg(is_call) AS contract_interaction_rate
FROM (
    SELECT gas_price, value::DOUBLE / 1e18 AS eth, if(length(input) > 2, 1, 0) AS is_call,
        (timestamp // 300 - unnest(range(288))) * 300 AS window_start
    FROM ({VALID_TRANSACTIONS})
)
GROUP BY window_start
"""

STREAM_FRAUD_RATE = f"""
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS total_predictions,
    count(*) FILTER (is_fraud) AS fraud_count, fraud_count / total_predictions AS fraud_rate,
    20 * fraud_count > total_predictions AS alert
FROM ({SCORED_PREDICTIONS}) GROUP BY hour_start
"""
