"""DuckDB SQL reference implementations of the audit queries."""

from chainsieve.plans.collection_sql import VALID_TRANSACTIONS
from chainsieve.plans.monitoring_sql import SCORED_PREDICTIONS
from chainsieve.plans.quality_sql import render_for_columns

_TEXT_FIELD_TEMPLATE = (
    "if(json_type(entry, '$.{x}') = 'VARCHAR', entry ->> '$.{x}', NULL) AS {x}"
)
_ISO_UTC_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)Z$"

ACCESS_AUDIT = f"""
SELECT * FROM (
    SELECT line_id, entry ->> '$.event_type' AS event_type,
        try_cast(regexp_extract(entry ->> '$.timestamp', '{_ISO_UTC_PATTERN}', 1) AS TIMESTAMP) AS event_time,
        {render_for_columns(_TEXT_FIELD_TEMPLATE, ("user_id", "data_type", "access_reason"))},
        if(json_type(entry, '$.data_size') LIKE '%BIGINT', try_cast(entry ->> '$.data_size' AS BIGINT), NULL)
            AS data_size,
        {render_for_columns(_TEXT_FIELD_TEMPLATE, ("severity", "description"))}
    FROM (SELECT line_id, try_cast(line AS JSON) AS entry FROM service_log)
)
WHERE event_type IN ('data_access', 'security')
"""

MODEL_CHANGE_AUDIT = """
SELECT version AS new_version, lag(version, 1, 'none') OVER (ORDER BY training_date, version) AS old_version,
    'model_change' AS event_type, training_date AS event_time, change_reason, train_metrics.*
FROM model_registry
"""

AUDIT_TRAIL = f"""
WITH events(event_type, event_id, event_time, model_version, user_id) AS (
    SELECT 'prediction', log_id::VARCHAR, timestamp, model_version, NULL::VARCHAR FROM ({SCORED_PREDICTIONS})
    UNION ALL SELECT 'model_change', version, training_date, version, NULL FROM model_registry
    UNION ALL SELECT event_type, line_id::VARCHAR, event_time, NULL, user_id FROM ({ACCESS_AUDIT})
)
SELECT event_type, event_id, event_time, event_time::DATE AS event_date, model_version, user_id FROM events
"""

DATA_ACCESS_REPORT = f"""
SELECT coalesce(user_id, 'unknown') AS user_id, coalesce(data_type, 'unknown') AS data_type, count(*) AS access_count,
    coalesce(sum(data_size), 0)::BIGINT AS total_data_size, min(event_time) AS first_access,
    max(event_time) AS last_access
FROM ({ACCESS_AUDIT}) WHERE event_type = 'data_access' GROUP BY ALL
"""

PREDICTION_TRACE = f"""
WITH valid AS ({VALID_TRANSACTIONS}), dated AS (
    SELECT *, (
        SELECT version FROM model_registry WHERE training_date <= timestamp
        ORDER BY training_date DESC, version DESC LIMIT 1
    ) AS newest_version
    FROM prediction_log
)
SELECT log_id, transaction_hash,
    CASE
        WHEN NOT EXISTS (FROM chain_transactions WHERE hash = transaction_hash) THEN 'missing'
        WHEN NOT EXISTS (FROM valid WHERE hash = transaction_hash) THEN 'invalid'
        WHEN EXISTS (
            FROM valid t WHERE t.hash = p.transaction_hash AND t.from_address = p.from_address
                AND t.to_address = p.to_address AND t.block_number = p.block_number AND t.gas_used = p.gas_used
                AND abs(t.value::DOUBLE / 1e18 - p.value_eth) <= 0.000001
                AND abs(t.gas_price / 1e9 - p.gas_price) <= 0.01
        ) THEN 'traced'
        ELSE 'differs'
    END AS source_status,
    model_version, algorithm, newest_version,
    CASE
        WHEN version IS NULL THEN 'unregistered'
        WHEN training_date > timestamp THEN 'premature'
        WHEN version = newest_version THEN 'newest'
        ELSE 'superseded'
    END AS model_status
FROM dated p LEFT JOIN model_registry ON version = model_version
"""
