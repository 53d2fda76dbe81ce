"""Data quality queries in DuckDB SQL."""

from collections.abc import Sequence

from pyspark.sql.types import NumericType

from chainsieve.plans.collection_sql import BLOCK_TRANSACTIONS, with_balances
from chainsieve.schemas import FEATURES

NUMERIC_FEATURES = [
    field.name for field in FEATURES if isinstance(field.dataType, NumericType)
]

_TRANSACTION_FIELDS = (
    "hash",
    "from_address",
    "to_address",
    "value",
    "gas_price",
    "gas_used",
    "block_number",
    "timestamp",
)
_HEADER_FIELDS = ("number", "hash", "timestamp", "gas_limit", "gas_used")
_PATTERNS = {
    "hash": "0x[a-fA-F0-9]{64}",
    "from_address": "0x[a-fA-F0-9]{40}",
    "to_address": "0x[a-fA-F0-9]{40}",
}
_REQUIRED_FEATURES = (
    "transaction_amount",
    "gas_price",
    "gas_used",
    "block_time",
    "sender_balance",
    "receiver_balance",
    "transaction_frequency",
)


def render_for_columns(
    template: str, columns: Sequence[str] = NUMERIC_FEATURES, separator: str = ",\n"
) -> str:
    """Render the template for each column, substituting its name for ``{x}``, and join the results."""
    return separator.join(template.replace("{x}", name) for name in columns)


def _rule_violation_sql(name: str, text_expr: str, numeric_expr: str) -> str:
    if name in _PATTERNS:
        message = (
            f"Invalid format for {name}: does not match pattern ^{_PATTERNS[name]}$"
        )
        return f"if(NOT regexp_full_match({text_expr}, '{_PATTERNS[name]}'), '{message}', NULL)"
    return f"if({numeric_expr} < 0, 'Invalid value for {name}: must be >= 0', NULL)"


def _validation_result_sql(
    source_sql: str, errors_expr: str, columns: str = "*"
) -> str:
    return f"""
    SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors FROM (SELECT {columns}, {errors_expr} AS errors FROM ({source_sql}))
    """


def _validate_rows_sql(source_sql: str, fields: Sequence[str]) -> str:
    null_checks = render_for_columns(
        "if({x} IS NULL, 'Missing required field: {x}', NULL)", fields
    )
    return _validation_result_sql(
        source_sql,
        f"concat_ws('; ', {null_checks}, {', '.join(_rule_violation_sql(x, x, x) for x in fields)})",
    )


def _payload_errors_sql() -> str:
    null_checks, type_checks, rule_checks = [], [], []
    for name in _TRANSACTION_FIELDS:
        json_type = f"nullif(json_type(body, '$.{name}'), 'NULL')"
        text_expr = f"(body ->> '$.{name}')"
        is_number = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        has_valid_type = f"{json_type} = 'VARCHAR'" if name in _PATTERNS else is_number
        if name == "block_number":
            has_valid_type += f" AND regexp_full_match({text_expr}, '-?[0-9]+')"
        null_checks.append(
            f"if({json_type} IS NULL, 'Missing required field: {name}', NULL)"
        )
        type_checks.append(
            f"if(NOT ({has_valid_type}), 'Invalid type for {name}', NULL)"
        )
        rule_checks.append(
            _rule_violation_sql(
                name,
                text_expr,
                f"if({is_number}, try_cast({text_expr} AS DOUBLE), NULL)",
            )
        )
    return f"if(json_type(body) = 'OBJECT', concat_ws('; ', {', '.join(null_checks + type_checks + rule_checks)}), 'Invalid JSON')"


VALIDATE_TRANSACTIONS = _validate_rows_sql(
    "SELECT * FROM chain_transactions", _TRANSACTION_FIELDS
)

QUARANTINE_INVALID = f"""
SELECT * EXCLUDE (is_valid) FROM ({_validate_rows_sql(BLOCK_TRANSACTIONS, _TRANSACTION_FIELDS)}) WHERE NOT is_valid
"""

VALIDATE_BLOCKS = _validate_rows_sql(
    "SELECT * EXCLUDE (transactions) FROM chain_blocks", _HEADER_FIELDS
)

VALIDATED_PAYLOADS = _validation_result_sql(
    "SELECT DISTINCT message_id, try_cast(payload AS JSON) AS body FROM tx_messages",
    _payload_errors_sql(),
)

VALIDATE_MESSAGES = f"SELECT * EXCLUDE (body) FROM ({VALIDATED_PAYLOADS})"

_NULL_OR_NON_FINITE_ERROR = """
    CASE WHEN {x} IS NULL THEN 'Feature {x} is None' WHEN isnan({x}::DOUBLE) THEN 'Feature {x} is NaN'
        WHEN isinf({x}::DOUBLE) THEN 'Feature {x} is infinite' END"""
_OUT_OF_RANGE_ERROR = "if({x} < 0, 'Feature {x} outside valid range', NULL)"

VALIDATE_FEATURES = _validation_result_sql(
    f"SELECT *, network_transaction_frequency AS transaction_frequency FROM ({with_balances('feature_exports')})",
    f"concat_ws('; ', {render_for_columns(_NULL_OR_NON_FINITE_ERROR, _REQUIRED_FEATURES)}, {render_for_columns(_OUT_OF_RANGE_ERROR, _REQUIRED_FEATURES)})",
    "transaction_hash, sender_balance, receiver_balance",
)

_FEATURES_NAN_AS_NULL = f"""
SELECT * REPLACE ({render_for_columns("if(isnan({x}::DOUBLE), NULL, {x}) AS {x}")}) FROM feature_exports
"""
_NULLS = "SELECT 'null_values', '{x}', count(*) - count({x}) FROM known"
_INFINITIES = (
    "SELECT 'infinite_values', '{x}', count(*) FROM known WHERE isinf({x}::DOUBLE)"
)

VALIDATE_TABLE = f"""
WITH known AS ({_FEATURES_NAN_AS_NULL}),
findings(finding, column_name, occurrences) AS (
    SELECT 'empty', '*', (count(*) = 0)::BIGINT FROM known
    UNION ALL SELECT 'duplicate_rows', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM known)) FROM known
    UNION ALL SELECT 'missing_column', name, EXISTS (SELECT * FROM known)::BIGINT
        FROM (SELECT unnest({list(_REQUIRED_FEATURES)}) AS name)
        WHERE name NOT IN (SELECT column_name FROM (DESCRIBE feature_exports))
    UNION ALL {render_for_columns(_NULLS, FEATURES.names, " UNION ALL ")}
    UNION ALL {render_for_columns(_INFINITIES, separator=" UNION ALL ")}
)
SELECT * FROM findings WHERE occurrences > 0
"""

_FEEDS = f"""
SELECT dataset, is_valid, list_filter(string_split(errors, '; '), lambda error: error <> '') AS messages
FROM (
    SELECT 'transactions' AS dataset, is_valid, errors FROM ({VALIDATE_TRANSACTIONS})
    UNION ALL SELECT 'blocks', is_valid, errors FROM ({VALIDATE_BLOCKS})
    UNION ALL SELECT 'messages', is_valid, errors FROM ({VALIDATE_MESSAGES})
)
"""

VALIDATION_REPORT = f"""
SELECT dataset, count(is_valid) AS total_validations, count(*) FILTER (is_valid) AS passed_validations,
    count(*) FILTER (NOT is_valid) AS failed_validations, coalesce(avg(is_valid::INT), 0) AS success_rate,
    len(flatten(list(messages))) AS total_errors, len(list_distinct(flatten(list(messages)))) AS unique_errors
FROM (VALUES ('transactions'), ('blocks'), ('messages')) names(dataset) LEFT JOIN ({_FEEDS}) USING (dataset)
GROUP BY dataset
"""

VALIDATION_ERROR_COUNTS = f"""
SELECT dataset, error, count(*) AS occurrences FROM (SELECT dataset, unnest(messages) AS error FROM ({_FEEDS}))
GROUP BY ALL
"""

_IS_ZSCORE_ANOMALY = """
    coalesce(NOT isnan({x}::DOUBLE) AND abs({x} - avg({x}) FILTER (isfinite({x}::DOUBLE)) OVER ())
        / nullif(stddev_samp(if(isfinite({x}::DOUBLE), {x}, NULL)) OVER (), 0) > 3, false) AS {x}_extreme"""

ZSCORE_ANOMALIES = f"SELECT transaction_hash, {render_for_columns(_IS_ZSCORE_ANOMALY)} FROM feature_exports"

_QUARTILES = "quantile_cont({x}::DOUBLE, [0.25, 0.75]) FILTER (isfinite({x}::DOUBLE)) OVER () AS {x}_q"
_IS_IQR_OUTLIER = """
    coalesce(NOT isnan({x}::DOUBLE) AND {x} NOT BETWEEN {x}_q[1] - 1.5 * ({x}_q[2] - {x}_q[1])
        AND {x}_q[2] + 1.5 * ({x}_q[2] - {x}_q[1]), false) AS {x}_outlier"""

IQR_OUTLIERS = f"""
SELECT transaction_hash, {render_for_columns(_IS_IQR_OUTLIER)} FROM (SELECT *, {render_for_columns(_QUARTILES)} FROM feature_exports)
"""

TABLE_OVERVIEW = f"""
SELECT column_name, position, replace(lower(column_type), 'varchar', 'string') AS data_type,
    (SELECT count(*) FROM feature_exports) AS row_count, (count(*) OVER ())::INT AS column_count, missing_count
FROM (SELECT *, row_number() OVER ()::INT AS position FROM (DESCRIBE feature_exports))
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({_FEATURES_NAN_AS_NULL}))
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
) USING (column_name)
"""

# Unpivot to one row per finite value. A column with no finite values gets a single null row.
_FINITE_CELLS = f"""
SELECT * FROM (SELECT unnest({NUMERIC_FEATURES}) AS column_name)
LEFT JOIN (
    SELECT * FROM (
        SELECT block_time, unnest({NUMERIC_FEATURES}) AS column_name, unnest([{render_for_columns("{x}::DOUBLE")}]) AS x
        FROM feature_exports
    ) WHERE isfinite(x)
) USING (column_name)
"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
    median(x) AS median
FROM ({_FINITE_CELLS}) GROUP BY column_name
"""

CATEGORICAL_SUMMARY = render_for_columns(
    """
    SELECT '{x}' AS column_name, count(*) AS unique_count, first({x} ORDER BY n DESC, {x}) AS most_common,
        coalesce(max(n), 0) AS most_common_count
    FROM (SELECT {x}, count(*) AS n FROM chain_transactions WHERE {x} IS NOT NULL GROUP BY {x})
    """,
    ("hash", "from_address", "to_address", "input"),
    "UNION ALL",
)

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT column_name AS feature, x, if(isfinite(block_time), block_time < 1738368000, NULL) AS is_baseline
    FROM ({_FINITE_CELLS}) WHERE column_name NOT IN ('block_time', 'risk_score')
),
totals AS (
    SELECT feature, count(x) FILTER (is_baseline) AS n, count(x) FILTER (NOT is_baseline) AS m,
        list(x ORDER BY x) FILTER (is_baseline) AS sorted
    FROM cells GROUP BY feature
),
cuts AS (
    SELECT feature, n, m, list_transform(range(1, 10), lambda k: sorted[(k * n + 9) // 10]) AS edges FROM totals
),
bins AS (
    SELECT feature, n, m, greatest(count(x) FILTER (is_baseline) / greatest(n, 1), 0.0001) AS b,
        greatest(count(x) FILTER (NOT is_baseline) / greatest(m, 1), 0.0001) AS c
    FROM (SELECT *, len(list_filter(edges, lambda e: e < x)) AS bin FROM cells JOIN cuts USING (feature))
    GROUP BY feature, n, m, bin
)
SELECT feature, n AS baseline_count, m AS current_count, if(n > 0 AND m > 0, sum((c - b) * ln(c / b)), NULL) AS psi
FROM bins GROUP BY feature, n, m
"""
