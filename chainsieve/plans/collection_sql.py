"""DuckDB SQL reference implementations of the collection queries."""

IS_VALID = """coalesce(
    regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
    AND regexp_full_match(from_address, '0x[a-fA-F0-9]{40}')
    AND regexp_full_match(to_address, '0x[a-fA-F0-9]{40}')
    AND value >= 0 AND gas_price >= 0 AND gas_used >= 0 AND block_number >= 0 AND timestamp >= 0, false)"""

VALID_TRANSACTIONS = f"SELECT * FROM chain_transactions WHERE {IS_VALID}"

BLOCK_RANGE_SCAN = """
SELECT * EXCLUDE (transactions), len(transactions)::INT AS transaction_count
FROM chain_blocks WHERE number BETWEEN 40400000 AND 41317500
"""

BLOCK_TRANSACTIONS = """
SELECT DISTINCT tx.hash, tx."from" AS from_address, tx."to" AS to_address, tx.value, tx.gasPrice AS gas_price,
    coalesce(tx.gas, 0) AS gas_used, number AS block_number, timestamp, tx.nonce, tx.input
FROM (SELECT number, timestamp, unnest(transactions) AS tx FROM chain_blocks)
WHERE tx IS NOT NULL
"""

VALID_BLOCK_TRANSACTIONS = f"SELECT * FROM ({BLOCK_TRANSACTIONS}) WHERE {IS_VALID}"

RECENT_TRANSACTIONS = f"{VALID_BLOCK_TRANSACTIONS} AND block_number >= (SELECT max(number) - 7200 FROM chain_blocks)"

BLOCK_RANGE_EXPORT = (
    f"{VALID_BLOCK_TRANSACTIONS} AND block_number BETWEEN 40400000 AND 41317500"
)

MISSING_BLOCKS = """
SELECT number + 1 AS first_missing, next_number - 1 AS last_missing, next_number - number - 1 AS missing_count
FROM (SELECT number, lead(number) OVER (ORDER BY number) AS next_number FROM chain_blocks WHERE number >= 0)
WHERE next_number - number > 1
"""

CHAIN_HEAD = f"""
SELECT latest_block,
    coalesce((
        SELECT median(gas_price::DOUBLE) FROM ({BLOCK_TRANSACTIONS})
        WHERE block_number = latest_block AND gas_price >= 0
    ), 0) AS gas_price,
    'ethereum' AS network, 1 AS chain_id
FROM (SELECT max(number) AS latest_block FROM chain_blocks)
WHERE latest_block IS NOT NULL
"""

RECEIPT_SUMMARY = """
SELECT transaction_hash AS hash, gas_used, status, len(logs)::INT AS log_count
FROM tx_receipts
QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY fetched_at DESC) = 1
"""

RECEIPT_LOOKUP = f"""
SELECT t.hash, t.block_number, t.gas_used, r.hash IS NOT NULL AS has_receipt,
    r.gas_used AS receipt_gas_used, r.status AS receipt_status, r.log_count AS receipt_log_count
FROM chain_transactions t LEFT JOIN ({RECEIPT_SUMMARY}) r ON r.hash = t.hash
"""


def with_balances(table: str) -> str:
    return f"""
    WITH latest AS (
        SELECT * FROM balance_snapshots QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC) = 1
    )
    SELECT t.*, coalesce(s.balance, 0) AS sender_balance, coalesce(r.balance, 0) AS receiver_balance
    FROM {table} t LEFT JOIN latest s ON s.address = t.from_address LEFT JOIN latest r ON r.address = t.to_address
    """


ACCOUNT_BALANCES = f"""
SELECT hash, from_address, to_address, sender_balance, receiver_balance FROM ({with_balances("chain_transactions")})
"""

TRANSACTION_HISTORY_MERGE = f"""
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept'
        WHEN bool_and(is_new) OVER (PARTITION BY hash) THEN 'inserted'
        ELSE 'replaced' END AS origin
FROM (
    SELECT *, false AS is_new FROM ({VALID_TRANSACTIONS}) UNION ALL SELECT *, true FROM ({VALID_BLOCK_TRANSACTIONS})
)
QUALIFY row_number() OVER (
    PARTITION BY hash
    ORDER BY is_new DESC, block_number DESC, from_address DESC, to_address DESC, value DESC, gas_price DESC,
        gas_used DESC, timestamp DESC, nonce DESC NULLS LAST, input DESC NULLS LAST
) = 1
"""

RETENTION_SWEEP = """
WITH aged AS (
    SELECT 'raw' AS source, timestamp < 1736985600 AS expired FROM chain_transactions
    UNION ALL SELECT 'processed', block_time < 1736985600 FROM feature_exports
)
SELECT dataset, count(source) AS rows_before, count(source) FILTER (expired) AS rows_expired,
    count(source) FILTER (expired IS NOT TRUE) AS rows_kept
FROM (VALUES ('raw'), ('processed'), ('total')) names(dataset) LEFT JOIN aged ON dataset IN (source, 'total')
GROUP BY dataset
"""
