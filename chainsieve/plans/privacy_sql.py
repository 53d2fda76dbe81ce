"""DuckDB SQL equivalents of the privacy queries."""

from chainsieve.plans.collection_sql import BLOCK_TRANSACTIONS, VALID_TRANSACTIONS
from chainsieve.plans.quality_sql import render_for_columns
from chainsieve.schemas import STRING, TRANSACTION

_NAMES = sorted(TRANSACTION.names)
_QUOTED = r"""
    '''' || replace(replace(replace(replace(replace(
        {x}, '\', '\\'), '''', '\'''), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || ''''
"""


def _dict_entry_sql(name: str) -> str:
    value = render_for_columns(
        _QUOTED if TRANSACTION[name].dataType == STRING else "{x}::VARCHAR", [name]
    )
    return f"'''{name}'': ' || coalesce({value}, 'None')"


_DIGEST = (
    "sha256('{' || concat_ws(', ', "
    + ", ".join(map(_dict_entry_sql, _NAMES))
    + ") || '}')"
)
_PAIRS = render_for_columns("'{x}:' || coalesce({x}::VARCHAR, 'None')", _NAMES)
_PSEUDONYMS = render_for_columns("sha256({x}) AS {x}", ("from_address", "to_address"))
_MASKED = """
    if(length({x}) > 8, left({x}, 4) || repeat('*', length({x}) - 8) || right({x}, 4), repeat('*', length({x}))) AS {x}
"""

PSEUDONYMIZE_ADDRESSES = f"SELECT * REPLACE ({_PSEUDONYMS}) FROM chain_transactions"

MASK_COLUMNS = f"SELECT * REPLACE ({render_for_columns(_MASKED, ('hash', 'from_address', 'to_address'))}) FROM chain_transactions"

AUDIT_HASH = (
    f"SELECT hash, block_number, {_DIGEST} AS audit_hash FROM chain_transactions"
)

SECURE_ID = f"""
SELECT hash, block_number, left(sha256(concat_ws('|', {_PAIRS})), 16) AS secure_id FROM chain_transactions
"""

VERIFY_INTEGRITY = f"""
WITH sealed AS ({BLOCK_TRANSACTIONS})
SELECT hash, block_number,
    CASE WHEN EXISTS (SELECT * FROM sealed s WHERE {render_for_columns("s.{x} IS NOT DISTINCT FROM t.{x}", _NAMES, " AND ")})
            THEN 'intact'
        WHEN hash IN (SELECT hash FROM sealed) THEN 'altered'
        ELSE 'unsealed' END AS status
FROM chain_transactions t
"""

SECURED_ARCHIVE = f"""
SELECT * REPLACE ({_PSEUDONYMS}), {_DIGEST} AS audit_hash, left(sha256(timestamp::VARCHAR), 16) AS encrypted_at
FROM ({VALID_TRANSACTIONS})
"""
