"""DuckDB SQL equivalents of the data preparation queries."""

from chainsieve.plans.quality_sql import NUMERIC_FEATURES, render_for_columns

VALUE_RANGE_FILTER = "SELECT * FROM chain_transactions WHERE value BETWEEN 10000000000000000 AND 1000000000000000000000"

DEDUPLICATE_TRANSACTIONS = (
    "SELECT *, count(*) AS copies FROM chain_transactions GROUP BY ALL"
)

FEATURE_CSV_ROUNDTRIP = "SELECT * FROM feature_exports"


def _impute_median_sql(table: str, predicate: str) -> str:
    """Build SQL that replaces numeric values failing ``predicate`` with the column median of those that pass."""
    values = f"SELECT list({{x}}::DOUBLE ORDER BY {{x}}) AS sorted, count(*) AS n FROM {table} WHERE {predicate}"
    median = f"(SELECT (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 FROM ({values}))"
    return f"SELECT * REPLACE ({render_for_columns(f'if({predicate}, {{x}}::DOUBLE, {median}) AS {{x}}')}) FROM {table}"


_FILLED_WITH_LABEL = f"""
WITH labelled AS (SELECT *, if(risk_score > 0.5 AND NOT isnan(risk_score), 1, 0) AS label FROM feature_exports),
without_gaps AS ({_impute_median_sql("labelled", "NOT isnan({x}::DOUBLE)")})
{_impute_median_sql("without_gaps", "isfinite({x})")}
"""

IMPUTE_MEDIAN = f"SELECT * EXCLUDE (label) FROM ({_FILLED_WITH_LABEL})"

PREPROCESS_FEATURES = f"""
SELECT * EXCLUDE (transaction_hash, from_address, to_address) FROM (SELECT DISTINCT * FROM ({IMPUTE_MEDIAN}))
"""

_STANDARD_SCORE = """
    if(min({x}) OVER () < max({x}) OVER (), ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER (), 0) AS {x}
"""

STANDARDIZE_FEATURES = f"""
SELECT transaction_hash, {render_for_columns(_STANDARD_SCORE, [name for name in NUMERIC_FEATURES if name != "risk_score"])}, label
FROM ({_FILLED_WITH_LABEL})
"""
