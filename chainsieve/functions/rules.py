"""Explainable, rule-based risk scoring: each matching rule adds points to a row's score."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, least, lit, when

from chainsieve.functions.numeric import column, nan_to_null

HIGH_RISK_THRESHOLD = 0.7
FRAUD_THRESHOLD = 0.6
MEDIUM_RISK_THRESHOLD = 0.3
RISKY_LABEL_THRESHOLD = 0.5


@dataclass(frozen=True)
class Rule:
    """Threshold rule on one column, adding ``points / 100`` to the score. Null and NaN count as 0, true as 1."""

    name: str
    points: int
    column: str
    above: float | None = None
    below: float | None = None
    at_most: float | None = None

    def met(self) -> Column:
        value = coalesce(nan_to_null(column(self.column).cast("double")), lit(0.0))
        condition = lit(True)
        if self.above is not None:
            condition &= value > self.above
        if self.below is not None:
            condition &= value < self.below
        if self.at_most is not None:
            condition &= value <= self.at_most
        return condition


# Rules used to compute a feature row's risk_score.
RISK_RULES = (
    Rule("high_gas", 20, "gas_price_anomaly", above=2),
    Rule("high_value", 20, "transaction_value_anomaly", above=5),
    Rule("new_sender", 15, "sender_transaction_count", below=3),
    Rule("contract_call", 10, "is_contract_interaction", above=0),
    Rule("high_frequency", 15, "transaction_frequency_anomaly", above=10),
    Rule("lopsided", 10, "sender_to_receiver_ratio", above=100),
    Rule("huge_amount", 10, "transaction_amount", above=100),
)

# Rules and base points for raw requests, with amounts in ETH and Gwei.
LITE_RULES = (
    Rule("large_amount", 30, "value", above=5),
    Rule("medium_amount", 10, "value", above=1, at_most=5),
    Rule("high_gas_price", 20, "gas_price", above=50),
)
LITE_BASE_POINTS = 15
QUICK_RULES = (*LITE_RULES, Rule("heavy_gas_use", 10, "gas_used", above=50_000))
QUICK_BASE_POINTS = 10


def rule_score(rules: Sequence[Rule] = RISK_RULES, base_points: int = 0) -> Column:
    """Compute a score in [0, 1]. Points are summed as integers to avoid floating-point error at thresholds."""
    points = sum(
        (when(rule.met(), rule.points).otherwise(0) for rule in rules), lit(base_points)
    )
    return least(points, lit(100)) / 100


def reasons(rules: Sequence[Rule] = RISK_RULES) -> Column:
    """Return the comma-separated names of the rules that a row matches."""
    return concat_ws(",", *(when(rule.met(), rule.name) for rule in rules))


def is_valid_score(score: Column) -> Column:
    return score.between(0, 1)


def risk_level(score: Column) -> Column:
    """Bucket a score into ``High``, ``Medium`` or ``Low``. Return null for an invalid score."""
    level = (
        when(score > HIGH_RISK_THRESHOLD, "High")
        .when(score > MEDIUM_RISK_THRESHOLD, "Medium")
        .otherwise("Low")
    )
    return when(is_valid_score(score), level)


def is_fraud(score: Column) -> Column:
    """Check whether a score exceeds the fraud threshold. Return null for an invalid score."""
    return when(is_valid_score(score), score > FRAUD_THRESHOLD)


def risk_label(risk_score: Column) -> Column:
    """Derive a binary training label from a rule score. Missing scores map to 0."""
    return when(nan_to_null(risk_score) > RISKY_LABEL_THRESHOLD, 1).otherwise(0)
