"""Rank transactions by risk score and backtest the risk rules against reviewed labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
)

from chainsieve.functions.numeric import share
from chainsieve.functions.rules import RISK_RULES, Rule, reasons, risk_label
from chainsieve.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    fraud_features,
)
from chainsieve.operators.lookups import estimate_hot_keys, salted_left_join
from chainsieve.operators.predictions import get_reviewed_labels
from chainsieve.operators.ranking import get_top_n
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.schemas import IDENTIFIERS


def get_riskiest_transactions(
    features_df: DataFrame, limit: int = 100, rules: Sequence[Rule] = RISK_RULES
) -> DataFrame:
    """Return the top distinct transactions by risk score, then amount, with the rules that each one triggers."""
    with_reasons_df = features_df.select(
        *IDENTIFIERS,
        "transaction_amount",
        "risk_score",
        reasons(rules).alias("reasons")
    )
    sort_keys = [
        desc("risk_score"),
        desc("transaction_amount"),
        *map(asc, (*IDENTIFIERS, "reasons")),
    ]
    return get_top_n(with_reasons_df.distinct(), sort_keys, limit)


def features_with_outcomes(
    transactions: DataFrame,
    log_df: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute features for valid transactions and join the reviewed ``label`` by hash (null if unreviewed)."""
    # Sample before validation so that only the hash column is read.
    hot_keys = estimate_hot_keys(transactions, ["hash"])
    features_df = fraud_features(filter_valid_rows(transactions), settings=settings)
    return salted_left_join(
        features_df, get_reviewed_labels(log_df), ["transaction_hash"], hot_keys
    )


def backtest_rules(
    labelled_df: DataFrame, rules: Sequence[Rule] = RISK_RULES
) -> DataFrame:
    """Count how often each rule fires on labelled features, and compute its precision and recall for fraud.

    The ``overall`` row evaluates whether the risk score is high enough to be labelled risky.
    """
    conditions = {rule.name: rule.met() for rule in rules} | {
        "overall": risk_label(col("risk_score")) == 1
    }
    is_reviewed = isnotnull("label")
    is_fraud = col("label") == 1
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            count_if(condition).alias("fired"),
            count_if(condition & is_reviewed).alias("fired_reviewed"),
            count_if(condition & is_fraud).alias("fired_fraud"),
        )
        for name, condition in conditions.items()
    ]
    true_positives = col("fired_fraud")
    return (
        labelled_df.agg(
            array(*rule_counts).alias("tallies"), count_if(is_fraud).alias("frauds")
        )
        .select(inline("tallies"), "frauds")
        .withColumns(
            {
                "precision": share(true_positives, col("fired_reviewed")),
                "recall": share(true_positives, col("frauds")),
            }
        )
        .drop("frauds")
    )
