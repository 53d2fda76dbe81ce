"""Scoring requests: validation, conversion to transactions, and rule-based scoring."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, when, zeroifnull

from chainsieve.functions import rules
from chainsieve.functions.fields import ERROR_SEPARATOR
from chainsieve.functions.numeric import is_finite
from chainsieve.functions.units import ETH_DECIMALS, GWEI_DECIMALS, to_wei
from chainsieve.operators.predictions import with_risk_classification
from chainsieve.schemas import IDENTIFIERS

QUICK_SCORE_FIELDS = (*IDENTIFIERS, "value", "gas_price", "gas_used", "block_number")
MODEL_SCORE_FIELDS = (*QUICK_SCORE_FIELDS, "timestamp")

# Exclusive upper limits, in ETH and Gwei respectively, that prevent overflow when converting to Wei.
AMOUNT_LIMITS = {"value": 1e20, "gas_price": 9e9}


class ValidationResult(NamedTuple):
    """The output for accepted requests, and the rejected requests with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def normalize_requests(requests_df: DataFrame) -> ValidationResult:
    """Validate requests and convert them from ETH and Gwei to transactions in Wei. Formats and signs are not checked."""
    errors = _missing_field_errors(MODEL_SCORE_FIELDS)
    for name in ("value", "gas_price", "gas_used"):
        error = when(~is_finite(col(name)), f"Invalid value for {name}: must be finite")
        if name in AMOUNT_LIMITS:
            error = error.when(
                F.abs(name) >= AMOUNT_LIMITS[name],
                f"Invalid value for {name}: too large",
            )
        errors.append(error)

    accepted_df, rejected_df = _split_by_validity(requests_df, errors)
    transactions = accepted_df.select(
        "request_id",
        col("transaction_hash").alias("hash"),
        "from_address",
        "to_address",
        to_wei(col("value"), ETH_DECIMALS).alias("value"),
        to_wei(col("gas_price"), GWEI_DECIMALS).cast("bigint").alias("gas_price"),
        "gas_used",
        "block_number",
        "timestamp",
        zeroifnull("nonce").alias("nonce"),
        when(col("input_data") != "", col("input_data")).otherwise("0x").alias("input"),
    )
    return ValidationResult(transactions, rejected_df)


def quick_scores(
    requests_df: DataFrame, base_points: int = rules.QUICK_BASE_POINTS
) -> ValidationResult:
    """Compute a rule-based score from amount, gas price and gas used. Requests missing required fields are rejected."""
    accepted_df, rejected_df = _split_by_validity(
        requests_df, _missing_field_errors(QUICK_SCORE_FIELDS)
    )
    return ValidationResult(
        _build_score_results(
            accepted_df, rules.rule_score(rules.QUICK_RULES, base_points)
        ),
        rejected_df,
    )


def lite_scores(
    requests_df: DataFrame, base_points: int = rules.LITE_BASE_POINTS
) -> DataFrame:
    """Compute a rule-based score from amount and gas price only. Incomplete requests are scored too."""
    return _build_score_results(
        requests_df, rules.rule_score(rules.LITE_RULES, base_points)
    )


def _missing_field_errors(required_fields: Sequence[str]) -> list[Column]:
    return [
        when(isnull(name), f"Missing required field: {name}")
        for name in required_fields
    ]


def _split_by_validity(
    requests_df: DataFrame, errors: Sequence[Column]
) -> ValidationResult:
    reason = concat_ws(ERROR_SEPARATOR, *errors)
    return ValidationResult(
        requests_df.filter(reason == ""),
        requests_df.withColumn("reason", reason).filter(col("reason") != ""),
    )


def _build_score_results(requests_df: DataFrame, score: Column) -> DataFrame:
    return with_risk_classification(
        requests_df.select("request_id", "transaction_hash", score.alias("fraud_score"))
    )
