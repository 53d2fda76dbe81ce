"""Validate and score individual transactions received as raw JSON messages, without requiring history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, array_join, col, lit, when

from chainsieve import schemas
from chainsieve.functions.fields import (
    ERROR_SEPARATOR,
    TRANSACTION_RULES,
    Field,
    FieldRule,
    build_error_messages,
    passes,
)
from chainsieve.functions.json_values import (
    as_long,
    as_number,
    as_text,
    extract_number_literal,
    is_present,
    with_parsed_object,
)
from chainsieve.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    features_from_history,
)
from chainsieve.operators.profiles import History
from chainsieve.operators.validation import with_validation_result

_RESULT_FEATURES = [
    name
    for name in schemas.FEATURES.names
    if name not in ("from_address", "to_address")
]

SCORED_MESSAGE_SCHEMA = schemas.build_schema(
    message_id=schemas.LONG,
    received_at=schemas.UTC_TIME,
    status=schemas.STRING,
    errors=schemas.STRING,
    **{name: schemas.FEATURES[name].dataType for name in _RESULT_FEATURES},
)


def check_messages(
    messages: DataFrame, rules: Sequence[FieldRule] = TRANSACTION_RULES
) -> DataFrame:
    """Parse each message payload into columns, with numbers as doubles, and add the validation result."""
    keys = [*(rule.name for rule in rules), "input"]
    parsed_df = with_parsed_object(messages, "body", col("payload"), keys)
    body = col("body")
    values = {
        rule.name: (as_text if rule.kind == "string" else as_number)(body[rule.name])
        for rule in rules
    }
    typed_df = parsed_df.withColumns({**values, "input": as_text(body["input"])})
    fields = {rule: _get_payload_field(rule) for rule in rules}
    # An array keeps the error messages out of the whole-stage codegen method, which would exceed the JIT size limit.
    joined_errors = array_join(
        array_compact(array(*build_error_messages(fields))), ERROR_SEPARATOR
    )
    errors = (
        when(body.isNull(), "Invalid JSON")
        .when(passes(fields), "")
        .otherwise(joined_errors)
    )
    return with_validation_result(typed_df, errors).drop("payload", "body")


def score_messages(
    validated_df: DataFrame,
    history: History | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each message's ``status``, with features and a risk score if it is valid, or its errors otherwise."""
    features = features_from_history(
        validated_df, history, ["message_id", "received_at", "errors"], settings
    )
    is_valid = col("errors") == ""
    return features.select(
        "message_id",
        "received_at",
        when(is_valid, "success").otherwise("invalid_transaction").alias("status"),
        "errors",
        *(when(is_valid, col(name)).alias(name) for name in _RESULT_FEATURES),
    )


def _get_payload_field(rule: FieldRule) -> Field:
    """Build the payload ``Field`` for a rule. Expects a parsed ``rule.name`` column that is null on a type mismatch."""
    present = is_present(col("body")[rule.name])
    value = col(rule.name)
    if rule.kind == "string":
        return Field(present, value.isNotNull(), value, lit(None))
    has_valid_type = (
        value.isNotNull() & _is_integer_literal(rule.name)
        if rule.kind == "integer"
        else value.isNotNull()
    )
    return Field(present, has_valid_type, lit(None), value)


def _is_integer_literal(key: str) -> Column:
    """Check for an integer. Beyond 64 bits, parsing cannot distinguish integers from floats, so use the raw payload."""
    return as_long(col("body")[key]).isNotNull() | extract_number_literal(
        col("payload"), key
    ).rlike(r"^-?\d+$")
