"""Field validation rules, and expressions that apply them to typed columns or parsed JSON."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    octet_length,
    substr,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from chainsieve.functions.numeric import null_if_nan

ERROR_SEPARATOR = "; "

HASH_PATTERN = "^0x[a-fA-F0-9]{64}$"
ADDRESS_PATTERN = "^0x[a-fA-F0-9]{40}$"
_HEX_DIGITS = {HASH_PATTERN: 64, ADDRESS_PATTERN: 40}


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for a required field: its type, and an optional full-match regex or inclusive bounds."""

    name: str
    kind: Literal["string", "number", "integer"]
    pattern: str | None = None
    minimum: float | None = None
    maximum: float | None = None


# Required transaction and block header fields, in the order in which errors are reported.
TRANSACTION_RULES = (
    FieldRule("hash", "string", pattern=HASH_PATTERN),
    FieldRule("from_address", "string", pattern=ADDRESS_PATTERN),
    FieldRule("to_address", "string", pattern=ADDRESS_PATTERN),
    FieldRule("value", "number", minimum=0),
    FieldRule("gas_price", "number", minimum=0),
    FieldRule("gas_used", "number", minimum=0),
    FieldRule("block_number", "integer", minimum=0),
    FieldRule("timestamp", "number", minimum=0),
)
BLOCK_RULES = (
    FieldRule("number", "integer", minimum=0),
    FieldRule("hash", "string", pattern=HASH_PATTERN),
    FieldRule("timestamp", "number", minimum=0),
    FieldRule("gas_limit", "number", minimum=0),
    FieldRule("gas_used", "number", minimum=0),
)


class Field(NamedTuple):
    """Column expressions used to validate one field. ``text`` and ``number`` are null for values of another type."""

    present: Column
    well_typed: Column
    text: Column
    number: Column


def resolve_field(schema: StructType, rule: FieldRule) -> Field:
    """Resolve a rule's column against the schema. Null, NaN and absent columns all count as missing."""
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("double")
    if rule.name not in schema.names:
        return Field(lit(False), lit(True), null_text, null_number)
    value = null_if_nan(schema[rule.name])
    dtype = schema[rule.name].dataType
    if isinstance(dtype, StringType):
        return Field(value.isNotNull(), lit(rule.kind == "string"), value, null_number)
    if not isinstance(dtype, NumericType):
        return Field(value.isNotNull(), lit(False), null_text, null_number)
    is_integral = isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )
    type_matches = rule.kind == "number" or (rule.kind == "integer" and is_integral)
    return Field(value.isNotNull(), lit(type_matches), null_text, value)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. A trailing newline fails the match."""
    hex_length = _HEX_DIGITS.get(pattern)
    if hex_length is None:
        return text.rlike(rf"\A(?:{pattern})\z")
    # Nearly every job validates hashes and addresses, and hex decoding is far cheaper than regex matching.
    decoded = try_to_binary(substr(text, lit(3)), lit("hex"))
    return (
        (octet_length(text) == hex_length + 2)
        & text.startswith("0x")
        & decoded.isNotNull()
    )


def join_error_messages(fields: Mapping[FieldRule, Field]) -> Column:
    """Concatenate a row's validation errors. Return an empty string for a valid row."""
    return concat_ws(ERROR_SEPARATOR, *build_error_messages(fields))


def passes(fields: Mapping[FieldRule, Field]) -> Column:
    """Return true where ``join_error_messages`` is empty, using a plain conjunction to allow predicate pushdown."""
    conditions = []
    for rule, field in fields.items():
        conditions += [field.present, field.well_typed]
        if rule.minimum is not None:
            conditions.append(field.number >= rule.minimum)
        if rule.maximum is not None:
            conditions.append(field.number <= rule.maximum)
        if rule.pattern is not None:
            conditions.append(matches_pattern(field.text, rule.pattern))
    return reduce(operator.and_, conditions, lit(True))


def build_error_messages(fields: Mapping[FieldRule, Field]) -> list[Column]:
    """Build one error column per check, null unless it fails: missing fields, then types, then constraints."""
    missing, type_errors, violations = [], [], []
    for rule, field in fields.items():
        missing.append((~field.present, f"Missing required field: {rule.name}"))
        type_errors.append(
            (field.present & ~field.well_typed, f"Invalid type for {rule.name}")
        )
        if rule.pattern is not None:
            malformed = field.present & (
                field.text.isNull() | ~matches_pattern(field.text, rule.pattern)
            )
            violations.append(
                (
                    malformed,
                    f"Invalid format for {rule.name}: does not match pattern {rule.pattern}",
                )
            )
        if rule.minimum is not None:
            violations.append(
                (
                    field.number < rule.minimum,
                    f"Invalid value for {rule.name}: must be >= {rule.minimum}",
                )
            )
        if rule.maximum is not None:
            violations.append(
                (
                    field.number > rule.maximum,
                    f"Invalid value for {rule.name}: must be <= {rule.maximum}",
                )
            )
    return [
        when(condition, message)
        for condition, message in missing + type_errors + violations
    ]
