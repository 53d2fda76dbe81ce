"""Strict, typed parsing of potentially malformed JSON, built on Spark's variant type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    least,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from chainsieve.schemas import STRING, build_schema

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
# Do not use when parsing into variants: building one recurses to the full nesting depth of the input.
_UNLIMITED_DEPTH_OPTIONS = _STRICT_JSON_OPTIONS | {"maxNestingDepth": _UNLIMITED}
_JSON_SEGMENT_PATTERN = r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++'


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, keys: Sequence[str]
) -> DataFrame:
    """Add a struct of the top-level ``keys`` as variants, or null unless ``text`` is one well-formed JSON object.

    Variants do not support duplicate keys or very deep nesting. In those rare cases, nested objects and arrays
    are parsed as empty.
    """
    schema = build_schema(**dict.fromkeys(keys, VariantType()))
    is_well_formed = _parse_single_object(
        text, build_schema(), _UNLIMITED_DEPTH_OPTIONS
    ).isNotNull()
    fallback = from_json(
        _empty_nested_values(text),
        build_schema(schema, _checksum=STRING),
        _STRICT_JSON_OPTIONS,
    )
    parsed = coalesce(
        _parse_single_object(text, schema, _STRICT_JSON_OPTIONS),
        when(is_well_formed, fallback),
    )
    return df.withColumn(output_col, _evaluate_once(parsed))


def extract_number_literal(text: Column, key: str) -> Column:
    """Extract the numeric literal at a top-level key of a well-formed JSON object, as a string."""
    return from_json(text, build_schema(**{key: STRING}), _UNLIMITED_DEPTH_OPTIONS)[key]


def is_present(value: Column) -> Column:
    """Return false for a missing key or a JSON ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Decode a JSON string. Return null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number of any size or notation to double. Return null for numeric strings and booleans."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.cast("double"))


def as_long(value: Column) -> Column:
    """Cast a JSON number to long if it has no fraction or exponent and fits in 64 bits. Otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def _parse_single_object(
    text: Column, schema: StructType, options: dict[str, str]
) -> Column:
    """Parse ``text`` with the given schema. Return null unless it is exactly one JSON object."""
    # Spark stops reading after the first value, so wrap the text in an array between two sentinels holding
    # its checksum. Any trailing content then either breaks the parse or displaces a sentinel.
    checksum = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_checksum":"'), checksum, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    # Any JSON value can be read as a string, so a _checksum key in the input itself is harmless.
    wrapper_schema = build_schema(
        items=ArrayType(build_schema(schema, _checksum=STRING)), _error=STRING
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        before, payload, after = (get(parsed["items"], index) for index in range(3))
        is_valid = (
            parsed["_error"].isNull()
            & (before["_checksum"] == checksum)
            & (after["_checksum"] == checksum)
        )
        return when(is_valid, payload)

    return transform(
        array(from_json(wrapped, wrapper_schema, options)), unwrap_if_valid
    )[0]


def _empty_nested_values(text: Column) -> Column:
    """Replace every nested object and array in a well-formed JSON object with an empty one."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth = (
            acc["depth"]
            + segment.isin("{", "[").cast("int")
            - segment.isin("}", "]").cast("int")
        )
        output = when(
            least(acc["depth"], depth) <= 1, concat(acc["kept"], segment)
        ).otherwise(acc["kept"])
        return struct(depth.alias("depth"), output.alias("kept"))

    segments = regexp_extract_all(text, lit(_JSON_SEGMENT_PATTERN), 0)
    return aggregate(
        segments, struct(lit(0).alias("depth"), lit("").alias("kept")), merge_segment
    )["kept"]


def _evaluate_once(value: Column) -> Column:
    """Wrap the expression in a one-row generator so the optimizer does not inline it into each filter that uses it."""
    return explode_outer(array(value))
