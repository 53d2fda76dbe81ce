"""Compact, lossless binary encoding of strings for shuffles and intermediate results.

Hashes, addresses and call data are hex strings, which Spark's default codecs compress poorly. Storing them as bytes
halves their size. A leading tag byte records the original format, so packed values are equal if and only if their
source strings are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

from chainsieve.functions.numeric import column

_PREFIXED_HEX = b"x"
_BARE_HEX = b"h"
_OTHER = b"t"


def packed(text: Column) -> Column:
    """Encode a string as tagged binary. Nulls stay null and empty strings stay empty."""
    is_even_length = octet_length(text) % 2 == 0
    return (
        when(text == "", lit(b""))
        .when(
            ~(is_even_length & text.rlike(r"\A(?:0x)?[0-9a-f]*\z")),
            concat(lit(_OTHER), text.cast("binary")),
        )
        .when(
            text.startswith("0x"),
            concat(lit(_PREFIXED_HEX), unhex(substr(text, lit(3)))),
        )
        .otherwise(concat(lit(_BARE_HEX), unhex(text)))
    )


def unpack_value(value: Column) -> Column:
    """Decode a value produced by ``packed`` back to the original string."""
    format_tag = substring(value, 1, 1)
    payload = substr(value, lit(2))
    hex_digits = lower(F.hex(payload))
    return (
        when(format_tag == lit(_PREFIXED_HEX), concat(lit("0x"), hex_digits))
        .when(format_tag == lit(_BARE_HEX), hex_digits)
        .otherwise(payload.cast("string"))
    )


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: packed(column(name)) for name in columns})


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: unpack_value(column(name)) for name in columns})
