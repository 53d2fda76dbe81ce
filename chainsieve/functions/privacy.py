"""Column expressions for pseudonymisation, row hashing, masking and encryption."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    coalesce,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    octet_length,
    repeat,
    replace,
    right,
    sha2,
    substring,
    to_json,
    try_aes_decrypt,
    try_to_binary,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chainsieve.functions.numeric import column

SHORT_DIGEST_LENGTH = 16
UNMASKED_EDGE_CHARS = 4

# Escape sequences for single-quoted strings. The backslash must come first to avoid double escaping.
_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
# Base64 length of an encrypted empty string: a 12-byte nonce plus a 16-byte tag.
_MIN_CIPHERTEXT_LENGTH = 40


def digest(text: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(text, 256)


def short_digest(text: Column) -> Column:
    return substring(digest(text), 1, SHORT_DIGEST_LENGTH)


def to_text(field: StructField) -> Column:
    """Convert a column of any type to string, using JSON for nested types and hex for binary. Nulls propagate."""
    value = column(field.name)
    match field.dataType:
        case BooleanType():
            return initcap(value.cast("string"))
        case StructType() | ArrayType() | MapType():
            return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
        case BinaryType():
            return F.hex(value)
        case TimestampType():
            return unix_micros(value).cast("string")
        case _:
            return value.cast("string")


def audit_digest(schema: StructType) -> Column:
    """Hash a row formatted as ``{'a': 1, 'b': 'x', 'c': None}``, with columns sorted by name.

    For integers, booleans and printable strings without quotes this matches Python's dict ``repr``, so
    an audit hash can be verified without Spark.
    """
    entries = [
        concat(lit(f"'{name}': "), coalesce(_format_literal(schema[name]), lit("None")))
        for name in sorted(schema.names)
    ]
    return digest(concat(lit("{"), concat_ws(", ", *entries), lit("}")))


def content_id(schema: StructType) -> Column:
    """Return a short hash of a row formatted as ``a:1|b:x|c:None``, with columns sorted by name."""
    entries = [
        concat(lit(f"{name}:"), coalesce(to_text(schema[name]), lit("None")))
        for name in sorted(schema.names)
    ]
    return short_digest(concat_ws("|", *entries))


def mask(text: Column) -> Column:
    """Mask all but the first and last four characters with ``*``. Fully mask strings of up to eight characters."""
    mask_length = F.length(text) - 2 * UNMASKED_EDGE_CHARS
    edge_chars = lit(UNMASKED_EDGE_CHARS)
    partially_masked = concat(
        left(text, edge_chars), repeat(lit("*"), mask_length), right(text, edge_chars)
    )
    return when(mask_length > 0, partially_masked).otherwise(
        repeat(lit("*"), F.length(text))
    )


def encrypt(text: Column, key: Column) -> Column:
    """Encrypt with AES-GCM and a fresh nonce. Return the nonce, ciphertext and tag as single-line base64."""
    return replace(base64(aes_encrypt(text, key, lit("GCM"))), lit("\r\n"))


def decrypt(ciphertext: Column, key: Column) -> Column:
    """Decrypt a value produced by ``encrypt``. Return null if it cannot be decrypted with the key."""
    length = octet_length(ciphertext)
    plaintext = try_aes_decrypt(
        try_to_binary(ciphertext, lit("base64")), key, lit("GCM")
    )
    return when(
        (length >= _MIN_CIPHERTEXT_LENGTH) & (length % 4 == 0), plaintext.cast("string")
    )


def _format_literal(field: StructField) -> Column:
    text = to_text(field)
    if not isinstance(field.dataType, StringType):
        return text
    escaped = text
    for character, escape_sequence in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape_sequence))
    # Few values need escaping, and one regex search is cheaper than five replacements.
    needs_escaping = text.rlike("[" + "".join(_ESCAPES.values()) + "]")
    return concat(lit("'"), when(needs_escaping, escaped).otherwise(text), lit("'"))
