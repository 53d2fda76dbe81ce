"""Pseudonymization, masking and encryption of sensitive columns, and audit hashes for tamper detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    raise_error,
    when,
)
from pyspark.sql.types import StructField

from chainsieve.functions.privacy import (
    audit_digest,
    content_id,
    decrypt,
    digest,
    encrypt,
    mask,
    to_text,
    short_digest,
)
from chainsieve.operators.lookups import estimate_hot_keys, salted_left_join
from chainsieve.session import create_small_df

ADDRESS_COLUMNS = ("from_address", "to_address")
# Columns treated as sensitive when the caller does not specify any.
DEFAULT_ENCRYPTED_COLUMNS = ("address", "hash", "private_key", "password")
DEFAULT_MASKED_COLUMNS = (*DEFAULT_ENCRYPTED_COLUMNS, "secret")

_AES_KEY_BYTES = (16, 24, 32)


def pseudonymize(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    salt: bytes = b"",
    ignore_case: bool = False,
) -> DataFrame:
    """Replace addresses with their SHA-256 digests, which remain usable as join keys.

    Addresses are public, so anyone can recompute unsalted pseudonyms. A secret ``salt`` prevents that.
    """
    pseudonyms = {}
    for field in _resolve_fields(df, columns, ADDRESS_COLUMNS):
        value_bytes = (lower(to_text(field)) if ignore_case else to_text(field)).cast(
            "binary"
        )
        pseudonyms[field.name] = digest(
            concat(_secret_as_subquery(df.sparkSession, salt), value_bytes)
            if salt
            else value_bytes
        )
    return df.withColumns(pseudonyms)


def with_audit_hash(df: DataFrame) -> DataFrame:
    """Add ``audit_hash``, a digest of all of a row's columns."""
    return df.withColumn("audit_hash", audit_digest(df.schema))


def with_secure_id(df: DataFrame) -> DataFrame:
    """Add ``secure_id``, a short content-based identifier. Identical rows get the same ID."""
    return df.withColumn("secure_id", content_id(df.schema))


def secure_transactions(transactions: DataFrame, salt: bytes = b"") -> DataFrame:
    """Prepare transactions for archiving: add an audit hash of the original row, then pseudonymize the addresses.

    Despite its name, ``encrypted_at`` is a short digest of the timestamp.
    """
    hashed_df = with_audit_hash(transactions).withColumn(
        "encrypted_at", short_digest(col("timestamp").cast("string"))
    )
    return pseudonymize(hashed_df, salt=salt)


def compute_audit_hashes(transactions: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``hash`` and ``audit_hash`` as a baseline for later verification."""
    return with_audit_hash(transactions).select("hash", "audit_hash").distinct()


def verify_audit_hashes(transactions: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Check transactions against baseline audit hashes and add a ``status`` column.

    The status is ``unsealed`` if the transaction hash is not in the baseline, ``intact`` if the
    audit hash matches, and ``altered`` otherwise.
    """
    known_hashes_df = baseline_df.select("hash", lit(True).alias("_known")).distinct()
    audit_hashes_df = baseline_df.select(
        "audit_hash", lit(True).alias("_matches")
    ).distinct()
    compared_df = salted_left_join(
        with_audit_hash(transactions), audit_hashes_df, ["audit_hash"]
    )
    verified_df = salted_left_join(
        compared_df,
        known_hashes_df,
        ["hash"],
        estimate_hot_keys(transactions, ["hash"]),
    )
    status = (
        when(isnull("_known"), "unsealed")
        .when(col("_matches"), "intact")
        .otherwise("altered")
    )
    return verified_df.select(*transactions.columns, status.alias("status"))


def mask_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Mask the middle of each value with asterisks, for logs and support tools."""
    fields = _resolve_fields(df, columns, DEFAULT_MASKED_COLUMNS)
    return df.withColumns({field.name: mask(to_text(field)) for field in fields})


def encrypt_columns(
    df: DataFrame, key: bytes, columns: Sequence[str] | None = None
) -> DataFrame:
    """Encrypt each value as a string with AES-GCM. Equal values get different ciphertexts."""
    key_col = _aes_key(df.sparkSession, key)
    fields = _resolve_fields(df, columns, DEFAULT_ENCRYPTED_COLUMNS)
    return df.withColumns(
        {field.name: encrypt(to_text(field), key_col) for field in fields}
    )


def decrypt_columns(
    df: DataFrame,
    key: bytes,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decrypt columns to strings. Values that cannot be decrypted pass through, or fail the job if ``strict``."""
    key_col = _aes_key(df.sparkSession, key)
    decrypted_cols = {}
    for field in _resolve_fields(df, columns, DEFAULT_ENCRYPTED_COLUMNS):
        ciphertext = to_text(field)
        decryption_error = when(
            ciphertext.isNotNull(),
            raise_error(f"The key cannot open a value of {field.name}"),
        )
        decrypted_cols[field.name] = coalesce(
            decrypt(ciphertext, key_col), decryption_error if strict else ciphertext
        )
    return df.withColumns(decrypted_cols)


def _resolve_fields(
    df: DataFrame, columns: Sequence[str] | None, defaults: Sequence[str]
) -> list[StructField]:
    """Return the schema fields for ``columns``, or for whichever ``defaults`` exist if ``columns`` is None.

    Unknown names in ``columns`` raise an error so that a typo cannot leave a column in plaintext.
    """
    if columns is None:
        return [field for field in df.schema if field.name in defaults]
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise ValueError(f"No such columns: {', '.join(missing_cols)}")
    return [df.schema[name] for name in columns]


def _aes_key(spark: SparkSession, key: bytes) -> Column:
    if not isinstance(key, bytes) or len(key) not in _AES_KEY_BYTES:
        raise ValueError("A key of 16, 24 or 32 bytes is required")
    return _secret_as_subquery(spark, key)


def _secret_as_subquery(spark: SparkSession, secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and event logs."""
    return create_small_df(spark, [(secret,)], "secret binary").scalar()
