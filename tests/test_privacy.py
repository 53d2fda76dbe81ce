"""Column encryption, pseudonymization and audit hashes."""

import base64
import hashlib

import pytest
from pyspark.errors import PySparkException

from chainsieve import schemas
from chainsieve.operators import privacy
from chainsieve.plans.privacy import SENSITIVE_COLUMNS
from chainsieve.session import create_small_df
from chainsieve.sources.tables import read_table
from tests.support import (
    address,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    transaction,
    values,
)

# Dummy keys for testing only.
KEY = b"made-up-key-for-these-tests-0001"
OTHER_KEY = b"made-up-key-for-these-tests-0002"


def test_encryption_is_randomised_and_reversible(spark, awkward_dir):
    original_df = read_table(spark, awkward_dir, "chain_transactions")
    encrypted = privacy.encrypt_columns(original_df, KEY, SENSITIVE_COLUMNS).toArrow()
    ciphertexts = [
        text
        for name in SENSITIVE_COLUMNS
        for text in encrypted[name].to_pylist()
        if text is not None
    ]
    plaintexts = [
        text
        for name in SENSITIVE_COLUMNS
        for text in values(original_df, name)
        if text is not None
    ]
    assert len(set(ciphertexts)) == len(plaintexts)
    nonce_and_tag_size = 12 + 16
    sizes = [
        len(base64.b64decode(text, validate=True)) - nonce_and_tag_size
        for text in ciphertexts
    ]
    assert sorted(sizes) == sorted(len(text.encode()) for text in plaintexts)
    decrypted_df = privacy.decrypt_columns(
        spark.createDataFrame(encrypted), KEY, SENSITIVE_COLUMNS
    )
    assert_same_rows(decrypted_df, original_df)


def test_decrypts_published_aes_gcm_test_vector(spark):
    # Test case 14 of the GCM specification: key, nonce and plaintext are all zero bytes.
    encrypted = bytes(12) + bytes.fromhex(
        "cea7403d4d606b6e074ec5d3baf39d18d0d1c8a799996bf0265b98b5d48ab919"
    )
    df = create_small_df(
        spark, [(base64.b64encode(encrypted).decode(),)], "hash string"
    )
    assert values(privacy.decrypt_columns(df, bytes(32)), "hash") == ["\0" * 16]


def test_undecryptable_values_pass_through_or_raise_in_strict_mode(spark):
    df = create_small_df(spark, [("text",)], "hash string")
    (ciphertext,), (wrong_key_ciphertext,) = (
        values(privacy.encrypt_columns(df, key), "hash") for key in (KEY, OTHER_KEY)
    )
    undecryptable = [
        wrong_key_ciphertext,
        ciphertext[:-8],
        ciphertext.swapcase(),
        "!" * 40,
        "",
        None,
    ]
    mixed_df = create_small_df(
        spark, [(text,) for text in (ciphertext, *undecryptable)], "hash string"
    )
    assert values(privacy.decrypt_columns(mixed_df, KEY), "hash") == [
        "text",
        *undecryptable,
    ]
    with pytest.raises(PySparkException, match="cannot open"):
        privacy.decrypt_columns(mixed_df, KEY, strict=True).collect()


def test_non_string_columns_are_encrypted_as_strings(spark):
    df = create_small_df(spark, [(7, {"a": 1})], "number int, nested struct<a int>")
    decrypted_df = privacy.decrypt_columns(
        privacy.encrypt_columns(df, KEY, df.columns), KEY, df.columns, strict=True
    )
    assert collect_rows(decrypted_df) == [("7", '{"a":1}')]


@pytest.mark.parametrize("key", [None, b"", b"too short", KEY.decode()])
def test_encryption_rejects_invalid_key(spark, key):
    with pytest.raises(ValueError, match="key"):
        privacy.encrypt_columns(spark.range(1), key)


def test_masking_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="adress"):
        privacy.mask_columns(create_small_df(spark, [], "address string"), ["adress"])


def test_secrets_do_not_leak_into_query_plans(spark, sample_dir):
    df = read_table(spark, sample_dir, "chain_transactions")
    for result_df in (
        privacy.encrypt_columns(df, KEY),
        privacy.pseudonymize(df, salt=KEY),
    ):
        result_df.collect()
        plan_text = (
            get_physical_plan(result_df) + result_df._jdf.queryExecution().toString()
        ).lower()
        assert KEY.decode() not in plan_text
        assert KEY.hex() not in plan_text


def test_pseudonyms_can_be_salted_and_case_insensitive(spark):
    mixed_case_tx = transaction(sender="A", recipient="a")
    df = create_small_df(
        spark, [mixed_case_tx, transaction(to_address=None)], schemas.TRANSACTION
    )
    expected = hashlib.sha256(KEY + address("a").encode()).hexdigest()
    pseudonyms_df = privacy.pseudonymize(df, salt=KEY, ignore_case=True).select(
        "from_address", "to_address"
    )
    assert collect_rows(pseudonyms_df) == [(expected, expected), (expected, None)]


def test_audit_hash_detects_change_to_any_field(spark):
    original = transaction()
    changed = [
        original | {name: None} for name in schemas.TRANSACTION.names if name != "hash"
    ]
    df = create_small_df(
        spark, [original, transaction(2), *changed], schemas.TRANSACTION
    )
    hashes_df = privacy.compute_audit_hashes(
        create_small_df(spark, [original], schemas.TRANSACTION)
    )
    statuses = values(
        privacy.verify_audit_hashes(df, hashes_df.union(hashes_df)), "status"
    )
    assert sorted(statuses) == ["altered"] * len(changed) + ["intact", "unsealed"]
