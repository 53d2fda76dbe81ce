"""Tests that string packing and row fingerprints reduce shuffle size without changing results."""

import hashlib
import json

import pytest
from pyspark.sql.functions import col, concat, lit, sha2

from chainsieve import schemas
from chainsieve.functions.packing import pack_columns, unpack_columns
from chainsieve.jobs.archive_rebuild import read_rebuilt_features, rebuild_features
from chainsieve.operators import cleaning, summaries
from chainsieve.operators.features import fraud_features
from chainsieve.session import create_small_df
from chainsieve.sources.json_files import read_json_arrays
from tests.support import NAN, assert_same_rows, collect_rows, transaction, values

STRING_VARIANTS = [
    None,
    "",
    "0x",
    "ab",
    "AB",
    "0xab",
    "0Xab",
    "0xAB",
    "abc",
    "0abc",
    "0xabc",
    "ab\n",
    " ab",
    "x",
    "é",
    "\0",
]


def shuffled_bytes(spark) -> int:
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_packing_is_lossless_and_halves_hex_size(spark):
    texts = [*STRING_VARIANTS, "0x" + "0f" * 50_000]
    packed_df = pack_columns(
        create_small_df(spark, [(text,) for text in texts], "text string"), ["text"]
    )
    assert values(unpack_columns(packed_df, ["text"]), "text") == texts
    assert (
        len(set(values(packed_df, "text"))),
        len(values(packed_df, "text")[-1]),
    ) == (len(texts), 50_001)


@pytest.mark.parametrize("limit", [1, 100])
def test_sparse_duplicate_count_is_exact_regardless_of_fingerprint_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(cleaning, "MAX_REPEATED_FINGERPRINTS", limit)
    similar = [("a", None, 1.0, True), (None, "a", 1.0, True), ("a", None, 1.0, False)]
    dupes = [
        ("b", "", 0.0, True),
        ("b", "", -0.0, True),
        *[(None, None, NAN, None)] * 3,
    ]
    df = create_small_df(
        spark,
        [*similar, *dupes, ("c", "d", 2.0, True)],
        "a string, b string, x double, flag boolean",
    )
    assert_same_rows(
        cleaning.count_sparse_duplicates(df), cleaning.count_duplicates(df)
    )


def test_table_findings_does_not_shuffle_full_rows(spark):
    digests = [
        sha2(concat(lit(name), col("id") % 4_990), 512).alias(name) for name in "ab"
    ]
    df = spark.range(0, 5_000, 1, 4).select(digests)
    bytes_before = shuffled_bytes(spark)
    assert collect_rows(summaries.table_findings(df)) == [("duplicate_rows", "*", 10)]
    assert 0 < shuffled_bytes(spark) - bytes_before < 5_000 * 40


def test_rebuild_keeps_records_differing_only_in_formatting_or_unused_fields(
    spark, tmp_path, output
):
    base = transaction() | {"input": "0x00", "audit_hash": "00", "encrypted_at": "00"}
    string_columns = (
        "hash",
        "from_address",
        "to_address",
        "input",
        "audit_hash",
        "encrypted_at",
    )
    records = [
        base | {name: text} for name in string_columns for text in STRING_VARIANTS
    ]
    records += [base, base | {"nonce": 991}, base | {"block_number": 992}]
    archive = tmp_path / "archive.json"
    archive.write_text(json.dumps(records + records[::3], indent=2, default=int))
    run = rebuild_features(spark, str(archive), output)
    expected = fraud_features(
        read_json_arrays(spark, str(archive), schemas.SECURED_TRANSACTION).distinct()
    )
    assert_same_rows(read_rebuilt_features(spark, run), expected)
    assert (run["row_count"], run["address_count"]) == (
        len(records),
        len(STRING_VARIANTS),
    )


def test_rebuild_shuffles_digests_as_binary(spark, tmp_path, output):
    # Synthetic digests for testing only.
    digest_columns = ("hash", "from_address", "to_address", "audit_hash")
    records = [
        transaction()
        | {
            name: hashlib.sha256(f"{name}{number}".encode()).hexdigest()
            for name in digest_columns
        }
        for number in range(3_000)
    ]
    archive = tmp_path / "archive.json"
    archive.write_text(json.dumps(records, indent=2, default=int))
    bytes_before = shuffled_bytes(spark)
    assert rebuild_features(spark, str(archive), output)["row_count"] == len(records)
    assert 0 < shuffled_bytes(spark) - bytes_before < len(records) * 900
