"""Tests for column expressions, using plain Python as the reference."""

import hashlib
import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from chainsieve import schemas
from chainsieve.functions import json_values, rules, times
from chainsieve.functions.fields import ADDRESS_PATTERN, matches_pattern
from chainsieve.functions.privacy import audit_digest, content_id, mask
from chainsieve.functions.units import ETH_DECIMALS, to_wei
from chainsieve.session import create_small_df
from tests.support import INF, NAN, address, collect_rows, transaction, values


def evaluate(spark, expression, inputs: list, data_type: str) -> list:
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return values(df.select(expression(col("x")).alias("y")), "y")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_to_wei_uses_shortest_decimal_representation(spark):
    rng = Random(1)
    amounts = [
        0.0,
        -0.0,
        1.1,
        2.7e-18,
        -2.7e-18,
        5e-324,
        0.1 + 0.2,
        math.nextafter(1, 0),
        math.nextafter(1e20, 0),
    ]
    amounts += [2.0**power for power in range(-70, 66)]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 20) for _ in range(10_000)]
    amounts += [float(f"{amount:.{rng.randrange(16)}e}") * 0.5 for amount in amounts]
    expected = [int(Decimal(repr(amount)).scaleb(ETH_DECIMALS)) for amount in amounts]
    actual = evaluate(spark, lambda x: to_wei(x, ETH_DECIMALS), amounts, "double")
    assert [
        case
        for case in zip(amounts, actual, expected, strict=True)
        if case[1] != case[2]
    ] == []


def test_decode_based_address_validation_matches_regex(spark):
    texts = [address("a")[:-1] + chr(code) for code in range(256)]
    texts += [
        "",
        "0x",
        address("a") + "\n",
        " " + address("a"),
        "0X" + "a" * 40,
        "0x" + "a" * 37 + "７",
        "a" * 42,
    ]
    expected = [bool(re.fullmatch(ADDRESS_PATTERN, text)) for text in texts]
    assert (
        evaluate(spark, lambda x: matches_pattern(x, ADDRESS_PATTERN), texts, "string")
        == expected
    )


def test_custom_patterns_require_full_match(spark):
    actual = evaluate(
        spark,
        lambda x: matches_pattern(x, "^a+$|b"),
        ["aa", "aa\n", "b", "bb"],
        "string",
    )
    assert actual == [True, False, True, False]


def test_risk_classification_at_thresholds(spark):
    scores = [0.0, 0.3, 0.6, 0.7, 0.75, 1.01, -0.1, NAN, None]
    levels = ["Low", "Low", "Medium", "Medium", "High", None, None, None, None]
    assert evaluate(spark, rules.risk_level, scores, "double") == levels
    assert evaluate(spark, rules.is_fraud, scores, "double") == [
        False,
        False,
        False,
        True,
        True,
        *[None] * 4,
    ]
    assert evaluate(spark, rules.risk_label, [0.5, 0.55, INF, NAN, None], "double") == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_risk_rules_use_exclusive_thresholds_and_sum_exactly(spark):
    schema = schemas.build_schema(
        **{
            rule.column: schemas.FEATURES[rule.column].dataType
            for rule in rules.RISK_RULES
        }
    )
    rows = [
        (2.5, 6, 2, True, 15, 150, 150),
        (2, 5, 3, False, 10, 100, 100),
        (3, NAN, 9, True, None, NAN, NAN),
        {},
    ]
    df = create_small_df(spark, rows, schema)
    assert collect_rows(
        df.select(rules.rule_score(), rules.rule_score(base_points=30), rules.reasons())
    ) == [
        (1.0, 1.0, ",".join(rule.name for rule in rules.RISK_RULES)),
        (0.0, 0.3, ""),
        (0.3, 0.6, "high_gas,contract_call"),
        (0.15, 0.45, "new_sender"),
    ]


def test_audit_digest_and_content_id_match_python_reference(spark):
    rows = [
        transaction(),
        transaction(
            value=-(10**37), nonce=None, input="a\\b\n\r\t é 😀", to_address=""
        ),
    ]
    df = create_small_df(spark, rows, schemas.TRANSACTION)
    canonical_rows = [dict(sorted(row.items())) for row in rows]
    assert collect_rows(df.select(audit_digest(df.schema), content_id(df.schema))) == [
        (
            sha256(repr(row)),
            sha256("|".join(f"{name}:{row[name]}" for name in row))[:16],
        )
        for row in canonical_rows
    ]


def test_audit_digest_distinguishes_similar_rows(spark):
    rows = [
        ("x', 'b': 'y", "z"),
        ("x", "y', 'b': 'z"),
        ("None", ""),
        (None, ""),
        ("", None),
        ("\\n", ""),
        ("\n", ""),
    ]
    df = create_small_df(spark, rows, "a string, b string")
    assert df.select(audit_digest(df.schema)).distinct().count() == len(rows)


def test_mask_preserves_character_length(spark):
    texts = ["123456789", "12345678", "", None, "😀" * 10]
    assert evaluate(spark, mask, texts, "string") == [
        "1234*6789",
        "********",
        "",
        None,
        "😀😀😀😀**😀😀😀😀",
    ]


def test_datetime_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 15)
    assert evaluate(spark, times.hour_start, [dst_gap_time], "timestamp_ntz") == [
        datetime(2025, 3, 9, 2)
    ]
    texts = ["2025-03-09T02:30:15Z", "2025-03-09"]
    assert evaluate(spark, times.parse_utc_time, texts, "string") == [
        dst_gap_time,
        None,
    ]
    days = evaluate(spark, times.utc_date, [0, 86_399, 86_400, 2**62], "bigint")
    assert days == [date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2), None]
    (now,) = evaluate(spark, lambda _: times.processing_time(), [0], "int")
    assert abs(now - times.utc_now()) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("text", "is_object"),
    [
        ('{"a": 1}', True),
        ('{"a": 1, "a": 2}', True),
        (' {"b": [1, {"a": 2}]}\n', True),
        ('{"a": 1} trailing', False),
        ('{"a": 1}{"a": 2}', False),
        ('{"a": 1},5]', False),
        ('{"a": 1}, {"a": 2}', False),
        ('{"a": 1}], "items": [{}, {"a": 2}', False),
        ('{"a": 1,}', False),
        ('{"a": tru, "b": 1}', False),
        ('{"b": "\\x", "a": 1}', False),
        ('{"b": [1 2], "a": 1}', False),
        ('{"a": NaN}', False),
        ('[{"a": 1}]', False),
        ('"{}"', False),
    ],
)
def test_parser_accepts_only_a_single_valid_json_object(spark, text, is_object):
    parsed_df = json_values.with_parsed_object(
        spark.range(1), "members", lit(text), ["a"]
    )
    assert collect_rows(parsed_df.select(isnotnull("members"))) == [(is_object,)]
