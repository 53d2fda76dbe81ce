"""Compare parsing of edge-case JSON messages and log lines with Python's parser. All payloads are synthetic."""

import json

from chainsieve.operators.messages import check_messages
from chainsieve.operators.service_log import parse_log
from chainsieve.session import create_small_df
from tests.support import collect_rows, transaction

DEEPLY_NESTED_ARRAY = "[" * 1_100 + "]" * 1_100
WELL_FORMED = [
    '"_checksum": "abc"',
    '"_checksum": {"a": 1, "a": 2}, "_error": 1, "error": "x"',
    f'"other": {DEEPLY_NESTED_ARRAY}',
    f'"input": {DEEPLY_NESTED_ARRAY}, "description": {DEEPLY_NESTED_ARRAY}',
    '"input": {"a": "}\\"", "a": 2}, "description": {"a": 1, "a": 2}',
    f'"other": {"7" * 1_200}e-5, "data_size": {"7" * 1_100}',
]
# Each has a deliberate syntax error that only the fallback parse can detect.
MALFORMED = [
    f'"other": {DEEPLY_NESTED_ARRAY.replace("[]", "[1,]")}',
    f'"other": {DEEPLY_NESTED_ARRAY}}} {{"a": 1',
    f'"other": {DEEPLY_NESTED_ARRAY[:-1]}',
]


def with_members(row: dict, members: str) -> str:
    return f"{json.dumps(row)[:-1]}, {members}}}"


def test_number_parsing_matches_python_for_any_length_and_notation(spark):
    numbers = [
        "1e" + "0" * 450 + "21",
        "1" + "0" * 1_199 + "e-1190",
        "0." + "0" * 1_500 + "25e1510",
        "1E400",
        "1e-400",
    ]
    template = json.dumps(transaction(value="?", input="0x" + "ab" * 700))
    payloads = [template.replace('"?"', number) for number in numbers]
    validated_df = check_messages(
        create_small_df(spark, zip(payloads), "payload string")
    )
    assert collect_rows(validated_df.select("value", "errors")) == [
        (json.loads(payload)["value"], "") for payload in payloads
    ]


def test_extra_message_fields_are_ignored_unless_malformed(spark):
    payloads = [
        with_members(transaction(block_number=10**30), members)
        for members in WELL_FORMED + MALFORMED
    ]
    validated_df = check_messages(
        create_small_df(spark, zip(payloads), "payload string")
    )
    expected = [
        (json.loads(payload)["value"], "") for payload in payloads[: len(WELL_FORMED)]
    ]
    assert collect_rows(validated_df.select("value", "errors")) == expected + [
        (None, "Invalid JSON")
    ] * len(MALFORMED)


def test_parses_all_well_formed_log_lines(spark):
    lines = [
        with_members({"event_type": "security", "user_id": "[u]"}, members)
        for members in WELL_FORMED + MALFORMED
    ]
    parsed_df = parse_log(
        create_small_df(spark, enumerate(lines), "line_id long, line string")
    )
    expected = [
        (True, json.loads(line)["user_id"], None, None)
        for line in lines[: len(WELL_FORMED)]
    ]
    actual = collect_rows(
        parsed_df.select("is_readable", "user_id", "description", "data_size")
    )
    assert actual == expected + [(False, None, None, None)] * len(MALFORMED)
