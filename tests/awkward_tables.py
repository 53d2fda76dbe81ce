"""Small input tables covering invalid records and boundary values. All data is synthetic."""

import json
from datetime import datetime, timedelta
from random import Random

from chainsieve import schemas
from tests.support import (
    ETH,
    GWEI,
    INF,
    NAN,
    NEW_YEAR,
    address,
    block,
    request,
    transaction,
    tx_hash,
)

# Daylight saving time starts on this date in the test session's time zone, skipping one hour.
DST_START = datetime(2025, 3, 9)

_EDGE_CASE_TEXTS = [
    None,
    "",
    "0x",
    " padded ",
    "it's",
    'say "hi", ok',
    "a\\b\tc\r\nd\re\n",
    "12345678",
    "😀 café 中文 ok",
]
_EDGE_CASE_ADDRESSES = [
    *_EDGE_CASE_TEXTS,
    address("a") + "\n",
    "0X" + "a" * 40,
    "0x" + "a" * 37 + "７",
    "0x" + "g" * 40,
]
_EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, -1.5, 0.0]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    transactions = _make_transactions(rng)
    return {
        "chain_transactions": transactions,
        "chain_blocks": _make_blocks(rng, transactions),
        "tx_receipts": _make_receipts(rng),
        "balance_snapshots": _make_balances(rng),
        "tx_messages": _make_messages(rng, transactions),
        "scoring_requests": _make_requests(rng),
        "feature_exports": _features(rng),
        "prediction_log": _make_predictions(rng),
        "service_log": _make_service_log(rng),
        "model_registry": _make_registry(),
    }


def _corrupt_row(rng: Random, row: dict, share: float, **choices: list) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < share
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_transactions(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        block_number = rng.choice(
            [40_399_999, 40_400_000, 41_317_499, 41_317_500, 41_317_501, 41_324_700]
        )
        row = transaction(
            rng.randrange(250),
            sender=rng.choice("aaaaaaAbbcdef0123456789"),
            recipient=rng.choice("bbbbbbBacdeEF"),
            eth=rng.choice([0, 0.01, 0.37, 1.1, 9.3, 100, 100.5, 1000]),
            gas_price=rng.choice([0, 7, 20, 21, 130]) * GWEI + rng.randrange(2),
            block_number=block_number,
            timestamp=NEW_YEAR
            + rng.choice([0, 1, 2, 14, 15, 17]) * 86_400
            + rng.choice([-1, 0, 1, 300, 40_000]),
        )
        rows.append(
            _corrupt_row(
                rng,
                row,
                0.05,
                hash=[text for text in _EDGE_CASE_ADDRESSES if text is not None]
                + [tx_hash(10).replace("a", "A")],
                from_address=_EDGE_CASE_ADDRESSES,
                to_address=_EDGE_CASE_ADDRESSES,
                value=[None, -1, 1, ETH // 100 - 1, 1000 * ETH + 1, 10**25 + 1],
                gas_price=[None, -1],
                gas_used=[None, -1, 0],
                block_number=[-1, 0],
                timestamp=[None, -1, 0],
                nonce=[None, -3, 9],
                input=[*_EDGE_CASE_TEXTS, "0xa9059cbb", "0x" + "ab" * 50_000],
            )
        )
    # Summing these values overflows their column types.
    overflow_row = transaction(
        999,
        "C",
        "D",
        value=10**38 - 1,
        gas_price=2**63 - 1,
        timestamp=NEW_YEAR + 30 * 86_400,
    )
    return _with_duplicates(rng, rows) + [overflow_row, overflow_row]


def _make_blocks(rng: Random, transactions: list[dict]) -> list[dict]:
    rows = [
        block(-1, [transaction(700)]),
        block(5, None),
        block(6, []),
        block(9, [None, transaction(701)]),
    ]
    for row in transactions[:150]:
        extra_tx = row | {
            "hash": rng.choice([None, tx_hash(rng.randrange(200, 400))]),
            "nonce": 1,
        }
        block_row = block(
            row["block_number"], [row, extra_tx], timestamp=row["timestamp"]
        )
        rows.append(
            _corrupt_row(
                rng,
                block_row,
                0.1,
                hash=_EDGE_CASE_TEXTS,
                gas_limit=[None, -1],
                gas_used=[None, -1],
            )
        )
    return _with_duplicates(rng, rows)


def _make_receipts(rng: Random) -> list[dict]:
    rows = [
        {
            "transaction_hash": rng.choice(
                [tx_hash(rng.randrange(100, 300)), "", " padded "]
            ),
            "gas_used": rng.choice([None, 21_000, 50_000]),
            "status": rng.choice([None, 0, 1]),
            "logs": rng.choice([None, [], ["t", "t", None]]),
            "fetched_at": DST_START + timedelta(minutes=minute),
        }
        for minute in range(300)
    ]
    return _with_duplicates(rng, rows)


def _make_balances(rng: Random) -> list[dict]:
    rows = [
        {
            "address": rng.choice([*map(address, "abBcde01"), ""]),
            "balance": rng.choice([None, -5, 0, 10**38 - 1, 3 * ETH + 1]),
            "fetched_at": DST_START + timedelta(minutes=7 * step),
        }
        for step in range(40)
    ]
    return _with_duplicates(rng, rows)


def _make_messages(rng: Random, transactions: list[dict]) -> list[dict]:
    valid = json.dumps(transaction())
    payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{valid}]",
        valid[:-5],
        f"{valid} x",
        valid + valid,
        f" {valid}\n",
    ]
    payloads += [
        f"{valid},1]",
        valid.replace('"', "'"),
        valid.replace("hash", "Hash"),
        f'{{"inner": {valid}}}',
    ]
    payloads += [
        json.dumps(row, indent=rng.choice([None, 2])) for row in transactions[:60]
    ]
    edge_cases = [
        "null",
        "true",
        '"12"',
        "[1]",
        '{"a": 1}',
        "-1",
        "-0",
        "7.0",
        "-0.5",
        "1e3",
        "1.5E+21",
        "9" * 30,
    ]
    for name in schemas.TRANSACTION.names:
        template = json.dumps(transaction() | {name: "?"})
        payloads += [
            template.replace('"?"', value)
            for value in [*edge_cases, "9" * 78, "-" + "9" * 78]
        ]
    rows = [
        {
            "message_id": index,
            "received_at": DST_START + timedelta(minutes=20 * index),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]
    return _with_duplicates(rng, rows)


def _make_requests(rng: Random) -> list[dict]:
    amounts = [
        1.0,
        1.1,
        5.0,
        5.000001,
        100.0,
        100.00000000000001,
        2.7e-18,
        -2.7e-18,
        1e-300,
        0.1 + 0.2,
        9.9e19,
        1e20,
    ]
    rows = [
        request(
            index,
            value=rng.choice([*amounts, rng.random()]),
            gas_price=rng.choice([20.5, 50.0, 50.1, 1.9e-9, 8.999999999999998e9, 9e9]),
            gas_used=rng.choice([0.0, 50_000.0, 50_000.5]),
            from_address=address(rng.choice("aABE")),
            to_address=address(rng.choice("bA9")),
            input_data=rng.choice([None, "", "0x", "0x00"]),
        )
        for index in range(200)
    ]
    edge_cases = dict.fromkeys(["value", "gas_price", "gas_used"], _EDGE_CASE_DOUBLES)
    edge_cases |= dict.fromkeys(
        ["transaction_hash", "from_address", "to_address"], _EDGE_CASE_TEXTS
    )
    edge_cases |= dict.fromkeys(["block_number", "timestamp", "nonce"], [None, -1])
    return [_corrupt_row(rng, row, 0.06, **edge_cases) for row in rows]


def _features(rng: Random) -> list[dict]:
    value_generators = {
        schemas.STRING: lambda: address(rng.choice("abcdeB")),
        schemas.DOUBLE: lambda: rng.lognormvariate(0, 2),
        schemas.LONG: lambda: rng.randrange(6) ** 3,
        schemas.BOOLEAN: lambda: rng.random() < 0.5,
    }
    edge_cases = {
        schemas.STRING: _EDGE_CASE_TEXTS,
        schemas.DOUBLE: _EDGE_CASE_DOUBLES,
        schemas.LONG: [None, -2],
        schemas.BOOLEAN: [None],
    }
    rows = []
    for index in range(151):
        row = {
            field.name: value_generators[field.dataType]() for field in schemas.FEATURES
        }
        row["block_time"] = 1_738_368_000.0 + rng.choice(
            [-1_382_401, -1_382_400, -1, 0, 500]
        )
        row = _corrupt_row(
            rng,
            row,
            0.1,
            **{field.name: edge_cases[field.dataType] for field in schemas.FEATURES},
        )
        column_overrides = {
            "transaction_hash": tx_hash(index // 2),
            "network_avg_gas_price": rng.choice([0.1, 0.1, NAN, INF]),
            "network_contract_interaction_rate": rng.choice([None, NAN, INF, -INF]),
            "sender_account_age_hours": rng.choice([INF, INF, INF, None, rng.random()]),
            "gas_efficiency": rng.choice(
                [None, None, NAN, -INF, rng.random(), rng.random()]
            ),
            "value_usd": 4.0 if index == 3 else None,
        }
        rows.append(row | column_overrides)
    return _with_duplicates(
        rng,
        [*rows, rows[0] | {"value_usd": NAN}, rows[1] | {"transaction_hash": "other"}],
    )


def _make_predictions(rng: Random) -> list[dict]:
    rows = []
    for index in range(400):
        time_offset = timedelta(
            days=rng.choice([-1, 0, 0, 1, 4]),
            minutes=rng.choice([0, 119, 150, 150, 1439]),
        )
        row = transaction() | {
            "log_id": index,
            "timestamp": DST_START
            + time_offset
            + timedelta(microseconds=rng.choice([0, 0, 250_001])),
            "transaction_hash": tx_hash(rng.randrange(150)),
            "value_eth": rng.choice([0.5, 2.0, 31.0, rng.random()]),
            "gas_price": rng.choice([20.0, 20.0, INF, None]),
            "fraud_score": rng.choice(
                [0.0, 0.1, 0.3, 0.3, 0.6, 0.7, 1.0, rng.random()]
            ),
            "model_version": rng.choice(["v1", "v2", "V2", "unknown", None]),
            "label": rng.choice([0, 0, 1, None, 2]),
        }
        rows.append(
            _corrupt_row(
                rng,
                row,
                0.1,
                fraud_score=[*_EDGE_CASE_DOUBLES, 1.01],
                value_eth=_EDGE_CASE_DOUBLES,
            )
        )
    # Add a day exactly at both alert thresholds, with a model version that scored only legitimate transactions.
    threshold_day = {"timestamp": DST_START + timedelta(days=5), "model_version": "v3"}
    for index in range(20):
        outcome = {"fraud_score": 0.9 if index == 0 else 0.1, "label": 0}
        outcome |= {"label": 1, "model_version": "v1"} if index in (1, 2) else {}
        rows.append(rows[0] | threshold_day | outcome | {"log_id": 1000 + index})
    return rows


def _make_service_log(rng: Random) -> list[dict]:
    timestamps = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T23:59:59.999999Z",
        "2025-03-10T00:00:00.5Z",
    ]
    edge_cases = {
        "timestamp": [
            None,
            7,
            "unset",
            "2025-02-30T00:00:00Z",
            "2025-03-09T02:30:00",
            "2025-03-09 02:30:00Z",
        ],
        "event_type": [None, "Security", ["security"]],
        "user_id": [None, 7, "", "ANN", 'a"b\\\n é', "unknown"],
        "data_type": [None, {"a": 1}],
        "data_size": [None, "12", 1.0, 1e30, 2**63, -4, True],
        "url": [
            None,
            5,
            "/Predict",
            "https://host.example",
            "http://host.example/a b#part",
        ],
        "process_time": [None, "0.5", 1, 2],
        "status_code": [None, "500", 500.0, 499],
    }
    lines = [
        "",
        "worker ready",
        "null",
        '["event_type"]',
        '{"event_type": "security"} x',
        '{"event_type": "secur',
    ]
    for _ in range(300):
        entry = {
            "timestamp": rng.choice(timestamps),
            "event_type": rng.choice(["data_access", "security", "other"]),
            "event": rng.choice(
                ["Request started", "Request completed", "Request failed"]
            ),
            "user_id": "ann",
            "data_type": rng.choice(["raw", "features"]),
            "data_size": rng.randrange(1000),
            "severity": "low",
            "url": "http://host.example:8000/predict"
            + rng.choice(["", "?trace=1", "/batch"]),
            "process_time": rng.expovariate(2),
            "status_code": rng.choice([200, 503]),
        }
        lines.append(json.dumps(_corrupt_row(rng, entry, 0.15, **edge_cases)))
    return [
        {"line_id": index, "line": line}
        for index, line in enumerate(lines + lines[:20])
    ]


def _make_registry() -> list[dict]:
    metrics = {
        "accuracy": 0.9,
        "precision": 0.8,
        "recall": 0.7,
        "f1_score": 0.75,
        "auc": None,
    }
    entry = {
        "algorithm": "svm",
        "feature_names": ["b", None, "a"],
        "train_samples": 9,
        "training_date": DST_START,
    }
    return [
        entry | {"version": "v2", "validation_metrics": metrics},
        entry | {"version": "v10", "train_metrics": metrics, "change_reason": "drift"},
        entry
        | {
            "version": "v3",
            "train_metrics": metrics,
            "training_date": DST_START - timedelta(days=3),
        },
    ]
