"""Synthetic test data builders and result comparison helpers."""

import math
import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainsieve.sources.tables import TABLES, table_path

ETH = 10**18
GWEI = 10**9
NAN, INF = math.nan, math.inf
# 2025-01-01 00:00:00 UTC
NEW_YEAR = 1_735_689_600


def tx_hash(number: int) -> str:
    return f"0x{number:064x}"


def address(digit: str) -> str:
    return "0x" + digit * 40


def transaction(
    number: int = 1, sender: str = "a", recipient: str = "b", eth: float = 1, **changes
) -> dict:
    """Build a transaction with valid defaults, overridden by ``changes``."""
    row = {
        "hash": tx_hash(number),
        "from_address": address(sender),
        "to_address": address(recipient),
        "value": int(Decimal(str(eth)) * ETH),
        "gas_price": 20 * GWEI,
        "gas_used": 21_000,
        "block_number": 100,
        "timestamp": NEW_YEAR,
        "nonce": 0,
        "input": "0x",
    }
    return row | changes


def block(
    number: int, transactions: Sequence[dict | None] | None = (), **changes
) -> dict:
    """Build a block with a valid header and transactions that use a node's JSON-RPC field names."""
    rpc_names = {
        "from_address": "from",
        "to_address": "to",
        "gas_price": "gasPrice",
        "gas_used": "gas",
    }
    rpc_txs = transactions and [
        row and {rpc_names.get(key, key): row[key] for key in row}
        for row in transactions
    ]
    header = {
        "number": number,
        "hash": tx_hash(abs(number)),
        "timestamp": NEW_YEAR + 12 * number,
    }
    return (
        header
        | {"gas_limit": 30_000_000, "gas_used": 21_000, "transactions": rpc_txs}
        | changes
    )


def request(number: int = 1, **changes) -> dict:
    """Build a scoring request with valid defaults, overridden by ``changes``."""
    row = {
        "request_id": number,
        "transaction_hash": tx_hash(number),
        "value": 1.0,
        "gas_price": 20.0,
    }
    return transaction(number) | row | changes


def write_files(
    directory: Path, schema: StructType, *batches: Sequence[dict], days_old: int = 0
) -> None:
    """Write one Parquet file per batch of rows. Each file is added atomically, as streaming file sources require."""
    directory.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
            directory / f".{name}",
        )
        os.utime(directory / f".{name}", (time.time() - days_old * 86_400,) * 2)
        (directory / f".{name}").rename(directory / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Call ``run`` concurrently with the params of each selected test in the module, as one leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {test: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def values(df: DataFrame, column_name: str) -> list:
    """Collect a column as a list, preserving row order."""
    return df.toArrow()[column_name].to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Floats are compared within ``tolerance``, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        value_pairs = enumerate(zip(actual_row, expected_row, strict=True))
        mismatches = {
            index: pair
            for index, pair in value_pairs
            if not _is_close(*pair, tolerance)
        }
        assert not mismatches, actual_row


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def pairwise_auc(labels: Sequence, scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    is_positive = np.asarray(labels) == 1
    score_array = np.asarray(scores)
    return float(
        np.mean(
            np.sign(score_array[is_positive][:, None] - score_array[~is_positive]) + 1
        )
        / 2
    )


def task_count(df: DataFrame) -> int:
    """Count the tasks that produce at least one row, i.e. the non-empty partitions."""
    return len(set(values(df.select(spark_partition_id().alias("task")), "task")))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncating column or filter lists."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Order by non-numeric values, then by numbers rounded so that floating-point error does not affect the order."""
    numbers = [value for value in row if isinstance(value, (int, float, Decimal))]
    non_numeric = [
        repr(value) if not isinstance(value, (int, float, Decimal)) else ""
        for value in row
    ]
    # The offset moves short decimals away from rounding boundaries, where a tiny error could flip the last digit.
    rounded = [f"{float(number) + math.pi / 1000:.5e}" for number in numbers]
    return (
        non_numeric,
        rounded,
        [0 if math.isnan(number) else number for number in numbers],
    )
