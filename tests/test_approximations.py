"""Test that approximate results match exact results within their documented error bounds."""

import json
import math
import re
from collections import defaultdict
from datetime import date
from urllib.parse import urlsplit

import numpy as np
import pytest

from chainsieve.operators.profiles import approx_counterparties
from chainsieve.plans import audit, features, features_sql, quality
from chainsieve.plans.quality_sql import NUMERIC_FEATURES
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_near_quantile(
    estimate: float, samples, quantile: float, rank_error: float
) -> bool:
    sorted_samples = np.sort(samples)
    size = len(samples)
    min_rank = math.floor((quantile - rank_error) * size)
    max_rank = math.ceil((quantile + rank_error) * size) + 1
    return (
        sorted_samples[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_samples[min(max_rank, size) - 1]
    )


def feature_columns(data_dir: str) -> dict[str, np.ndarray]:
    table = run_sql("FROM feature_exports", data_dir)
    return {
        name: np.array(table[name].to_pylist(), dtype=float)
        for name in NUMERIC_FEATURES
    }


def test_approximate_summary(spark, data_dir):
    summary = {
        row.column_name: row
        for row in quality.approx_numeric_summary(spark, data_dir).collect()
    }
    for name, column in feature_columns(data_dir).items():
        finite, row = column[np.isfinite(column)], summary.pop(name)
        if not len(finite):
            assert tuple(row) == (name, 0, *[None] * 6)
            continue
        assert row[1:5] == pytest.approx(
            (len(finite), finite.mean(), finite.min(), finite.max())
        )
        assert all(
            is_near_quantile(row[5 + i], finite, 0.25 * (i + 1), 0.001)
            for i in range(3)
        )
    assert not summary


def test_outlier_counts_are_exact_for_approximate_iqr_fences(spark, data_dir):
    outlier_stats = {
        row.column_name: row
        for row in quality.approx_iqr_outliers(spark, data_dir).collect()
    }
    for name, column in feature_columns(data_dir).items():
        finite, row = column[np.isfinite(column)], outlier_stats[name]
        if not len(finite):
            assert tuple(row) == (name, 0, None, None, None, None, 0)
            continue
        assert is_near_quantile(row.q1, finite, 0.25, 0.001)
        assert is_near_quantile(row.q3, finite, 0.75, 0.001)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        assert row.outlier_count == np.sum(
            (column < row.lower_fence) | (column > row.upper_fence)
        )


def test_counterparty_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = {
        row["address"]: row
        for row in run_sql(features_sql.ADDRESS_PROFILE, data_dir).to_pylist()
    }
    estimates = features.approx_address_counterparties(spark, data_dir).collect()
    assert sorted(row.address for row in estimates) == sorted(exact)
    assert sum(row.sent_count for row in estimates) == sum(
        row.received_count for row in estimates
    )
    for row in estimates:
        assert row.sent_count == exact[row.address]["transaction_count"]
        assert row.unique_recipients == pytest.approx(
            exact[row.address]["unique_recipients_count"], rel=0.05
        )
        assert row.unique_senders == pytest.approx(
            exact[row.address]["unique_senders_count"], rel=0.05
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    skewed_sender_expr = "string(int(log2(id + 1))) AS from_address"
    df = spark.range(60_000, numPartitions=1).selectExpr(
        skewed_sender_expr, "hex(id) AS to_address"
    )
    baseline_df, duplicated_df = (
        approx_counterparties(input_df)
        .filter("sent_count > 0")
        .select("address", "unique_recipients")
        for input_df in (df, df.union(df).repartition(9))
    )
    assert_same_rows(duplicated_df, baseline_df)
    assert dict(baseline_df.collect())["14"] == pytest.approx(2**14, rel=0.03)


def answered_request(line: str) -> tuple[tuple[date, str], float, bool] | None:
    """Parse a log line into ``((day, route), latency_ms, failed)``, or None if it is not a valid finished request."""
    try:
        entry = json.loads(line)
        day = date.fromisoformat(
            re.fullmatch(r"(.{10})T\d\d:\d\d:\d\d(\.\d+)?Z", entry["timestamp"])[1]
        )
        url = entry["url"]
        seconds = entry["process_time"]
        status = entry.get("status_code")
    except (ValueError, KeyError, TypeError):
        return None
    if entry["event"] not in ("Request completed", "Request failed"):
        return None
    if not isinstance(url, str) or type(seconds) not in (int, float):
        return None
    failed = entry["event"] == "Request failed" or (
        type(status) in (int, float) and status >= 500
    )
    return (day, urlsplit(url).path), seconds * 1000, failed


def test_api_latency_matches_reference_log_parser(spark, data_dir):
    groups = defaultdict(list)
    for key, *metrics in filter(
        None,
        map(
            answered_request, run_sql("FROM service_log", data_dir)["line"].to_pylist()
        ),
    ):
        groups[key].append(metrics)

    for row in audit.api_latency(spark, data_dir).collect():
        latencies, failures = np.array(groups.pop((row.day, row.route))).T
        assert row[2:7] == pytest.approx(
            (
                len(latencies),
                failures.sum(),
                np.sum(latencies > 1000),
                latencies.mean(),
                latencies.max(),
            )
        )
        assert is_near_quantile(row.p50_ms, latencies, 0.5, 0.01)
        assert is_near_quantile(row.p95_ms, latencies, 0.95, 0.01)
    assert not groups
