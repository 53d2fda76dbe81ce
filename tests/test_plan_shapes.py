"""Physical plan properties that determine query cost on large tables."""

import re

import pytest

from chainsieve.plans.catalog import all_queries
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir, as_if_large):
    return lambda name: get_physical_plan(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("context_free_features", 0),
        ("audit_hash", 0),
        ("quick_score_lite", 0),
        ("impute_median", 0),
        ("live_feed", 0),
        ("audit_page", 0),
        ("recent_transactions", 1),
        ("validate_messages", 1),
        ("approx_address_counterparties", 1),
        ("address_profile", 2),
        ("receipt_lookup", 2),
        ("fraud_features", 4),
    ],
)
def test_plans_limit_shuffles_and_avoid_cross_joins_and_python_udfs(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) <= shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("recent_transactions", "GreaterThanOrEqual(number,"),
        ("value_range_filter", "LessThanOrEqual(value,"),
        ("fraud_alerts", "GreaterThan(fraud_score,0.6)"),
        ("audit_filter", "GreaterThan(fraud_score,0.6)"),
        ("network_profile", "GreaterThanOrEqual(timestamp,0)"),
    ],
)
def test_filters_are_pushed_down(plan, name, condition):
    assert condition in "".join(re.findall("PushedFilters: .*", plan(name)))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("address_profile", "input"),
        ("account_balances", "input"),
        ("block_range_scan", "input"),
        ("validate_blocks", "transactions"),
        ("missing_blocks", "hash"),
        ("roc_auc", "transaction_hash"),
    ],
)
def test_unused_wide_columns_are_pruned(plan, name, column):
    read_schemas = re.findall("ReadSchema: .*", plan(name))
    assert read_schemas
    assert f"{column}:" not in "".join(read_schemas)
