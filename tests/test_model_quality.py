"""Model queries run with their full settings and evaluated on held-out rows of the largest sample."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from chainsieve.plans import models
from chainsieve.plans.features_sql import (
    FRAUD_FEATURES,
    NO_HISTORY,
    NORMALIZE_REQUESTS,
    REQUEST_FEATURES_WITH_HISTORY,
    build_features_sql,
)
from chainsieve.plans.preparation_sql import STANDARDIZE_FEATURES
from tests.support import assert_same_rows, pairwise_auc, run_sql, side_by_side


def with_query_result(query):
    """Parametrize a test so that its ``result`` fixture holds the query's output."""
    return pytest.mark.parametrize("query", [query], ids=[query.__name__])


@pytest.fixture(scope="module")
def running(request, spark, large_dir):
    with side_by_side(
        request, lambda query: query(spark, large_dir).toPandas()
    ) as futures:
        yield futures


@pytest.fixture
def result(request, running, query) -> pd.DataFrame:
    return running[request.node].result()


@pytest.fixture(scope="module")
def scaled(large_dir) -> pd.DataFrame:
    return run_sql(STANDARDIZE_FEATURES, large_dir).to_pandas()


def held_out(result: pd.DataFrame) -> pd.DataFrame:
    return result[result.split == "test"]


def assert_covers_all_rows(
    result: pd.DataFrame, scaled: pd.DataFrame, *columns: str
) -> None:
    assert_same_rows(result[list(columns)].to_numpy(), scaled[list(columns)].to_numpy())
    assert len(held_out(result)) == math.ceil(len(scaled) / 5)


@with_query_result(models.random_forest)
def test_random_forest(result, scaled):
    assert_covers_all_rows(result, scaled, "transaction_hash", "label")
    assert (result.prediction == (result.confidence > 0.5)).all()
    holdout = held_out(result)
    assert pairwise_auc(holdout.label, holdout.confidence) >= 0.95
    assert (
        2
        * (holdout.label * holdout.prediction).sum()
        / (holdout.label + holdout.prediction).sum()
        >= 0.7
    )


@with_query_result(models.svm)
def test_svm(result, scaled):
    result = result.sort_values("margin")
    assert_covers_all_rows(result, scaled, "transaction_hash", "label")
    assert (result.prediction == (result.margin > 0)).all()
    assert result.confidence.is_monotonic_increasing
    assert pairwise_auc(held_out(result).label, held_out(result).confidence) >= 0.9


@with_query_result(models.logistic_regression)
def test_logistic_regression_matches_newton_method_minimum(result, scaled):
    inputs = scaled.assign(intercept=1.0)[result.term].to_numpy() * (
        2 * scaled.label.to_numpy()[:, None] - 1
    )
    l2_penalty = np.diag((result.term != "intercept").to_numpy(float))

    def objective(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -inputs @ weights).sum()
            + weights @ l2_penalty @ weights / 2
        )

    best_weights = np.zeros(22)
    for _ in range(50):
        error_prob = np.exp(-np.logaddexp(0, inputs @ best_weights))
        hessian = inputs.T * (error_prob * (1 - error_prob)) @ inputs + l2_penalty
        step = np.linalg.solve(
            hessian, inputs.T @ error_prob - l2_penalty @ best_weights
        )
        best_weights = min(
            (best_weights + step / 2**halvings for halvings in range(8)), key=objective
        )

    assert result.objective.tolist() == pytest.approx(
        [objective(result.coefficient.to_numpy())] * 22, rel=1e-9
    )
    assert result.objective[0] <= 1.001 * objective(best_weights)


def test_logistic_regression_requires_both_classes(spark, empty_dir):
    assert models.logistic_regression(spark, empty_dir).isEmpty()


@with_query_result(models.isolation_forest)
def test_isolation_forest(result, scaled):
    assert len(result) == len(scaled)
    assert 0.09 <= result.prediction.mean() <= 0.11
    assert result.anomaly_score.between(0, 1, inclusive="right").all()
    inputs = (
        scaled.drop(columns="label")
        .drop_duplicates("transaction_hash", keep=False)
        .set_index("transaction_hash")
    )
    labelled = result.join(
        (inputs.abs() > 3).any(axis=1).rename("extreme"),
        on="transaction_hash",
        how="inner",
    )
    assert pairwise_auc(labelled.extreme, labelled.anomaly_score) >= 0.85


@with_query_result(models.synthetic_label_training)
def test_training_on_outlier_labels(result, scaled):
    assert_covers_all_rows(result, scaled, "transaction_hash")
    train_set = result[result.split == "train"]
    assert (
        result.label == (result.anomaly_score > train_set.anomaly_score.quantile(0.9))
    ).all()
    assert 0.09 <= train_set.label.mean() <= 0.11
    assert pairwise_auc(held_out(result).label, held_out(result).confidence) >= 0.9


@with_query_result(models.confirmed_label_training)
def test_training_on_confirmed_labels(result, large_dir):
    labels_sql = "SELECT transaction_hash, max(label) AS label FROM prediction_log WHERE label IN (0, 1) GROUP BY ALL"
    joined_sql = f"SELECT transaction_hash, label FROM ({FRAUD_FEATURES}) JOIN ({labels_sql}) USING (transaction_hash)"
    assert_same_rows(
        result[["transaction_hash", "label"]].to_numpy(), run_sql(joined_sql, large_dir)
    )
    assert held_out(result).transaction_hash.nunique() == math.ceil(
        result.transaction_hash.nunique() / 5
    )
    assert pairwise_auc(held_out(result).label, held_out(result).confidence) >= 0.7


@with_query_result(models.feature_importance)
def test_feature_importance(result):
    result = result.sort_values("position").set_index("feature")
    assert result.position.tolist() == list(range(1, 22))
    assert result.importance.is_monotonic_decreasing
    assert result.importance.sum() == pytest.approx(1)
    informative_ranks = result.position[
        ["gas_price_anomaly", "transaction_value_anomaly"]
    ]
    assert (
        informative_ranks.max()
        < result.position.filter(regex="^(block_time|network_)").min()
    )


@with_query_result(models.cross_validate)
def test_cross_validation(result, scaled):
    assert sorted(zip(result.max_depth, result.fold, strict=True)) == list(
        product((5, 10), range(1, 6))
    )
    per_depth = result.groupby("max_depth")
    assert (per_depth.holdout_rows.sum() == len(scaled)).all()
    assert result.mean_auc.tolist() == pytest.approx(
        per_depth.auc.transform("mean").tolist()
    )
    assert result[result.is_best].mean_auc.tolist() == [result.mean_auc.max()] * 5
    assert result.mean_auc.max() >= 0.95


@with_query_result(models.blocks_to_model)
def test_initial_model_detects_fraud_in_test_split(result):
    holdout = held_out(result)
    assert len(holdout) == math.ceil(len(result) / 5)
    assert pairwise_auc(holdout.label, holdout.confidence) >= 0.95
    assert (
        2
        * (holdout.label * holdout.prediction).sum()
        / (holdout.label + holdout.prediction).sum()
        >= 0.7
    )


@with_query_result(models.predict_transactions)
def test_saved_model_ranking_agrees_with_rule_based_risk_score(result, large_dir):
    expected = run_sql(
        f"SELECT transaction_hash, risk_score FROM ({FRAUD_FEATURES})", large_dir
    )
    assert_same_rows(result[expected.column_names].to_numpy(), expected)
    assert (result.is_fraud == (result.confidence > 0.5)).all()
    assert pairwise_auc(result.risk_score > 0.5, result.confidence) >= 0.9


@with_query_result(models.request_scoring_with_history)
def test_request_ranking_with_stored_profiles_agrees_with_rule_based_risk_score(
    result, large_dir
):
    expected = run_sql(
        f"SELECT request_id, risk_score FROM ({REQUEST_FEATURES_WITH_HISTORY})",
        large_dir,
    )
    assert_same_rows(zip(result.request_id, result.risk_score, strict=True), expected)
    assert pairwise_auc(result.risk_score > 0.5, result.confidence) >= 0.9


def test_every_accepted_request_is_scored_without_history(spark, awkward_dir):
    result = models.batch_request_scoring(spark, awkward_dir)
    expected = run_sql(
        build_features_sql(NORMALIZE_REQUESTS, NO_HISTORY, "request_id,"), awkward_dir
    )
    columns = ["request_id", "transaction_hash", "risk_score"]
    assert_same_rows(result.select(*columns), expected.select(columns))
    assert result.select("model_version").dropna().distinct().count() == 1
