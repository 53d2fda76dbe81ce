"""Compare depth-truncated random forests with forests that MLlib trains to the same depth."""

import threading

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import lit

from chainsieve.ml import mllib
from chainsieve.ml.mllib import LogisticRegression, RandomForest
from chainsieve.ml.preparation import InputPreparer, build_training_set
from chainsieve.ml.shallow_forests import Nodes, score_at_depths
from chainsieve.ml.tuning import cross_validate, tune
from chainsieve.sources import files
from chainsieve.sources.workspace import get_shared_folder
from tests.support import collect_rows, values

FOREST = RandomForest(trees=12, max_depth=8)


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a dataset with noisy labels, which produces deep trees with ties and prunable leaves."""
    rng = np.random.default_rng(8)
    features = rng.normal(size=(5, 900))
    label = (
        features[0] * features[1] + features[2] + rng.normal(size=900) > 0.8
    ).astype(np.int32)
    return spark.createDataFrame(pa.table([*features, label], [*"abcde", "label"]))


@pytest.fixture(scope="module")
def prepared(noisy):
    train_df = build_training_set(noisy).rows
    return InputPreparer().fit(train_df).transform(train_df)


def test_truncated_probabilities_match_forest_trained_to_same_depth(spark, prepared):
    depths = [3, 0, 8, 1, 6]
    scored_df = score_at_depths(FOREST.fit(prepared), prepared, depths)
    assert scored_df.columns == [*prepared.columns, "confidences"]
    for depth, actual in zip(
        depths, np.transpose(values(scored_df.orderBy("a"), "confidences")), strict=True
    ):
        reference_model = Pipeline(
            stages=FOREST.with_settings(max_depth=depth).stages()
        ).fit(prepared)
        assert actual.tolist() == values(
            reference_model.transform(prepared).orderBy("a"), "confidence"
        )
    assert not [
        name
        for name in files.children(spark, get_shared_folder(spark))
        if name.startswith("forest")
    ]


def test_pruned_node_uses_child_prediction_regardless_of_own_probabilities():
    children = np.array([[1, 4], [2, 3], [-1, -1], [-1, -1], [-1, -1]])
    fraud_probs = np.array([0.6, 0.4, 0.7, 0.8, 0.9])
    nodes = Nodes(
        np.array([0]),
        children,
        np.column_stack([1 - fraud_probs, fraud_probs]),
        fraud_probs.round(),
    )
    assert (nodes.voters(2).tolist(), nodes.voters(1).tolist()) == (
        [0, 0, 0],
        [1, 1, 4],
    )


def test_forest_without_fraud_labels_scores_zero_and_rejects_depth_above_max(prepared):
    forest = FOREST.fit(prepared.withColumn("label", lit(0)))
    assert values(
        score_at_depths(forest, prepared, [1, 8]).select("confidences").distinct(),
        "confidences",
    ) == [[0, 0]]
    with pytest.raises(ValueError, match="holds none of depth 9"):
        score_at_depths(forest, prepared, [9])


@pytest.mark.parametrize(
    ("algorithm", "grid", "fits_per_fold"),
    [
        (FOREST, {"max_depth": [4, 2], "min_leaf_rows": [1, 40]}, 2),
        (LogisticRegression(), {"cost": [0.001, 1.0]}, 2),
    ],
    ids=["forest", "other"],
)
def test_shared_fits_match_auc_of_independent_fits(
    noisy, monkeypatch, algorithm, grid, fits_per_fold
):
    expected = [
        trial["mean_auc"] for trial in tune(noisy, grid, algorithm, folds=2).trials
    ]
    fit_calls, original_fit = [], type(algorithm)._fit
    monkeypatch.setattr(
        type(algorithm),
        "_fit",
        lambda self, df: fit_calls.append(self) or original_fit(self, df),
    )
    report_df = cross_validate(noisy, grid, algorithm, folds=2)
    assert values(report_df.filter("fold = 1"), "mean_auc") == pytest.approx(
        expected, abs=1e-12
    )
    assert len(fit_calls) == 2 * fits_per_fold


def test_node_id_caching_respects_size_limits_and_does_not_change_trees(
    spark, prepared, monkeypatch
):
    small = FOREST.fit(prepared)
    monkeypatch.setattr(mllib, "MIN_ROWS_TO_CACHE", 900)
    large = FOREST.fit(prepared)
    disabled = FOREST.with_settings(cache_node_ids=False).fit(prepared)
    monkeypatch.setattr(mllib, "CACHED_ROW_TREES_PER_CORE", 1)
    too_large = FOREST.fit(prepared)
    assert [
        forest.getCacheNodeIds() for forest in (small, large, disabled, too_large)
    ] == [False, True, False, False]
    np.testing.assert_equal(Nodes.of(spark, large), Nodes.of(spark, small))


def test_folds_exceeding_cache_limit_run_sequentially_with_same_metrics(
    noisy, monkeypatch
):
    parallel_results = collect_rows(
        cross_validate(noisy, {"max_depth": [2, 4]}, FOREST, folds=2)
    )
    thread_ids, original_fit = [], RandomForest._fit
    monkeypatch.setattr(
        RandomForest,
        "_fit",
        lambda *args: thread_ids.append(threading.get_ident()) or original_fit(*args),
    )
    monkeypatch.setattr(mllib, "CACHED_ROW_TREES_PER_CORE", 1)
    assert (
        collect_rows(cross_validate(noisy, {"max_depth": [2, 4]}, FOREST, folds=2))
        == parallel_results
    )
    assert (len(thread_ids), len(set(thread_ids))) == (2, 1)


def test_empty_fold_has_null_auc(noisy):
    report_df = cross_validate(noisy.limit(2), {"max_depth": [1, 2]}, FOREST, folds=3)
    assert sorted(values(report_df, "holdout_rows")) == [0, 0, 1, 1, 1, 1]
    assert collect_rows(
        report_df.filter("is_best").select("max_depth", "auc", "mean_auc").distinct()
    ) == [(1, None, None)]
