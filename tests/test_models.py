"""The four algorithms on small synthetic datasets with known results, and model persistence."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chainsieve.ml import batch_math
from chainsieve.ml.inspection import feature_importance
from chainsieve.ml.isolation_forest import IsolationForest
from chainsieve.ml.kernel_svm import KernelSvm
from chainsieve.ml.mllib import CustomClassifier, LogisticRegression, RandomForest
from chainsieve.ml.model import FraudModel, fit_model, fit_prepared
from chainsieve.ml.preparation import INPUTS_COL, InputPreparer, build_training_set
from chainsieve.ml.store import ModelStore
from chainsieve.ml.training import train, train_on_outcomes
from chainsieve.ml.tuning import cross_validate, tune
from chainsieve.operators.splitting import DRAW
from chainsieve.session import create_small_df
from chainsieve.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, pairwise_auc, collect_rows, values

SMALL_FOREST = RandomForest(trees=5, max_depth=4)
ALGORITHMS = [
    SMALL_FOREST,
    LogisticRegression(),
    KernelSvm(),
    IsolationForest(trees=10),
]


@pytest.fixture(scope="module")
def rings(spark):
    """Return two concentric rings (legitimate inside, fraud outside) that are not linearly separable."""
    rng = np.random.default_rng(5)
    label = (np.arange(600) % 4 == 0).astype(np.int32)
    radius = np.where(label, 3, 1) + rng.normal(0, 0.2, 600)
    angle = rng.uniform(0, 2 * np.pi, 600)
    return spark.createDataFrame(
        pa.table(
            {"x": radius * np.cos(angle), "y": radius * np.sin(angle), "label": label}
        )
    )


@pytest.fixture(scope="module")
def prepared_rings(rings):
    return build_training_set(rings)


def test_preprocessing_applies_training_statistics_by_column_name(spark):
    train_df = create_small_df(
        spark, [(0.0, 7, None), (4.0, 7, None)], "a double, constant int, never double"
    )
    preparer = InputPreparer().fit(train_df)
    test_rows = [(1.0, 9, value) for value in (6.0, NAN, -INF, None)]
    test_df = create_small_df(spark, test_rows, "never double, constant int, a double")
    expected = [(2.0, 0, 0), *[(0, 0, 0)] * 3]
    assert collect_rows(test_df.select(*preparer.preparation.scaled())) == expected
    assert (
        collect_rows(row.features for row in preparer.transform(test_df).collect())
        == expected
    )
    with pytest.raises(ValueError, match="constant"):
        preparer.transform(test_df.drop("constant"))


@pytest.mark.parametrize("algorithm", ALGORITHMS, ids=lambda algorithm: algorithm.name)
def test_save_and_load_preserves_predictions(
    spark, rings, prepared_rings, algorithm, output
):
    model = fit_prepared(prepared_rings, algorithm)
    model.save(spark, output)
    reloaded = FraudModel.load(spark, output)
    test_df = rings.union(
        create_small_df(spark, [(None, NAN, 0), (INF, -1e200, 1)], rings.schema)
    )
    assert_same_rows(
        *(m.predict(test_df).drop("prediction_time") for m in (reloaded, model)),
        tolerance=1e-12,
    )
    mllib_df = PipelineModel.load(f"{output}/pipeline").transform(test_df)
    assert_same_rows(
        *(
            df.select("x", "prediction", "confidence")
            for df in (mllib_df, reloaded.predict(test_df))
        )
    )
    assert all(
        0 <= confidence <= 1
        for confidence in values(reloaded.predict(test_df), "confidence")
    )
    assert (reloaded.algorithm, reloaded.feature_names, reloaded.train_samples) == (
        algorithm.name,
        ["x", "y"],
        600,
    )
    with pytest.raises(FileExistsError):
        model.save(spark, output)


@pytest.mark.parametrize("algorithm", ALGORITHMS, ids=lambda algorithm: algorithm.name)
def test_fits_on_single_non_fraud_row(spark, algorithm):
    df = create_small_df(spark, [(1.0, 0)], "x double, label int")
    assert values(fit_model(df, algorithm).predict(df), "prediction") == [0]


def test_input_preparer_and_isolation_forest_work_as_pipeline_stages(
    spark, awkward_dir, tmp_path
):
    features_df = read_table(spark, awkward_dir, "feature_exports")
    Pipeline(
        stages=[InputPreparer(), IsolationForest(trees=20, contamination=0.2)]
    ).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(features_df)
    model.save(f"{tmp_path}/fitted")
    scored_df = model.transform(features_df).drop("features")
    reloaded = PipelineModel.load(f"{tmp_path}/fitted")
    assert_same_rows(
        reloaded.transform(features_df).drop("features"), scored_df, tolerance=0
    )
    assert len(reloaded.stages[1].settings.cuts) == 20
    assert np.mean(values(scored_df, "prediction")) == pytest.approx(0.2, abs=0.02)


def test_custom_stage_can_follow_mllib_stage(rings):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["x", "y"], outputCol="xy"),
            KernelSvm(featuresCol="xy"),
        ]
    )
    assert pipeline.fit(rings).transform(rings).where("prediction != label").isEmpty()


def test_tuning_matches_cross_validation_report(rings):
    grid = {"max_depth": [1, 5]}
    model, trials = tune(rings, grid, SMALL_FOREST, folds=3)
    report = cross_validate(rings, grid, SMALL_FOREST, folds=3).toPandas()
    assert (report.holdout_rows == 200).all()
    assert [trial["mean_auc"] for trial in trials] == pytest.approx(
        report.groupby("max_depth").auc.mean().tolist()
    )
    assert (
        {model.parameters["max_depth"]} == set(report.max_depth[report.is_best]) == {5}
    )
    assert (model.train_samples, model.classifier.getMaxDepth()) == (600, 5)


def test_caching_node_ids_does_not_change_predictions(rings, prepared_rings):
    forests = (
        fit_prepared(prepared_rings, SMALL_FOREST.with_settings(cache_node_ids=flag))
        for flag in (True, False)
    )
    assert_same_rows(
        *(forest.predict(rings).select("x", "confidence") for forest in forests),
        tolerance=1e-12,
    )


def test_svm_warns_only_when_not_converged(prepared_rings, caplog):
    fit_prepared(prepared_rings, KernelSvm(max_iterations=300))
    assert "not converged" not in caplog.text
    fit_prepared(prepared_rings, KernelSvm(max_iterations=2))
    assert "not converged after 2 iterations" in caplog.text


def test_isolation_trees_sample_independently_from_entire_large_table(spark):
    num_rows = 1_000_000
    df = spark.range(num_rows).select(
        F.array("id").alias(INPUTS_COL), (col("id") / num_rows).alias(DRAW)
    )
    candidates_df = IsolationForest(seed=1)._offers(df, num_rows)
    candidates = candidates_df.select(
        "tree", col(INPUTS_COL)[0].alias("row")
    ).toPandas()
    assert (candidates.groupby("tree").row.agg(np.ptp) > 0.95 * num_rows).sum() == 100
    assert candidates.row.nunique() > 0.96 * len(candidates)


def test_supports_custom_mllib_classifier(rings, prepared_rings):
    model = fit_prepared(
        prepared_rings, CustomClassifier(DecisionTreeClassifier(maxDepth=6))
    )
    assert model.algorithm == "DecisionTreeClassifier"
    assert model.predict(rings).where("prediction != label").count() < 10


def test_svm_learns_nonlinear_boundary_and_confidence_increases_with_margin(
    rings, prepared_rings
):
    scored = (
        fit_prepared(prepared_rings, KernelSvm())
        .predict(rings)
        .toPandas()
        .sort_values("margin")
    )
    assert (scored.prediction == scored.label).all()
    assert scored.confidence.is_monotonic_increasing
    assert scored.confidence.mean() == pytest.approx(0.25, abs=0.01)


def test_isolation_forest_ranks_injected_outliers_first(spark):
    points = np.random.default_rng(2).normal(size=(2_000, 3))
    points[:5] += 12
    df = spark.createDataFrame(pa.table(dict(zip("xyz", points.T, strict=True))))
    scored = fit_model(df, "isolation_forest").predict(df).toPandas()
    assert (scored.nlargest(5, "anomaly_score").x > 6).all()
    assert (
        scored.prediction == (scored.anomaly_score > scored.anomaly_score.quantile(0.9))
    ).all()
    assert scored.prediction.sum() == 200


def test_path_lengths_match_reference_tree_traversal():
    rng = np.random.default_rng(4)
    sample = rng.integers(0, 4, size=(40, 2)).astype(float)
    tree = batch_math.build_isolation_tree(sample, 6, rng)

    def compute_path_length(point: np.ndarray) -> float:
        node, node_samples, depth = 0, sample, 0
        while node < len(tree["cuts"]) and np.isfinite(tree["cuts"][node]):
            column = tree["columns"][node]
            threshold = tree["cuts"][node]
            node_samples = node_samples[
                (node_samples[:, column] > threshold) == (point[column] > threshold)
            ]
            node = 2 * node + (2 if point[column] > threshold else 1)
            depth = depth + 1
        return depth + batch_math.expected_path_length(len(node_samples))

    actual = batch_math.mean_path_length(
        sample, *(array[None] for array in tree.values())
    )
    assert actual.tolist() == [compute_path_length(point) for point in sample]
    assert [
        batch_math.expected_path_length(size) for size in (1, 2, 256)
    ] == pytest.approx([0, 1, 10.2487], abs=1e-4)


def test_model_is_independent_of_input_partitioning(rings):
    first_df, second_df = (
        fit_model(df, SMALL_FOREST).predict(rings)
        for df in (rings, rings.repartition(7))
    )
    assert_same_rows(
        first_df.select("x", "confidence"),
        second_df.select("x", "confidence"),
        tolerance=1e-12,
    )


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir):
    transactions_df = read_table(spark, awkward_dir, "chain_transactions")
    log_df = read_table(spark, awkward_dir, "prediction_log").where("label IN (0, 1)")

    def train_and_score(labels_df):
        model, split_df = train_on_outcomes(transactions_df, labels_df, SMALL_FOREST)
        return collect_rows(
            model.predict(split_df).select("transaction_hash", "split", "confidence")
        )

    baseline = train_and_score(log_df)
    hashes = {
        split: {row[0] for row in baseline if row[1] == split}
        for split in ("train", "test")
    }
    assert not hashes["train"] & hashes["test"]
    flipped = when(
        col("transaction_hash").isin(hashes["test"]), 1 - col("label")
    ).otherwise(col("label"))
    assert_same_rows(train_and_score(log_df.withColumn("label", flipped)), baseline)


def test_invalid_model_operations_raise_descriptive_errors(
    spark, rings, prepared_rings, output
):
    with pytest.raises(ValueError, match="Unknown algorithm 'boosting'"):
        train(rings, "boosting")
    with pytest.raises(ValueError, match="no rows"):
        fit_model(rings.limit(0))
    with pytest.raises(ValueError, match="random_forest"):
        feature_importance(spark, fit_prepared(prepared_rings, LogisticRegression()))
    with pytest.raises(FileNotFoundError, match="no saved model"):
        ModelStore(spark, output).activate("unknown")
    with pytest.raises(FileNotFoundError, match="no active model"):
        ModelStore(spark, output).load()


def test_model_store_registers_versions_and_audits_each_change(
    spark, awkward_dir, rings, prepared_rings, output
):
    store = ModelStore(spark, output)
    existing_versions_df = read_table(spark, awkward_dir, "model_registry")
    store.register(existing_versions_df)
    store.register(existing_versions_df)
    model, split_df = train(rings, SMALL_FOREST)
    first_model = model.evaluated(split_df)
    second_model = fit_prepared(prepared_rings, LogisticRegression())
    store.publish(first_model, "first")
    store.publish(second_model, "second")
    store.activate(first_model.version, "rollback")
    store.activate(first_model.version, "no change")

    assert store.load().version == first_model.version
    audit_df = store.trail.read().orderBy("event_time")
    assert collect_rows(
        audit_df.select("old_version", "model_version", "change_reason")
    ) == [
        ("v2", first_model.version, "first"),
        (first_model.version, second_model.version, "second"),
        (second_model.version, first_model.version, "rollback"),
    ]
    registry = {row.version: row for row in store.registry().collect()}
    assert store.registry().count() == len(registry) == 5
    holdout = first_model.predict(split_df.where("split = 'test'")).toPandas()
    metrics = registry[first_model.version].validation_metrics
    assert metrics.auc == pytest.approx(pairwise_auc(holdout.label, holdout.confidence))
    assert metrics.accuracy == pytest.approx(
        (holdout.label == holdout.prediction).mean()
    )
