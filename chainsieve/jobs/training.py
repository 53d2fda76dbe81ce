"""Train a model from a feature file, then save, register and audit the new version."""

import logging
import time
from dataclasses import replace

from pyspark.sql import DataFrame

from chainsieve.jobs.feature_files import load_features
from chainsieve.ml.model import DEFAULT_ALGORITHM, resolve_algorithm, read_metadata
from chainsieve.ml.stages import Algorithm
from chainsieve.ml.store import ModelStore
from chainsieve.ml.training import TrainingResult, train, with_known_labels
from chainsieve.ml.tuning import DEFAULT_NUM_FOLDS, ParamGrid, TuningResult, tune
from chainsieve.operators.evaluation import COUNT_METRICS, RATE_METRICS
from chainsieve.operators.splitting import SEED, TEST_SHARE, train_test_split
from chainsieve.schemas import DOUBLE, INT, LONG, STRING, build_schema
from chainsieve.session import create_small_df

log = logging.getLogger(__name__)

TRAINING_REPORT = build_schema(
    split=STRING,
    algorithm=STRING,
    model_version=STRING,
    feature_count=INT,
    **dict.fromkeys(COUNT_METRICS, LONG),
    **dict.fromkeys(RATE_METRICS, DOUBLE),
    auc=DOUBLE,
)


def run_training(
    store: ModelStore,
    data_path: str,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    reason: str = "training run",
) -> TrainingResult:
    """Train on plain or gzipped feature CSV files, evaluate on the train and test splits, and publish the model."""
    algorithm = resolve_algorithm(algorithm)
    start_time = time.monotonic()
    fitted_model, labeled_df = train(
        load_features(store.spark, data_path), algorithm, test_share, seed
    )
    model = replace(
        fitted_model.evaluated(labeled_df),
        training_seconds=time.monotonic() - start_time,
    )
    store.publish(model, reason)
    log.info(
        "Published %s model %s with metrics %s",
        model.algorithm,
        model.version,
        model.metrics,
    )
    return TrainingResult(model, labeled_df)


def run_tuning(
    store: ModelStore,
    data_path: str,
    param_grid: ParamGrid,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    num_folds: int = DEFAULT_NUM_FOLDS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> TuningResult:
    """Like ``run_training``, but select hyperparameters by cross-validation on the train split only."""
    labeled_df = with_known_labels(
        train_test_split(load_features(store.spark, data_path), test_share, seed)
    )
    fitted_model, trials = tune(
        labeled_df.filter("split = 'train'"), param_grid, algorithm, num_folds, seed
    )
    model = fitted_model.evaluated(labeled_df)
    store.publish(model, f"best of {len(trials)} settings")
    return TuningResult(model, trials)


def build_training_report(store: ModelStore, version: str) -> DataFrame:
    """Build a metrics report with one row per split from the model's saved metadata."""
    metadata = read_metadata(store.spark, store.model_path(version))
    model_info = {
        "algorithm": metadata["algorithm"],
        "model_version": version,
        "feature_count": len(metadata["feature_names"]),
    }
    return create_small_df(
        store.spark,
        [model_info | split_metrics for split_metrics in metadata["metrics"].values()],
        TRAINING_REPORT,
    )
