"""End-to-end pipeline for the first model: build features from raw blocks, then train, publish and score."""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chainsieve.jobs.feature_run import (
    CLEANED_FEATURES,
    DEFAULT_RUN,
    RunSettings,
    run_features,
)
from chainsieve.jobs.training import run_training
from chainsieve.ml.model import DEFAULT_ALGORITHM
from chainsieve.ml.stages import Algorithm
from chainsieve.ml.store import ModelStore
from chainsieve.ml.training import with_known_labels
from chainsieve.operators.splitting import compute_test_size
from chainsieve.schemas import DOUBLE, INT, STRING, build_schema
from chainsieve.session import create_small_df
from chainsieve.sources.csv_files import read_csv
from chainsieve.sources.tables import write_parquet

PREDICTION = build_schema(
    CLEANED_FEATURES,
    split=STRING,
    label=INT,
    prediction=INT,
    confidence=DOUBLE,
    model_version=STRING,
)


class FirstModelResult(NamedTuple):
    """The feature run manifest, model version, written predictions, and duration of each step in seconds."""

    manifest: dict
    version: str | None
    predictions: DataFrame
    seconds: dict[str, float]


def build_first_model(
    blocks: DataFrame,
    output: str,
    settings: RunSettings = DEFAULT_RUN,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    registry: DataFrame | None = None,
) -> FirstModelResult:
    """Run the feature pipeline, train a model, and score the train and test files with the reloaded model.

    Training holds out a ``validation`` split from the train file, so the test file stays unseen. The model store at
    ``<output>/store`` is initialised with a copy of ``registry``. If no training rows remain, no model is built.
    """
    spark = blocks.sparkSession
    manifest = run_features(blocks, output, settings)
    durations = {"features": manifest["duration_seconds"]}
    train_count = manifest.get("train_samples", 0)
    if train_count == compute_test_size(train_count, settings.test_share):
        return FirstModelResult(
            manifest, None, create_small_df(spark, [], PREDICTION), durations
        )

    store = ModelStore(spark, f"{output}/store")
    paths = manifest["paths"]
    if registry is not None:
        store.register(registry)
    model, train_val_df = run_training(
        store,
        paths["train"],
        algorithm,
        settings.test_share,
        settings.seed,
        "first run",
    )

    start_time = time.monotonic()
    test_df = with_known_labels(
        read_csv(spark, paths["test"], CLEANED_FEATURES)
    ).withColumn("split", lit("test"))
    all_splits_df = (
        train_val_df.select(test_df.columns)
        .replace("test", "validation", "split")
        .union(test_df)
    )
    scored_df = store.load(model.version).predict(all_splits_df)
    output_df = scored_df.select(
        *(col(field.name).cast(field.dataType) for field in PREDICTION)
    )
    predictions = write_parquet(output_df, f"{output}/predictions/{model.version}")
    durations |= {
        "training": model.training_seconds,
        "scoring": time.monotonic() - start_time,
    }
    return FirstModelResult(manifest, model.version, predictions, durations)
