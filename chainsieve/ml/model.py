"""Fraud models that bundle an MLlib preprocessing and classification pipeline with its metadata."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chainsieve.functions.times import processing_time, format_time_label, utc_now
from chainsieve.ml.isolation_forest import IsolationForest
from chainsieve.ml.kernel_svm import KernelSvm
from chainsieve.ml.mllib import LogisticRegression, RandomForest
from chainsieve.ml.preparation import (
    INPUTS_COL,
    InputPreparer,
    Preparation,
    TrainingSet,
    build_training_set,
)
from chainsieve.ml.stages import Algorithm
from chainsieve.operators.evaluation import metrics_with_auc
from chainsieve.operators.splitting import SEED
from chainsieve.sources import files

ALGORITHMS = {
    kind.name: kind
    for kind in (RandomForest, LogisticRegression, KernelSvm, IsolationForest)
}
DEFAULT_ALGORITHM = RandomForest.name


@dataclass(frozen=True)
class FraudModel:
    """A fitted pipeline and its metadata. ``metrics`` maps each split (``train`` or ``test``) to its counts and rates."""

    algorithm: str
    parameters: Mapping
    version: str
    training_date: datetime
    train_samples: int
    pipeline: PipelineModel
    ranking_column: str
    metrics: Mapping[str, Mapping] = field(default_factory=dict)
    training_seconds: float | None = None

    @classmethod
    def of(
        cls,
        pipeline: PipelineModel,
        algorithm: Algorithm,
        train_samples: int,
        start_time: datetime,
    ) -> "FraudModel":
        """Create a new model version from a freshly fitted ``build_fraud_pipeline`` pipeline."""
        now = utc_now()
        return cls(
            algorithm=algorithm.name,
            parameters=vars(algorithm.settings),
            version=format_time_label(now),
            training_date=now,
            train_samples=train_samples,
            pipeline=pipeline,
            ranking_column=algorithm.ranking_column,
            training_seconds=(now - start_time).total_seconds(),
        )

    @property
    def preparation(self) -> Preparation:
        return self.pipeline.stages[0].preparation

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[1]

    @property
    def feature_names(self) -> list[str]:
        return self.preparation.names

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``confidence``, ``is_fraud``, ``model_version`` and ``prediction_time``.

        Rows are scored independently without a shuffle, so this also works on streaming DataFrames.
        """
        predictions_df = self.pipeline.transform(features_df)
        return predictions_df.drop(INPUTS_COL).withColumns(
            {
                "is_fraud": col("prediction") == 1,
                "model_version": lit(self.version),
                "prediction_time": processing_time(),
            }
        )

    def evaluated(self, df: DataFrame) -> "FraudModel":
        """Return a copy with ``metrics`` computed on ``df``, which must have ``label`` and ``split`` columns."""
        metrics_df = metrics_with_auc(self.predict(df), ["split"], self.ranking_column)
        return replace(
            self, metrics={row["split"]: row.asDict() for row in metrics_df.collect()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last so a partially saved model cannot be loaded.

        ``<path>/pipeline`` can also be loaded directly with ``PipelineModel.load``.
        """
        if files.exists(spark, path):
            raise FileExistsError(f"A model cannot be saved over {path}")
        self.pipeline.write().session(spark).save(f"{path}/pipeline")
        metadata = {
            name: value for name, value in vars(self).items() if name != "pipeline"
        }
        metadata_json = json.dumps(
            metadata | {"feature_names": self.feature_names}, indent=2, default=str
        )
        files.write_text(spark, f"{path}/model.json", metadata_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        metadata = {
            name: value
            for name, value in read_metadata(spark, path).items()
            if name != "feature_names"
        }
        metadata["training_date"] = datetime.fromisoformat(metadata["training_date"])
        return cls(
            **metadata,
            pipeline=PipelineModel.read().session(spark).load(f"{path}/pipeline"),
        )


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a saved model's metadata without loading its classifier."""
    if not files.exists(spark, f"{path}/model.json"):
        raise FileNotFoundError(f"There is no saved model at {path}; train one first")
    return json.loads(files.read_text(spark, f"{path}/model.json"))


def resolve_algorithm(algorithm: Algorithm | str) -> Algorithm:
    """Instantiate a named algorithm with default settings, or return an existing instance unchanged."""
    if not isinstance(algorithm, str):
        return algorithm
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; choose from {', '.join(ALGORITHMS)}"
        )
    return ALGORITHMS[algorithm]()


def build_fraud_pipeline(
    algorithm: Algorithm, inputs: Sequence[str] | None = None
) -> Pipeline:
    """Build an unfitted pipeline mapping features, which may have missing values, to ``prediction`` and ``confidence``."""
    preparer = InputPreparer(featuresCol=INPUTS_COL, inputs=inputs)
    return Pipeline(
        stages=[preparer, *algorithm.with_settings(featuresCol=INPUTS_COL).stages()]
    )


def fit_model(
    df: DataFrame,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    inputs: Sequence[str] | None = None,
    seed: int = SEED,
) -> FraudModel:
    """Fit a model to all rows of ``df``. A ``label`` column is required except for the isolation forest."""
    algorithm = resolve_algorithm(algorithm)
    return fit_prepared(build_training_set(df, inputs, seed), algorithm, seed)


def fit_prepared(
    train_set: TrainingSet, algorithm: Algorithm, seed: int = SEED
) -> FraudModel:
    """Fit a model to a prepared training set, which can be reused across fits."""
    start_time = utc_now()
    estimator = algorithm.with_settings(seed=seed)
    return FraudModel.of(
        build_fraud_pipeline(estimator, train_set.inputs).fit(train_set.rows),
        estimator,
        train_set.size,
        start_time,
    )
