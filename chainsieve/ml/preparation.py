"""Model input selection, imputation, standardisation and partitioning for training."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, lit, zip_with
from pyspark.sql.types import ArrayType

from chainsieve.functions.numeric import column, numeric_columns, ratio
from chainsieve.ml.stages import ParamWithDefault, PersistableStage
from chainsieve.operators.cleaning import (
    FillValues,
    fill_non_finite,
    compute_median_fill_values,
)
from chainsieve.operators.distributions import Distribution, Moments, describe_columns
from chainsieve.operators.splitting import DRAW, SEED, uniform, with_random_key
from chainsieve.schemas import DOUBLE, IDENTIFIERS, build_schema
from chainsieve.sources import files
from chainsieve.sources.workspace import materialize

# Internal column for the prepared inputs, named to avoid collisions with existing columns.
INPUTS_COL = "_inputs"

_NON_FEATURE_COLUMNS = (*IDENTIFIERS, "risk_score", "label", "fold", DRAW)
_MAX_ROWS_PER_PARTITION = 500_000


class PreparedInput(NamedTuple):
    """An input column's fill values, and its training mean and population standard deviation after imputation.

    The deviation is 0 if the column was constant or had no finite values. Such an input is always scaled to 0.
    """

    name: str
    missing_fill: float | None
    infinite_fill: float | None
    mean: float
    deviation: float


@dataclass(frozen=True)
class Preparation:
    """Imputation and scaling statistics, fitted on training data and applied by column name to any DataFrame."""

    inputs: Sequence[PreparedInput]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> "Preparation":
        distributions = describe_columns(
            df, get_input_columns(df) if columns is None else columns
        )
        fills = compute_median_fill_values(df, distributions)
        return cls(
            [
                _build_prepared_input(name, dist, fills[name])
                for name, dist in distributions.items()
            ]
        )

    @property
    def names(self) -> list[str]:
        return [prepared.name for prepared in self.inputs]

    def scaled(self) -> list[Column]:
        """Return one imputed and standardised column per input, keeping the original names."""
        return [
            _impute_and_standardize(column(name), *map(lit, stats)).alias(name)
            for name, *stats in self.inputs
        ]

    def vector(self) -> Column:
        """Return the imputed and standardised inputs as a single MLlib vector column."""
        # A single expression over a constant array keeps the plan small, as it is sent with every task on every pass.
        fields = PreparedInput._fields[1:]
        stats_array = from_json(
            lit(self._to_json()),
            ArrayType(build_schema(**dict.fromkeys(fields, DOUBLE))),
        )
        values = array(*(column(name).cast(DOUBLE) for name in self.names))
        z_scores = zip_with(
            values,
            stats_array,
            lambda value, stats: _impute_and_standardize(
                value, *map(stats.getField, fields)
            ),
        )
        return array_to_vector(z_scores)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, f"{path}/preparation.json", self._to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        records = json.loads(files.read_text(spark, f"{path}/preparation.json"))
        return cls([PreparedInput(**record) for record in records])

    def _to_json(self) -> str:
        return json.dumps([prepared._asdict() for prepared in self.inputs], indent=2)


class InputPreparer(PersistableStage, Estimator, HasFeaturesCol):
    """Pipeline stage that fits a ``Preparation``."""

    inputs = ParamWithDefault(
        "names of the input columns; by default all numeric ones that are no target"
    )

    def _fit(self, dataset: DataFrame) -> "InputPreparerModel":
        preparation = Preparation.fit(dataset, self.settings.inputs)
        return InputPreparerModel(
            featuresCol=self.getFeaturesCol(), statistics=preparation.inputs
        )


class InputPreparerModel(PersistableStage, Model, HasFeaturesCol):
    """Adds the imputed and standardised inputs as a feature vector, leaving the original columns unchanged."""

    statistics = ParamWithDefault("for each input, the fields of a PreparedInput")

    @property
    def preparation(self) -> Preparation:
        return Preparation(
            [PreparedInput(*fields) for fields in self.settings.statistics]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if missing_cols := [
            name for name in self.preparation.names if name not in dataset.columns
        ]:
            raise ValueError(
                f"The rows lack the model inputs {', '.join(missing_cols)}"
            )
        return dataset.withColumn(self.getFeaturesCol(), self.preparation.vector())


class TrainingSet(NamedTuple):
    """Training rows with the ``inputs`` columns, a uniform random key ``DRAW``, and ``label`` and ``fold`` if present."""

    rows: DataFrame
    size: int
    inputs: list[str]


def get_input_columns(features: DataFrame) -> list[str]:
    """Return the numeric column names, excluding targets, identifiers and internal columns."""
    return [
        name for name in numeric_columns(features) if name not in _NON_FEATURE_COLUMNS
    ]


def build_training_set(
    df: DataFrame, input_cols: Sequence[str] | None = None, seed: int = SEED
) -> TrainingSet:
    """Count the rows and materialize them in a random order that depends only on the data and the seed.

    Estimators sample by row position. Deterministic partitioning and ordering make training reproducible
    regardless of the input layout, and let a lost partition be recomputed with the same samples.
    """
    input_cols = get_input_columns(df) if input_cols is None else list(input_cols)
    if not input_cols:
        raise ValueError("There are no numeric columns to train on")
    passthrough_cols = [name for name in ("label", "fold", DRAW) if name in df.columns]
    keyed_df = with_random_key(
        df.select(*map(column, input_cols), *passthrough_cols), seed
    )
    row_count = keyed_df.count()
    if not row_count:
        raise ValueError("There are no rows to train on")
    # A train or test split covers only part of the random key range, so rehash the keys to make them uniform again.
    rekeyed_df = keyed_df.withColumn(DRAW, uniform(col(DRAW)))
    partitioned_df = rekeyed_df.repartition(
        _choose_num_partitions(row_count), DRAW
    ).sortWithinPartitions(DRAW)
    return TrainingSet(materialize(partitioned_df), row_count, input_cols)


def select_inputs_with_random_key(
    dataset: DataFrame, vector_col: str, seed: int, *extra_cols: str
) -> DataFrame:
    """Select the vector as the array ``INPUTS_COL``, any ``extra_cols``, and the random key ``DRAW``, added if absent."""
    passthrough_cols = [*extra_cols, DRAW] if DRAW in dataset.columns else extra_cols
    return with_random_key(
        dataset.select(
            vector_to_array(column(vector_col)).alias(INPUTS_COL), *passthrough_cols
        ),
        seed,
    )


def _choose_num_partitions(row_count: int) -> int:
    """Return a power of two that grows slowly at first, as each partition adds fixed overhead per training pass."""
    min_partitions = math.ceil(
        max(math.sqrt(row_count / 2_000), row_count / _MAX_ROWS_PER_PARTITION)
    )
    return 2 ** (min_partitions - 1).bit_length()


def _impute_and_standardize(
    value: Column,
    missing_fill: Column,
    infinite_fill: Column,
    mean: Column,
    std: Column,
) -> Column:
    return ratio(fill_non_finite(value, missing_fill, infinite_fill) - mean, std, 0.0)


def _build_prepared_input(
    name: str, distribution: Distribution, fill: FillValues
) -> PreparedInput:
    """Derive the imputed column's statistics from the moments of its finite values, avoiding another scan."""
    if not distribution.count:
        return PreparedInput(name, None, None, 0.0, 0.0)
    infinite_count = distribution.negative_infinities + distribution.positive_infinities
    partial_moments = [
        distribution.moments,
        Moments(distribution.missing, fill.missing),
        Moments(infinite_count, fill.infinite),
    ]
    moments = Moments.pooled(partial_moments)
    if not math.isfinite(distribution.maximum - distribution.minimum):
        raise ValueError(f"The values of {name} are too large to be scaled")
    return PreparedInput(
        name, fill.missing, fill.infinite, moments.mean, moments.population_std
    )
