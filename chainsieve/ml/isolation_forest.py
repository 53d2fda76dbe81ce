"""Unsupervised anomaly detection that flags rows isolated by only a few random splits.

Based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Spark samples rows for each tree and builds
the trees in parallel. Model size is fixed by the hyperparameters, so it is serialized with the scoring tasks.
Split thresholds are uniform between a feature's minimum and maximum, so scores are invariant to feature scaling.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence

from chainsieve.functions.numeric import column
from chainsieve.ml.batch_math import (
    expected_path_length,
    build_isolation_tree,
    mean_path_length,
    to_matrix,
)
from chainsieve.ml.preparation import INPUTS_COL, select_inputs_with_random_key
from chainsieve.ml.stages import Algorithm, ParamWithDefault, PersistableStage
from chainsieve.operators.distributions import exact_quantile
from chainsieve.operators.splitting import DRAW, uniform
from chainsieve.sources.workspace import materialize

# An isolation forest ranks rows but produces no probabilities to use as a confidence.
NEUTRAL_CONFIDENCE = 0.5

_TREE_ARRAY_NAMES = ("columns", "cuts", "depths")


class IsolationForestModel(PersistableStage, Model, HasFeaturesCol):
    """Adds ``anomaly_score``, ``prediction`` and a neutral ``confidence``."""

    columns = ParamWithDefault("for each tree, the input that each inner node cuts")
    cuts = ParamWithDefault("for each tree, the value at which each inner node cuts")
    depths = ParamWithDefault("for each tree, the expected depth of a row in each leaf")
    sample_size = ParamWithDefault("number of rows that each tree grew from")
    threshold = ParamWithDefault("score above which a row is an outlier", 1.0)

    def anomaly_score(self) -> Column:
        """Return the anomaly score in (0, 1]. Rows that are easier to isolate score higher."""
        tree_arrays = [np.array(self.getOrDefault(name)) for name in _TREE_ARRAY_NAMES]
        expected_depth = expected_path_length(self.settings.sample_size) or 1.0

        @arrow_udf("double")
        def isolation_score(features: pa.Array) -> pa.Array:
            return pa.array(
                2
                ** (
                    -mean_path_length(to_matrix(features), *tree_arrays)
                    / expected_depth
                )
            )

        return isolation_score(vector_to_array(column(self.getFeaturesCol())))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = (col("anomaly_score") > self.settings.threshold).cast("int")
        scored_df = dataset.withColumn("anomaly_score", self.anomaly_score())
        return scored_df.withColumns(
            {"prediction": prediction, "confidence": lit(NEUTRAL_CONFIDENCE)}
        )


class IsolationForest(Algorithm):
    """Fits an isolation forest to feature vectors with finite values. No labels are required."""

    name = "isolation_forest"
    ranking_column = "anomaly_score"

    trees = ParamWithDefault("number of trees", 100)
    sample_size = ParamWithDefault("number of rows that each tree grows from", 256)
    contamination = ParamWithDefault("share of the training rows to flag", 0.1)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        forest = self._grow(
            select_inputs_with_random_key(
                dataset, self.getFeaturesCol(), self.getSeed()
            )
        )
        scores_df = materialize(
            dataset.select(forest.anomaly_score().alias("anomaly_score"))
        )
        return forest.copy(
            {
                forest.threshold: exact_quantile(
                    scores_df, "anomaly_score", 1 - self.settings.contamination
                )
            }
        )

    def _grow(self, df: DataFrame) -> IsolationForestModel:
        """Build the trees without fitting a threshold. The returned model scores rows but flags none."""
        row_count, seed = df.count(), self.getSeed()
        if not row_count:
            raise ValueError("There are no rows to train on")
        sample_size = min(self.settings.sample_size, row_count)
        height = max((sample_size - 1).bit_length(), 1)

        def grow_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
            tree_id = key[0].as_py()
            sample = to_matrix(candidates.sort_by("ticket")[INPUTS_COL][:sample_size])
            tree_arrays = build_isolation_tree(
                sample, height, np.random.default_rng([abs(seed), tree_id])
            )
            return pa.Table.from_pylist([{"tree": tree_id, **tree_arrays}])

        schema = "tree bigint, columns array<bigint>, cuts array<double>, depths array<double>"
        tree_table = (
            self._offers(df, row_count)
            .groupBy("tree")
            .applyInArrow(grow_tree, schema)
            .toArrow()
            .sort_by("tree")
        )
        tree_params = tree_table.select(_TREE_ARRAY_NAMES).to_pydict()
        return IsolationForestModel(
            featuresCol=self.getFeaturesCol(), sample_size=sample_size, **tree_params
        )

    def _offers(self, df: DataFrame, row_count: int) -> DataFrame:
        """Oversample candidate rows for each tree. Those with the lowest random ``ticket`` values form its sample.

        Each tree samples independently from the full dataset. This costs one hash per row and tree during
        the scan, and only the candidates are shuffled.
        """
        settings = self.settings
        return (
            df.withColumn("tree", explode(sequence(lit(1), lit(settings.trees))))
            .select(
                "tree",
                uniform(lit(settings.seed), col("tree"), col(DRAW)).alias("ticket"),
                INPUTS_COL,
            )
            .filter(col("ticket") < (2 * settings.sample_size + 100) / row_count)
        )
