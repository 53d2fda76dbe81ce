"""An approximate RBF-kernel SVM for datasets too large for a full kernel matrix.

Each row is embedded by its similarity to a fixed number of landmark rows (Williams and Seeger,
"Using the Nyström Method to Speed Up Kernel Machines", 2001), and MLlib fits a linear SVM to
the embeddings of all rows. Probabilities come from Platt scaling of the margin (Platt, 1999).
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exp, explode, lit, when

from chainsieve.functions.numeric import column
from chainsieve.ml.batch_math import rbf_kernel, to_list_array, to_matrix
from chainsieve.ml.preparation import INPUTS_COL, select_inputs_with_random_key
from chainsieve.ml.stages import Algorithm, ParamWithDefault, PersistableStage
from chainsieve.operators.splitting import DRAW
from chainsieve.session import cached

log = logging.getLogger(__name__)

# Eigenvalues of the landmark kernel matrix below this threshold are numerical noise.
_MIN_EIGENVALUE = 1e-8
# LinearSVC rejects all-zero labels unless the column metadata declares both classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class KernelSvmModel(PersistableStage, Model, HasFeaturesCol):
    """Adds ``margin``, a ``prediction`` based on its sign, and the fraud probability as ``confidence``."""

    landmarks = ParamWithDefault("inputs of each landmark row")
    weights = ParamWithDefault(
        "what full similarity to each landmark adds to the margin"
    )
    intercept = ParamWithDefault("margin of a row that is far from all landmarks")
    gamma = ParamWithDefault("how fast similarity falls with the squared distance")
    slope = ParamWithDefault("rise of the log odds of fraud with the margin", 1.0)
    offset = ParamWithDefault("log odds of fraud at a margin of 0", 0.0)

    def margin(self) -> Column:
        """Return the signed decision value, where positive values indicate fraud."""
        params = self.settings
        landmarks = np.array(params.landmarks)
        weights = np.array(params.weights)
        gamma = params.gamma

        @arrow_udf("double")
        def kernel_sum(features: pa.Array) -> pa.Array:
            return pa.array(rbf_kernel(to_matrix(features), landmarks, gamma) @ weights)

        return (
            kernel_sum(vector_to_array(column(self.getFeaturesCol())))
            + params.intercept
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = col("margin")
        confidence = 1 / (
            1 + exp(-(self.settings.slope * margin + self.settings.offset))
        )
        scored_df = dataset.withColumn("margin", self.margin())
        return scored_df.withColumns(
            {"prediction": (margin > 0).cast("int"), "confidence": confidence}
        )


class KernelSvm(Algorithm):
    """Fits the SVM to finite feature vectors. Logs a warning if it does not converge within ``max_iterations``."""

    name = "svm"
    ranking_column = "margin"

    cost = ParamWithDefault(
        "weight of the summed hinge loss against half the squared weights", 1.0
    )
    landmarks = ParamWithDefault(
        "number of landmark rows; more come closer to the exact kernel", 128
    )
    tolerance = ParamWithDefault(
        "the fit ends once twenty iterations lower the loss by less than this share of the first",
        1e-4,
    )
    max_iterations = ParamWithDefault("limit on the iterations", 1_000)

    def _fit(self, dataset: DataFrame) -> KernelSvmModel:
        settings = self.settings
        train_df = select_inputs_with_random_key(
            dataset, self.getFeaturesCol(), self.getSeed(), "label"
        )
        row_count, variance = _compute_count_and_variance(
            dataset, column(self.getFeaturesCol())
        )
        gamma = 1 / (variance or 1)
        landmarks = self._choose_landmarks(train_df)
        eigenvalues, eigenvectors = np.linalg.eigh(
            rbf_kernel(landmarks, landmarks, gamma)
        )
        component_mask = eigenvalues > _MIN_EIGENVALUE
        whitening = eigenvectors[:, component_mask] / np.sqrt(
            eigenvalues[component_mask]
        )

        @arrow_udf("array<double>")
        def embed(features: pa.Array) -> pa.Array:
            return to_list_array(
                rbf_kernel(to_matrix(features), landmarks, gamma) @ whitening
            )

        reg_param = 1 / (settings.cost * row_count)
        max_iter = settings.max_iterations
        linear_svc = LinearSVC(
            regParam=reg_param,
            maxIter=max_iter,
            tol=settings.tolerance,
            standardization=False,
        )
        embedded_df = train_df.select(
            array_to_vector(embed(INPUTS_COL)).alias("features"), "label"
        )
        linear_model = linear_svc.fit(
            embedded_df.withMetadata("label", _BINARY_LABEL_METADATA)
        )
        if linear_model.summary().totalIterations >= max_iter:
            log.warning(
                "The support-vector machine had not converged after %d iterations",
                max_iter,
            )
        model = KernelSvmModel(
            featuresCol=self.getFeaturesCol(),
            landmarks=landmarks.tolist(),
            weights=(whitening @ linear_model.coefficients.toArray()).tolist(),
            intercept=linear_model.intercept,
            gamma=gamma,
        )
        slope, offset = _fit_sigmoid(
            dataset.select(model.margin().alias("margin"), "label"), row_count
        )
        return model.copy({model.slope: slope, model.offset: offset})

    def _choose_landmarks(self, df: DataFrame) -> np.ndarray:
        """Sample half the landmarks from each class, since the decision boundary lies close to the minority class."""
        rows_per_class = math.ceil(self.settings.landmarks / 2)
        non_fraud_df, fraud_df = (
            df.filter(col("label") == label).orderBy(DRAW).limit(rows_per_class)
            for label in (0, 1)
        )
        return to_matrix(
            non_fraud_df.unionByName(fraud_df).toArrow().sort_by(DRAW)[INPUTS_COL]
        )


def _compute_count_and_variance(
    df: DataFrame, features_col: Column
) -> tuple[int, float]:
    """Return the row count and total feature variance, rounded so it does not depend on summation order."""
    row_count, variances = df.select(
        Summarizer.metrics("count", "variance").summary(features_col)
    ).first()[0]
    return row_count, float(
        f"{variances.toArray().sum() * (row_count - 1) / row_count:.9g}"
    )


def _fit_sigmoid(margins_df: DataFrame, row_count: int) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and offset of the fraud log odds. The slope is never negative."""
    with cached(margins_df):
        positives = margins_df.filter(col("label") == 1).count()
        negatives = row_count - positives
        # Smooth the labels to keep the slope finite when the classes are separable.
        fraud_weight = when(
            col("label") == 1, (positives + 1) / (positives + 2)
        ).otherwise(1 / (negatives + 2))
        smoothed_df = margins_df.withColumn("target", explode(lit([0, 1]))).select(
            array_to_vector(array("margin")).alias("features"),
            "target",
            when(col("target") == 1, fraud_weight)
            .otherwise(1 - fraud_weight)
            .alias("weight"),
        )
        sigmoid = LogisticRegression(labelCol="target", weightCol="weight").fit(
            smoothed_df
        )
    if sigmoid.coefficients[0] > 0:
        return float(sigmoid.coefficients[0]), sigmoid.intercept
    return 0.0, math.log((positives + 1) / (negatives + 1))
