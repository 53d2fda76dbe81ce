"""MLlib classifiers configured for fraud detection."""

from abc import abstractmethod

from pyspark.ml import Estimator, Transformer, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, zeroifnull

from chainsieve.ml.stages import Algorithm, ParamWithDefault, PersistableStage

FRAUD_PROBABILITY_ABOVE = 0.5
# Below this row count, caching node IDs costs about as much as it saves.
MIN_ROWS_TO_CACHE = 50_000
# With node ID caching, training uses about 18 bytes of cache per row per tree, so this is roughly 1 GB.
CACHED_ROW_TREES_PER_CORE = 60_000_000

# Checkpointing node IDs is only worthwhile for forests that need many passes.
_PASSES_PER_CHECKPOINT = 20
_OUTPUTS = {
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
    "predictionCol": "_class",
}


class FraudVerdict(PersistableStage, Transformer):
    """Replaces a classifier's output columns with ``confidence`` (the fraud probability) and ``prediction``."""

    threshold = ParamWithDefault(
        "probability above which a row is flagged", FRAUD_PROBABILITY_ABOVE
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # A model trained without fraud examples may not output a probability for that class.
        fraud_probability = zeroifnull(get(vector_to_array(col("_probability")), 1))
        return (
            dataset.withColumn("confidence", fraud_probability)
            .withColumn(
                "prediction", (col("confidence") > self.settings.threshold).cast("int")
            )
            .drop(*_OUTPUTS.values())
        )


class MllibAlgorithm(Algorithm):
    """Fits an MLlib probabilistic classifier and returns the native MLlib model."""

    def stages(self) -> list[Estimator | Transformer]:
        return [self, FraudVerdict()]

    def _fit(
        self, dataset: DataFrame
    ) -> classification.ProbabilisticClassificationModel:
        classifier = self._classifier_for(dataset)
        column_params = _OUTPUTS | {"featuresCol": self.getFeaturesCol()}
        return classifier.fit(
            dataset,
            {classifier.getParam(param): name for param, name in column_params.items()},
        )

    @abstractmethod
    def _classifier_for(
        self, dataset: DataFrame
    ) -> classification.ProbabilisticClassifier:
        """Return a classifier configured with this algorithm's settings."""


class RandomForest(MllibAlgorithm):
    """A random forest that considers ``sqrt(num_features)`` features at each split."""

    name = "random_forest"

    trees = ParamWithDefault("number of trees", 100)
    max_depth = ParamWithDefault("limit on the depth of a tree", 10)
    min_leaf_rows = ParamWithDefault("fewest training rows in a leaf", 1)
    max_bins = ParamWithDefault("limit on the cut points that are tried per input", 64)
    cache_node_ids = ParamWithDefault(
        "whether executors keep each row's node in each tree; by default, if that pays and fits"
    )

    def fits_in_cache(self, spark: SparkSession, rows: int) -> int:
        """Return how many such forests, each training on ``rows`` rows, can cache node IDs concurrently."""
        return (
            CACHED_ROW_TREES_PER_CORE
            * spark.sparkContext.defaultParallelism
            // max(rows * self.settings.trees, 1)
        )

    def _classifier_for(
        self, dataset: DataFrame
    ) -> classification.RandomForestClassifier:
        settings = self.settings
        return classification.RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            cacheNodeIds=self._caches_node_ids(dataset),
            checkpointInterval=_PASSES_PER_CHECKPOINT,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )

    def _caches_node_ids(self, dataset: DataFrame) -> bool:
        """Return whether to cache node IDs.

        Without caching, every pass traverses each tree from the root for each row. The fitted trees are the same either way.
        """
        if self.settings.cache_node_ids is not None:
            return self.settings.cache_node_ids
        row_count = dataset.count()
        return (
            row_count >= MIN_ROWS_TO_CACHE
            and self.fits_in_cache(dataset.sparkSession, row_count) > 0
        )


class LogisticRegression(MllibAlgorithm):
    """Logistic regression with L2 regularization."""

    name = "logistic_regression"

    cost = ParamWithDefault(
        "weight of the summed log loss against half the squared weights", 1.0
    )
    max_iterations = ParamWithDefault("limit on the iterations", 1_000)

    def _classifier_for(self, dataset: DataFrame) -> classification.LogisticRegression:
        # MLlib averages the loss, so divide the regularization parameter by the row count as well.
        reg_param = 1 / (self.settings.cost * dataset.count())
        max_iter = self.settings.max_iterations
        return classification.LogisticRegression(
            regParam=reg_param, maxIter=max_iter, standardization=False
        )


class CustomClassifier(MllibAlgorithm):
    """Wraps any other MLlib probabilistic classifier, preserving its parameters and seed."""

    def __init__(self, classifier: classification.ProbabilisticClassifier):
        super().__init__()
        self.name = type(classifier).__name__
        self._classifier = classifier

    def _classifier_for(
        self, dataset: DataFrame
    ) -> classification.ProbabilisticClassifier:
        return self._classifier
