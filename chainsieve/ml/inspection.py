"""Feature importances and coefficients of fitted models, as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from chainsieve.ml.mllib import LogisticRegression, RandomForest
from chainsieve.ml.model import FraudModel
from chainsieve.session import create_small_df


def feature_importance(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Rank a random forest's features by their normalized impurity decrease."""
    _require_algorithm(model, RandomForest.name)
    importances = model.classifier.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(model.feature_names, importances, strict=True),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [(*entry, position) for position, entry in enumerate(ranked, start=1)]
    return create_small_df(
        spark, rows, "feature string, importance double, position int"
    )


def coefficients(model: FraudModel, labelled_df: DataFrame) -> DataFrame:
    """Return logistic regression coefficients for the scaled features, with the ``objective`` on ``labelled_df``."""
    _require_algorithm(model, LogisticRegression.name)
    weights = model.classifier.coefficients.toArray().tolist()
    intercept = model.classifier.intercept
    terms = (
        weight * value
        for weight, value in zip(weights, model.preparation.scaled(), strict=True)
    )
    margins_df = labelled_df.select(
        (sum(terms, lit(intercept)) * (2 * col("label") - 1)).alias("margin")
    )
    # Compute ln(1 + exp(-margin)) in a numerically stable form to avoid overflow.
    loss = greatest(-col("margin"), lit(0.0)) + log1p(exp(-F.abs("margin")))
    l2_penalty = sum(weight * weight for weight in weights) / 2
    objective_df = margins_df.agg(model.parameters["cost"] * F.sum(loss) + l2_penalty)

    rows = [*zip(model.feature_names, weights, strict=True), ("intercept", intercept)]
    coefficients_df = create_small_df(
        labelled_df.sparkSession, rows, "term string, coefficient double"
    )
    return coefficients_df.withColumn("objective", objective_df.scalar())


def _require_algorithm(model: FraudModel, algorithm: str) -> None:
    if model.algorithm != algorithm:
        raise ValueError(f"Expected a {algorithm} model, got {model.algorithm}")
