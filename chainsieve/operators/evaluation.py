"""Binary classification metrics for rows with a 0/1 ``label``, a 0/1 ``prediction`` and a score.

Pass ``by`` to compute metrics per group, such as per day or model version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from chainsieve.functions.numeric import ratio, share

COUNT_METRICS = ("samples", "positives", "predicted_positives", "true_positives")
RATE_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "fraud_rate",
    "predicted_fraud_rate",
)

_MIN_F1_DENOMINATOR = 1e-8


def classification_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``COUNT_METRICS`` and the derived ``RATE_METRICS``. Empty input returns no rows."""
    return _with_rates(_aggregate_counts(df, by)).filter(col("samples") > 0)


def metrics_with_auc(
    df: DataFrame, by: Sequence[str] = (), score: str = "confidence"
) -> DataFrame:
    """Compute ``COUNT_METRICS``, ``RATE_METRICS`` and the exact ROC AUC, which is null if only one class is present.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting as
    half. Rows are aggregated per distinct score and range-partitioned by score. Pairs are then counted
    within each partition and finally across partitions, so no single task processes all scores.
    """
    negatives = col("samples") - col("positives")
    pair_count = col("positives").cast("double") * negatives
    score_counts_df = _aggregate_counts(df, [*by, score]).withColumn(
        "ordered_pairs", pair_count / 2
    )
    partitioned_df = score_counts_df.repartitionByRange(*by, score).withColumn(
        "score_range", spark_partition_id()
    )
    totals_df = _merge_partial_auc(
        _merge_partial_auc(partitioned_df, [*by, "score_range"], score),
        by,
        "score_range",
    )
    return (
        _with_rates(totals_df)
        .withColumn("auc", ratio(col("ordered_pairs"), pair_count, None))
        .drop("ordered_pairs")
    )


def confusion_matrix(df: DataFrame) -> DataFrame:
    """Return all four (label, prediction) cells, with raw counts and counts normalized by label and by prediction.

    On the diagonal, the two normalized values are that class's recall and precision.
    """
    samples, positives, predicted_positives, true_positives = map(col, COUNT_METRICS)
    label_totals = (samples - positives, positives)
    prediction_totals = (samples - predicted_positives, predicted_positives)
    counts = {
        (0, 0): samples - positives - predicted_positives + true_positives,
        (0, 1): predicted_positives - true_positives,
        (1, 0): positives - true_positives,
        (1, 1): true_positives,
    }
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            count.alias("samples"),
            share(count, label_totals[label]).alias("share_of_label"),
            share(count, prediction_totals[prediction]).alias("share_of_prediction"),
        )
        for (label, prediction), count in counts.items()
    ]
    return _aggregate_counts(df, ()).select(inline(array(*cells)))


def _aggregate_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_positive = col("label") == 1
    is_flagged = col("prediction") == 1
    counts = (
        F.count("*"),
        count_if(is_positive),
        count_if(is_flagged),
        count_if(is_positive & is_flagged),
    )
    return df.groupBy(*by).agg(
        *(count.alias(name) for name, count in zip(COUNT_METRICS, counts, strict=True))
    )


def _with_rates(counts_df: DataFrame) -> DataFrame:
    samples, positives, predicted_positives, true_positives = map(col, COUNT_METRICS)
    precision = share(true_positives, predicted_positives)
    recall = share(true_positives, positives)
    return counts_df.withColumns(
        {
            "accuracy": share(
                samples - positives - predicted_positives + 2 * true_positives, samples
            ),
            "precision": precision,
            "recall": recall,
            "f1_score": 2
            * precision
            * recall
            / greatest(precision + recall, lit(_MIN_F1_DENOMINATOR)),
            "fraud_rate": share(positives, samples),
            "predicted_fraud_rate": share(predicted_positives, samples),
        }
    )


def _merge_partial_auc(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Merge partial AUC aggregates by ascending score. Each positive outranks all negatives in preceding aggregates."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = zeroifnull(
        F.sum(col("samples") - col("positives")).over(preceding_window)
    )
    return (
        df.withColumn(
            "ordered_pairs",
            col("ordered_pairs")
            + col("positives").cast("double") * preceding_negatives,
        )
        .groupBy(*by)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*COUNT_METRICS, "ordered_pairs")
            )
        )
    )
