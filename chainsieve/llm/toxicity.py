"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012), with a logistic loss so that scores can be read as probabilities. Log-scaled counts
replace binary presence features, since a word that is harmless once can indicate toxicity when repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from chainsieve.llm.arrays import lengths_to_offsets, pack, find_runs, unpack
from chainsieve.llm.fitting import class_sizes, minimise, sample_per_class, sigmoid
from chainsieve.llm.frames import (
    apply_in_slices,
    quoted_col,
    ship_library,
    utf8_text_col,
)
from chainsieve.llm.ngrams import ngram_hashes

ORDERS = (3, 4, 5, 6)
HASH_BITS = 22
THRESHOLD = 0.3
# Minimum G statistic (a measure of association with the label) for an n-gram to be selected as a feature.
# One n-gram in 10,000 reaches it by chance.
MIN_G_STATISTIC = 15.1
_HASH_RANGE_BITS = 12
_ENTRIES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the selected n-gram hashes, their log-count ratios and the scaled features' coefficients."""

    features: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

        Columns with the same names are overwritten. Null or empty text is scored like a text with no features.
        Duplicate rows get the same score, and empty input gives an empty result.
        """
        scored = docs.withColumn("score", self._score(docs, text_column))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def without_toxic(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._score(docs, text_column) < threshold)

    def _score(self, docs: DataFrame, text_column: str) -> Column:
        finder = _FeatureFinder(self.features)
        weights = self.ratios * self.coefficients
        intercept = self.intercept

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(intercept + _row_sums(weights, *finder(texts))))

        return apply_in_slices(
            docs.sparkSession, score_texts, "double", utf8_text_col(text_column)
        )


def train_toxicity(
    labelled: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    *,
    max_features: int | None = 20_000,
    max_rows_per_class: int = 10_000,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a classifier on the rows labelled 0 or 1. Other rows are ignored, and null text is treated as empty.

    Log-count ratios and G statistics are computed over all of those rows, including duplicates. The ``max_features``
    most significant n-grams are selected, or all significant ones if it is ``None``. Large groups of duplicates make
    all of their n-grams significant, so ``None`` can take about ten times the driver memory.

    The coefficients are fitted with an L2 ``penalty`` on at most ``max_rows_per_class`` distinct texts per class,
    reweighted to the original class distribution. Unless both classes are present, every text gets the same score:
    near 1 if all examples are toxic, and near 0 otherwise, including for empty input.
    """
    label = quoted_col(label_column).cast("double")
    text = utf8_text_col(text_column)
    examples = labelled.filter(label.isin(0, 1)).select(
        label.cast("int").alias("label"), text.alias("text")
    )
    class_counts = class_sizes(examples)
    if len(class_counts) < 2:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0),
            10.0 if 1 in class_counts else -10.0,
        )

    features, ratios = _log_count_ratios(examples, class_counts, max_features)
    finder = _FeatureFinder(features)
    sample = sample_per_class(examples, max_rows_per_class)
    packed_features = apply_in_slices(
        labelled.sparkSession, lambda texts: pack(*finder(texts)), "binary", col("text")
    )
    rows = sample.select("label", packed_features.alias("present")).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("present", "ascending")])
    params = _fit(
        rows["label"].to_numpy(),
        *unpack(rows["present"], finder.dtype),
        ratios,
        class_counts,
        penalty,
    )
    return ToxicityModel(features, ratios, params[:-1], float(params[-1]))


def _log_count_ratios(
    examples: DataFrame, class_counts: dict[int, int], limit: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant n-gram hashes and the log ratio of their rates in toxic and non-toxic texts."""
    ship_library(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "shelf int, cells binary, texts binary"
    )
    scored = partial_counts.groupBy("shelf").applyInArrow(
        lambda bucket: _score_ngrams(bucket, class_counts),
        "feature long, ratio double, evidence double",
    )
    # Even without a limit, the collected result has at most one row per hash value.
    top_ngrams = (
        scored
        if limit is None
        else scored.orderBy(desc("evidence"), "feature").limit(limit)
    )
    selected = top_ngrams.toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-gram document frequencies by label, emitting one row per hash range bucket (``shelf``)."""
    counts = np.zeros((1 << HASH_BITS, 2), np.uint32)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
            # NumPy increments a repeated index only once per assignment, so each n-gram counts once per document.
            counts[:, label][
                np.concatenate(list(ngram_hashes(text.as_py(), ORDERS, HASH_BITS)))
            ] += 1
    nonzero_idx = np.flatnonzero(counts)
    bucket_ids = np.arange(1 << HASH_BITS - _HASH_RANGE_BITS, dtype=np.int32)
    offsets = np.append(
        np.searchsorted(nonzero_idx, bucket_ids * (2 << _HASH_RANGE_BITS)),
        len(nonzero_idx),
    )
    local_idx = pack((nonzero_idx % (2 << _HASH_RANGE_BITS)).astype(np.uint16), offsets)
    buckets = pa.record_batch(
        {
            "shelf": bucket_ids,
            "cells": local_idx,
            "texts": pack(counts.ravel()[nonzero_idx], offsets),
        }
    )
    yield buckets.filter(np.diff(offsets) > 0)


def _score_ngrams(bucket: pa.Table, class_counts: dict[int, int]) -> pa.Table:
    """Return the log-count ratio and G statistic of each n-gram in a bucket that reaches ``MIN_G_STATISTIC``."""
    local_idx = unpack(bucket["cells"], np.uint16)[0]
    partial_counts = unpack(bucket["texts"], np.uint32)[0]
    doc_freqs = np.bincount(local_idx, partial_counts, 2 << _HASH_RANGE_BITS).reshape(
        -1, 2
    )
    totals = np.array([class_counts[0], class_counts[1]])
    priors = totals / totals.sum()
    g_stats = sum(
        2
        * (
            observed
            * np.log(
                np.maximum(observed, 1)
                / (np.maximum(observed.sum(axis=1, keepdims=True), 1) * priors)
            )
        ).sum(axis=1)
        for observed in (doc_freqs, totals - doc_freqs)
    )
    # Smoothing in proportion to the class priors keeps an unseen n-gram neutral, regardless of class imbalance.
    rates = (doc_freqs + 2 * priors) / totals
    selected = np.flatnonzero(g_stats >= MIN_G_STATISTIC)
    features = (bucket["shelf"][0].as_py() << _HASH_RANGE_BITS) + selected
    return pa.table(
        {
            "feature": features,
            "ratio": np.log(rates[selected, 1] / rates[selected, 0]),
            "evidence": g_stats[selected],
        }
    )


def _fit(
    labels: np.ndarray,
    feature_idx: np.ndarray,
    offsets: np.ndarray,
    ratios: np.ndarray,
    class_counts: dict[int, int],
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression on log-scaled counts times ratios. Return the coefficients, then the intercept."""
    priors = np.array([class_counts[0], class_counts[1]]) / (
        class_counts[0] + class_counts[1]
    )
    row_weights = (
        priors * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1)
    )[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params[:-1]
        loss = penalty / 2 * coefficients @ coefficients
        gradient = np.append(penalty * coefficients, 0)
        for start, count in zip(
            *find_runs(offsets[:-1] // _ENTRIES_PER_BATCH), strict=True
        ):
            rows = slice(start, start + count)
            bounds = offsets[start : start + count + 1]
            batch_features = feature_idx[bounds[0] : bounds[-1]].astype(np.intp)
            margins = params[-1] + _row_sums(
                ratios * coefficients, batch_features, bounds - bounds[0]
            )
            errors = row_weights[rows] * (sigmoid(margins) - labels[rows])
            loss += row_weights[rows] @ (
                np.logaddexp(0, margins) - labels[rows] * margins
            )
            gradient += np.append(
                ratios
                * np.bincount(
                    batch_features, errors.repeat(np.diff(bounds)), len(ratios)
                ),
                errors.sum(),
            )
        return loss, gradient

    return minimise(loss_and_gradient, len(ratios) + 1)


def _row_sums(
    weights: np.ndarray, feature_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(weights[feature_idx], offsets[:-1][non_empty])
    return sums


class _FeatureFinder:
    """Extracts the feature indices of each text. The lookup table is built lazily in the process that uses it."""

    def __init__(self, features: np.ndarray):
        self._features, self._numbers = features, None
        self.dtype = np.promote_types(np.min_scalar_type(len(features)), np.uint16)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated feature indices of all texts, and each text's offset into them.

        Each feature is repeated ``1 + floor(log2(count))`` times.
        """
        oov_index = len(self._features)
        if self._numbers is None:
            self._numbers = np.full(1 << HASH_BITS, oov_index, self.dtype)
            self._numbers[self._features] = np.arange(oov_index)
        rows = []
        for text in texts.to_pylist():
            chunks = map(self._numbers.take, ngram_hashes(text, ORDERS, HASH_BITS))
            feature_idx = np.sort(
                np.concatenate([indices[indices < oov_index] for indices in chunks])
            )
            run_starts, counts = find_runs(feature_idx)
            rows.append(
                feature_idx[run_starts].repeat(1 + np.log2(counts).astype(np.int64))
            )
        return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
