"""Resample a corpus to target domain weights using probabilistic domain labels.

A classifier trained on a labelled table gives each document a posterior over the domains. Sampled at ``rate``, a
document contributes an expected ``rate * tokens * posterior`` tokens to each domain. The rates are fitted by projected
gradient descent on a least-squares loss so that the expected totals match the targets.
"""

import math
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    map_values,
    sequence,
    xxhash64,
)

from chainsieve.llm.arrays import matrix_to_lists, lists_to_matrix
from chainsieve.llm.fitting import class_sizes, minimise, sample_per_class
from chainsieve.llm.frames import (
    apply_in_slices,
    quoted_col,
    unique_column_name,
    utf8_text_col,
    uniform,
    with_struct_fields,
)
from chainsieve.llm.ngrams import profiles
from chainsieve.sources.workspace import materialize

NGRAM_ORDERS = (3,)
HASH_BITS = 11
MAX_STEPS = 500
ROWS_PER_TASK = 100_000
# Stop early once the relative loss improvement over this many steps is below the tolerance.
_PATIENCE = 5

_SCORE_SCHEMA = "struct<n_tokens: long, posteriors: map<string, double>, rate: double>"


@dataclass(frozen=True)
class DomainClassifier:
    """A softmax regression over character trigrams. The last row of its weights holds the intercepts."""

    domains: list[str]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        return np.exp(
            _log_softmax(
                profiles(texts, NGRAM_ORDERS, HASH_BITS) @ self.weights[:-1]
                + self.weights[-1]
            )
        )


@dataclass(frozen=True)
class ProjectedGradientDescent:
    """Recorded steps of a projected gradient descent over the sampling rates of all documents.

    A document's gradient is the dot product of its posteriors and a shared vector of domain errors. Each step is
    therefore only a few numbers, and any task can replay the steps for its own rows without rewriting a rates table.
    """

    start: float = 1.0
    max_rate: float = math.inf
    # Each step's momentum and domain errors.
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = previous_rates = np.full(len(posteriors), self.start)
        for momentum, errors in self.steps:
            updated_rates = (
                rates + momentum * (rates - previous_rates) - posteriors @ errors
            )
            rates, previous_rates = updated_rates.clip(0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts for each domain."""

    classifier: DomainClassifier
    descent: ProjectedGradientDescent
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def annotate(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        seed: int = 0,
    ) -> DataFrame:
        """Add ``n_tokens``, ``posteriors``, ``rate`` and ``copies``, overwriting existing columns with these names.

        ``copies`` is the rate after unbiased stochastic rounding by a hash of id and text, so duplicate rows get the
        same value. Null or blank text has no tokens and gets rate 0. Text is never truncated. Empty input returns an
        empty DataFrame.
        """
        scored_df = with_struct_fields(
            docs, _score_documents(docs, text_column, self.classifier, self.descent)
        )
        return scored_df.withColumn(
            "copies", _copies(col("rate"), id_column, text_column, seed)
        )

    def sample(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        seed: int = 0,
    ) -> DataFrame:
        """Return each row unchanged, repeated ``copies`` times as computed by ``annotate``."""
        copies_column = unique_column_name(docs, "copies")
        copy_index_column = unique_column_name(docs, "copy")
        rate = _score_documents(docs, text_column, self.classifier, self.descent)[
            "rate"
        ]
        sampled_df = docs.withColumn(
            copies_column, _copies(rate, id_column, text_column, seed)
        ).filter(col(copies_column) > 0)
        return sampled_df.withColumn(
            copy_index_column, explode(sequence(lit(1), copies_column))
        ).drop(copies_column, copy_index_column)


def train_domain_classifier(
    labelled_df: DataFrame,
    domain_column: str,
    text_column: str = "text",
    *,
    max_rows: int = 5_000,
    penalty: float = 0.02,
) -> DomainClassifier:
    """Fit on at most ``max_rows`` distinct texts, sampled equally per domain and reweighted to the true domain sizes.

    Rows with a null domain are ignored. If no rows remain, every document is assigned to a single domain, ``all``.
    """
    examples = labelled_df.select(
        quoted_col(domain_column).cast("string").alias("label"),
        utf8_text_col(text_column).alias("text"),
    )
    domain_sizes = class_sizes(examples.filter(col("label").isNotNull()))
    shape = ((1 << HASH_BITS) + 1, max(len(domain_sizes), 1))
    if len(domain_sizes) < 2:
        return DomainClassifier(list(domain_sizes) or ["all"], np.zeros(shape))

    spark = labelled_df.sparkSession
    domains = list(domain_sizes)
    profile = apply_in_slices(
        spark,
        lambda texts: matrix_to_lists(profiles(texts, NGRAM_ORDERS, HASH_BITS)),
        "array<float>",
        col("text"),
    )
    sample = sample_per_class(examples, max(1, max_rows // len(domain_sizes)))
    sample = sample.select(
        "label", xxhash64("text").alias("order"), profile.alias("profile")
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("order", "ascending")])
    features = lists_to_matrix(sample["profile"])
    one_hot_labels = sample["label"].to_numpy()[:, None] == np.array(domains, object)
    class_priors = np.array(list(domain_sizes.values())) / sum(domain_sizes.values())
    sample_weights = (
        one_hot_labels
        @ (class_priors * len(features) / np.maximum(one_hot_labels.sum(axis=0), 1))
    )[:, None]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params.reshape(shape)[:-1]
        intercepts = params.reshape(shape)[-1]
        log_probs = _log_softmax(
            features @ coefficients.astype(np.float32) + intercepts
        )
        errors = sample_weights * (np.exp(log_probs) - one_hot_labels)
        loss = (
            penalty / 2 * (coefficients**2).sum()
            - (sample_weights * log_probs)[one_hot_labels].sum()
        )
        return loss, np.append(
            features.T @ errors.astype(np.float32) + penalty * coefficients,
            errors.sum(axis=0),
        )

    return DomainClassifier(
        domains,
        minimise(loss_and_gradient, math.prod(shape), tolerance=1e-5).reshape(shape),
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    budget: float = 1.0,
    max_rate: float = 4.0,
    text_column: str = "text",
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` that give each domain its weighted share of the token budget.

    The token budget is ``budget`` times the corpus's count of whitespace-separated tokens. Domains missing from
    ``weights`` default to their current token share, domains unknown to the classifier are ignored, and the weights
    are then normalized to sum to 1. The fit converges when every domain is within ``tolerance`` times the token budget
    of its target. If the targets are infeasible, it warns and returns the closest fit. Each step makes one pass over
    the per-document token counts and posteriors.
    """
    if not all(
        0 <= value < math.inf for value in (budget, max_rate, *weights.values())
    ):
        raise ValueError(
            "The weights, the budget and the highest rate must be finite and not negative"
        )
    scored_df = with_struct_fields(
        docs.select(quoted_col(text_column)),
        _score_documents(docs, text_column, classifier, ProjectedGradientDescent()),
    )
    posteriors_df = materialize(
        scored_df.select("n_tokens", map_values("posteriors").alias("posteriors"))
    )
    posteriors_df = posteriors_df.coalesce(
        max(1, math.ceil(posteriors_df.count() / ROWS_PER_TASK))
    )

    available_tokens = _expected_tokens(
        posteriors_df, ProjectedGradientDescent(), len(classifier.domains)
    )
    current_shares = available_tokens / max(available_tokens.sum(), 1)
    target_weights = np.array(
        [
            weights.get(domain, share)
            for domain, share in zip(classifier.domains, current_shares, strict=True)
        ]
    )
    targets = (
        budget * available_tokens.sum() * target_weights / (target_weights.sum() or 1)
    )
    abs_tolerance = tolerance * targets.sum()
    scale = np.maximum(available_tokens, 1)

    # Errors are scaled by domain size and documents are weighted by token count, so a step size of 1 is always stable.
    descent = ProjectedGradientDescent(min(budget, max_rate), max_rate)
    expected = previous_expected = descent.start * available_tokens
    losses = [((expected - targets) ** 2 / scale).sum()]
    steps_since_restart = 0
    while np.abs(expected - targets).max() > abs_tolerance:
        stalled = (
            len(losses) > _PATIENCE
            and min(losses[-_PATIENCE:]) > (1 - tolerance) * losses[-_PATIENCE - 1]
        )
        if stalled or len(descent.steps) == MAX_STEPS:
            gap = f"{np.abs(expected - targets).max():,.0f} tokens after {len(descent.steps)} steps"
            warnings.warn(
                f"A domain misses its target by {gap}", RuntimeWarning, stacklevel=2
            )
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        errors = (
            expected + momentum * (expected - previous_expected) - targets
        ) / scale
        descent = replace(descent, steps=(*descent.steps, (momentum, errors)))
        expected, previous_expected = (
            _expected_tokens(posteriors_df, descent, len(targets)),
            expected,
        )
        losses.append(((expected - targets) ** 2 / scale).sum())
        steps_since_restart = steps_since_restart + 1 if losses[-1] < losses[-2] else 0

    tokens_by_domain = (
        dict(zip(classifier.domains, tokens.tolist(), strict=True))
        for tokens in (targets, expected)
    )
    return Mixture(classifier, descent, *tokens_by_domain)


def _expected_tokens(
    posteriors_df: DataFrame, descent: ProjectedGradientDescent, domain_count: int
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            posteriors = lists_to_matrix(batch["posteriors"])
            tokens = (
                descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
            yield pa.record_batch({"tokens": matrix_to_lists(tokens[None])})

    sum_exprs = (F.sum(col("tokens")[domain]) for domain in range(domain_count))
    totals = (
        posteriors_df.mapInArrow(compute_partial_sums, "tokens array<double>")
        .agg(*sum_exprs)
        .first()
    )
    return np.array([total or 0.0 for total in totals])


def _score_documents(
    docs: DataFrame,
    text_column: str,
    classifier: DomainClassifier,
    descent: ProjectedGradientDescent,
) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        posteriors = classifier.posteriors(texts)
        token_counts = np.array([len(text.split()) for text in texts.to_pylist()])
        posteriors_by_domain = pa.MapArray.from_arrays(
            matrix_to_lists(posteriors).offsets,
            pa.array(classifier.domains * len(texts)),
            posteriors.ravel(),
        )
        rates = np.where(token_counts > 0, descent.rates(posteriors), 0.0)
        return pa.StructArray.from_arrays(
            [token_counts, posteriors_by_domain, rates],
            ["n_tokens", "posteriors", "rate"],
        )

    return apply_in_slices(
        docs.sparkSession, score_batch, _SCORE_SCHEMA, utf8_text_col(text_column)
    )


def _copies(rate: Column, id_column: str, text_column: str, seed: int) -> Column:
    return ceil(
        rate - uniform(lit(seed), quoted_col(id_column), quoted_col(text_column))
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
