import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from chainsieve.llm.mixing import fit_mixture, train_domain_classifier
from chainsieve.llm.queries import DOMAIN_WEIGHTS, TOKEN_BUDGET, soft_membership_mixing
from chainsieve.session import create_small_df
from tests.llm.samples import SYLLABLES, documents, random_text

SOURCES = {"books": SYLLABLES, "code": ("if", "(x)", "{", "}", "=0;", "_id")}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    examples = [
        (source, random_text(rng, 40, syllables))
        for source, syllables in SOURCES.items()
        for _ in range(20)
    ]
    return train_domain_classifier(
        create_small_df(spark, [*examples, (None, "x")], "source string, text string"),
        "source",
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    word_counts = (
        [(60, 0)] * 300
        + [(0, 60)] * 30
        + [(rng.randint(20, 40), 30) for _ in range(60)]
        + [(20_000, 0)]
    )
    texts = [
        f"{random_text(rng, n_book_words)} {random_text(rng, n_code_words, SOURCES['code'])}"
        for n_book_words, n_code_words in word_counts
    ]
    return documents(
        spark,
        [*enumerate([None, " ", *texts]), (2, texts[0]), (None, texts[1])],
        "copies",
        "rate",
    )


def token_totals(rows: pd.DataFrame) -> pd.Series:
    return (
        pd.DataFrame(map(dict, rows.posteriors))
        .mul(rows.rate * rows.n_tokens, axis=0)
        .sum()
    )


def test_expected_tokens_match_targets_with_capped_rates(classifier, docs):
    mixture = fit_mixture(
        docs,
        classifier,
        {"books": 3, "code": 2, "unknown": 9},
        budget=0.5,
        max_rate=2.7,
    )
    rows = mixture.annotate(docs).toPandas()
    assert dict(token_totals(rows) / rows.n_tokens.sum()) == pytest.approx(
        {"books": 0.3, "code": 0.2}, abs=1e-3
    )
    assert dict(token_totals(rows)) == pytest.approx(mixture.expected_tokens)
    assert rows.rate[:2].tolist() == [0, 0] and rows.rate.max() == 2.7
    assert rows.rate.nunique() > 50
    assert ((rows.copies - rows.rate).abs() < 1).all()
    assert rows.copies.sum() == pytest.approx(rows.rate.sum(), rel=0.1)

    sample = mixture.sample(docs).collect()
    assert Counter(row.text for row in sample) == Counter(rows.text.repeat(rows.copies))
    assert {row[2:] for row in sample} == {("copies", "rate")}


def test_unconstrained_rates_match_dense_least_squares_solution(classifier, docs):
    rows = (
        fit_mixture(docs, classifier, {"books": 5, "code": 1}, tolerance=1e-7)
        .annotate(docs)
        .toPandas()
    )
    rows = rows[rows.n_tokens > 0]
    posteriors = pd.DataFrame(map(dict, rows.posteriors)).to_numpy()
    token_counts = rows.n_tokens.to_numpy()
    # Solve for the rates that meet the targets while minimizing the token-weighted squared distance from 1.
    residuals = token_counts.sum() * np.array([5, 1]) / 6 - token_counts @ posteriors
    expected_rates = 1 + posteriors @ np.linalg.solve(
        posteriors.T * token_counts @ posteriors, residuals
    )
    assert rows.rate.tolist() == pytest.approx(expected_rates.tolist(), abs=1e-4)


def test_infeasible_targets_warn_and_return_best_effort_fit(classifier, docs):
    with pytest.warns(RuntimeWarning, match="misses its target"):
        mixture = fit_mixture(
            docs, classifier, {"books": 1, "code": 1}, max_rate=1, tolerance=0.01
        )
    assert mixture.expected_tokens["code"] < mixture.target_tokens["code"] / 3
    assert mixture.expected_tokens["books"] == pytest.approx(
        mixture.target_tokens["books"], rel=0.1
    )


def test_empty_labels_yield_single_domain_and_empty_corpus_yields_empty_sample(spark):
    fallback_classifier = train_domain_classifier(
        create_small_df(spark, [], "source string, text string"), "source"
    )
    single_doc = documents(spark, [(1, "two words")])
    empty_docs = documents(spark, [])
    assert fit_mixture(single_doc, fallback_classifier, {}, budget=2).annotate(
        single_doc
    ).first()[2:] == (2, {"all": 1.0}, 2.0, 2)
    assert (
        fit_mixture(empty_docs, fallback_classifier, {}).sample(empty_docs).collect()
        == []
    )


def test_mixing_query_matches_production_weights(spark, sample_dir):
    rows = soft_membership_mixing(spark, sample_dir).toPandas()
    assert len(rows) == 1_000
    assert dict(
        token_totals(rows) / rows.n_tokens.sum() / TOKEN_BUDGET
    ) == pytest.approx(DOMAIN_WEIGHTS, abs=1.1e-3)
