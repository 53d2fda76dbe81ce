import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from chainsieve.llm import toxicity
from chainsieve.llm.fitting import class_sizes, sample_per_class
from chainsieve.llm.language_id import (
    HASH_BITS,
    NGRAM_ORDERS,
    OneVsOneClassifier,
    train_language_id,
)
from chainsieve.llm.ngrams import ngram_hashes
from chainsieve.llm.queries import language_id, toxicity_scores
from chainsieve.llm.toxicity import train_toxicity
from chainsieve.session import create_small_df
from tests.llm.samples import SYLLABLES, documents, random_text

# Synthetic languages labelled with real language codes. The first two differ by only one syllable.
LANGUAGES = {
    "es": (*SYLLABLES, "ción"),
    "pt": (*SYLLABLES, "ção"),
    "de": ("sch", "ung", "ei", "ä"),
    "xx": ("語", "の"),
}


def reference_ngrams(text: str, orders, bits: int) -> Counter:
    def hash_ngram(ngram: str) -> int:
        state = 0
        for character in ngram:
            state = (state ^ max(ord(character), 32)) * 0x9E3779B1 % 2**32
        return state >> 32 - bits

    padded = f" {text.lower()} "
    return Counter(
        hash_ngram(padded[i : i + order])
        for order in orders
        for i in range(len(padded) - order + 1)
    )


def test_toxicity_matches_reference_without_feature_limit(spark):
    rng = random.Random(2)
    # Synthetic toxic text with enough distinct n-grams to overflow a 16-bit index.
    toxic_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(18_000))
    examples = [(i % 2, random_text(rng, 20) + toxic_text * (i % 2)) for i in range(16)]
    model = train_toxicity(
        create_small_df(spark, examples, "toxic int, text string"), max_features=None
    )

    labelled_ngrams = [
        (label, reference_ngrams(text, toxicity.ORDERS, toxicity.HASH_BITS))
        for label, text in examples
    ]
    clean, toxic = (
        Counter(
            ngram
            for doc_label, ngrams in labelled_ngrams
            if doc_label == label
            for ngram in ngrams
        )
        for label in (0, 1)
    )

    def g_statistic(ngram: int) -> float:
        contingency_table = [
            (clean[ngram], toxic[ngram]),
            (8 - clean[ngram], 8 - toxic[ngram]),
        ]
        return 2 * sum(
            observed * math.log(2 * observed / sum(row))
            for row in contingency_table
            for observed in row
            if observed
        )

    significant_ngrams = sorted(
        ngram
        for ngram in clean + toxic
        if g_statistic(ngram) >= toxicity.MIN_G_STATISTIC
    )
    assert (
        model.features.tolist() == significant_ngrams
        and len(significant_ngrams) > 2**16
    )
    assert np.allclose(
        model.ratios,
        [
            math.log((toxic[ngram] + 1) / (clean[ngram] + 1))
            for ngram in significant_ngrams
        ],
    )

    text = toxic_text[:3_000] * 2 + toxic_text[:500] * 2
    weights = dict(zip(significant_ngrams, model.ratios * model.coefficients))
    ngrams = reference_ngrams(text, toxicity.ORDERS, toxicity.HASH_BITS)
    margin = model.intercept + sum(
        weights.get(ngram, 0) * count.bit_length() for ngram, count in ngrams.items()
    )
    score = model.score(documents(spark, [(1, text)])).first().score
    assert score == pytest.approx(1 / (1 + math.exp(-margin)))
    assert (
        model.score(documents(spark, [(1, text)] * 2), threshold=score)
        .where("predicted = 1")
        .count()
        == 2
    )


def test_language_score_matches_reference_and_ties_resolve_to_first_class(spark):
    rng = random.Random(3)
    examples = [
        (code, random_text(rng, 40, LANGUAGES[code])) for code in ("es", "pt") * 10
    ]
    model = train_language_id(
        create_small_df(spark, examples, "lang string, text string")
    )
    text = "Kalo\nMIção ção ción e"
    ngrams, (weights,) = (
        reference_ngrams(text, NGRAM_ORDERS, HASH_BITS),
        model.languages["romance"].weights,
    )
    margin = sum(
        weights[ngram] * math.sqrt(count / ngrams.total())
        for ngram, count in ngrams.items()
    )
    row = model.identify(documents(spark, [(1, text)])).first()
    assert (row.lang_pred, row.score) == (
        "pt",
        pytest.approx((1 - margin) / 2, abs=1e-5),
    )
    assert OneVsOneClassifier(["es", "pt"], np.zeros((1, 2))).decide(np.ones((1, 2)))[
        0
    ].tolist() == ["es"]


def test_long_text_yields_each_ngram_once():
    text = random_text(random.Random(1), 30_000)
    assert sum(map(len, ngram_hashes(text, (1, 4), 20))) == (len(text) + 2) + (
        len(text) - 1
    )


def test_sample_is_capped_per_class_and_deduplicated(spark):
    rows = (
        [("many", f"text {i}") for i in range(2_000)]
        + [("few", "same")] * 3
        + [("flood", "same")] * 5_000
    )
    examples = create_small_df(spark, rows, "label string, text string")
    sample = sample_per_class(examples, 50)
    assert class_sizes(sample) == {"few": 1, "flood": 1, "many": 50}


def test_distinguishes_languages_within_a_family(spark):
    rng = random.Random(1)
    examples = [
        (code, random_text(rng, 80, syllables))
        for code, syllables in LANGUAGES.items()
        for _ in range(30)
    ]
    examples += [(None, "no label"), ("fr", None), ("fr", "123"), examples[0]]
    model = train_language_id(
        create_small_df(spark, examples, "lang string, text string")
    )
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ["de"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }

    cases = [
        (code, random_text(rng, n_words, LANGUAGES[code]))
        for code in LANGUAGES
        for n_words in (60, 60, 30_000)
    ]
    cases += [("und", text) for text in (None, "", " 12 + 3 ", "🙂")]
    rows = model.identify(
        documents(spark, enumerate(text for _, text in cases), "score", "fields")
    ).collect()
    assert [row.lang_pred for row in rows] == [code for code, _ in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert {row["fields"] for row in rows} == {"fields"}


@pytest.mark.parametrize(
    ("examples", "expected"), [([], "und"), ([("en", "only one")], "en")]
)
def test_language_id_handles_fewer_than_two_languages(spark, examples, expected):
    model = train_language_id(
        create_small_df(spark, examples, "lang string, text string")
    )
    assert (
        model.identify(documents(spark, [(1, "anything")])).first().lang_pred
        == expected
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    rows = (
        language_id(spark, sample_dir)
        .toPandas()
        .merge(pq.read_table(f"{sample_dir}/documents.parquet").to_pandas())
    )
    held_out = rows[rows.held_out]
    assert len(rows) == 1_000 and 280 < len(held_out) < 390
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_detects_toxic_phrase_at_end_of_long_text(spark):
    rng = random.Random(1)
    toxic_phrase = " zorgbat zorgbat"
    examples = [
        (int(i % 8 == 0), random_text(rng, 50) + toxic_phrase * (i % 8 == 0))
        for i in range(240)
    ]
    examples += [(None, toxic_phrase), (0, None), (7, toxic_phrase), examples[0]]
    model = train_toxicity(create_small_df(spark, examples, "toxic int, text string"))
    long_text = random_text(rng, 40_000)
    docs = documents(
        spark,
        enumerate(
            [None, "", long_text, long_text + toxic_phrase, toxic_phrase.upper()]
        ),
        "score",
    )
    rows = model.score(docs).collect()
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1]
    assert 0 < rows[0].score == rows[1].score
    assert model.without_toxic(docs).drop("text").collect() == [
        (i, "score") for i in range(3)
    ]


@pytest.mark.parametrize(
    ("examples", "predicted"),
    [([], 0), ([(1, "bad")], 1), ([(1, "a"), *[(0, "b")] * 9], 0)],
)
def test_toxicity_prediction_is_constant_without_significant_features(
    spark, examples, predicted
):
    model = train_toxicity(create_small_df(spark, examples, "toxic int, text string"))
    assert {
        row.predicted
        for row in model.score(documents(spark, [(1, "a"), (2, None)])).collect()
    } == {predicted}
    assert model.score(documents(spark, [])).collect() == []


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    rows = toxicity_scores(spark, large_dir).toPandas()
    assert len(rows) == 10_000 and (rows.predicted == (rows.score >= 0.3)).all()
    held_out = rows[rows.held_out].merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
