"""Test text metrics against reference counts, sketches against exact quantiles, and thresholds on low-quality text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from chainsieve.llm import quantile_sketch, queries
from chainsieve.llm.quality_rules import (
    filter_documents,
    fit_thresholds,
    apply_thresholds,
    sketch_signals,
)
from chainsieve.llm.text_measures import add_text_metrics
from chainsieve.operators import lookups
from chainsieve.session import create_small_df
from tests.llm.samples import documents, random_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows, values

SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def with_symbols(text: str) -> str:
    return text.replace("a ", "a| ").replace("e ", "e& ").replace("n ", "n# ")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return synthetic prose, a symbol-heavy source, and the edge cases under test (IDs from 900)."""
    rng = random.Random(12)
    rows = [(i, random_text(rng, 80), "en", "news") for i in range(150)]
    rows += [
        (200 + i, with_symbols(random_text(rng, 80)), "en", "code") for i in range(40)
    ]
    rows += [
        (300 + i, random_text(rng, 80, ["donau", "dampf", "schiff"]), None, None)
        for i in range(40)
    ]
    symbol_text = with_symbols(random_text(rng, 80))
    long_words = random_text(rng, 80, ["donau", "dampf", "schiff"])
    return rows + [
        (900, symbol_text, "en", "news"),
        (901, symbol_text, "en", "code"),
        (902, symbol_text, "en", "tiny"),
        (903, long_words, "en", "news"),
        (904, long_words, "", None),
        (905, random_text(rng, 80).upper(), "en", "news"),
        (906, None, "en", "news"),
        (907, "one two three " * 30, "en", "news"),
        *[(None, rows[0][1], "en", "news")] * 2,
    ]


def test_text_metrics_match_reference_counts(spark):
    rng = random.Random(3)
    passage = random_text(rng, 8)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "a " * 8,
        "a " * 9,
        f"{passage} x {passage}",
        f"{passage}\n{passage}",
    ]
    texts += [
        "a\n\n \n \na\na \na\r\na",
        "no\xa0break here\x85 😀#<>|\x00",
        "ab c " * 4 + "a bc " * 4,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "b "], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts.append(random_text(rng, 150_000) + f" {passage} z\n" * 5_000)
    metrics_df = add_text_metrics(
        documents(spark, list(enumerate(texts)), "n_words", "fields", "a.b")
    )
    assert_same_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(i, *reference_counts(text)) for i, text in enumerate(texts)],
    )
    assert collect_rows(metrics_df.select("fields", "`a.b`").distinct()) == [
        ("fields", "a.b")
    ]


def test_sketches_merge_losslessly_and_meet_accuracy_bound(spark):
    samples = np.concatenate(
        [
            np.random.default_rng(1).lognormal(0, 3, 3_000),
            np.zeros(500),
            -np.arange(1.0, 501),
        ]
    )
    df = create_small_df(
        spark, enumerate([*samples, None, math.nan, math.inf]), "id long, value double"
    )
    full_sketch = quantile_sketch.build_sketch(df, [], col("value"))
    partial_sketches = quantile_sketch.build_sketch(
        df.withColumn("part", col("id") % 7), ["part"], col("value")
    )
    assert_same_rows(
        quantile_sketch.merge(partial_sketches, []), full_sketch, tolerance=0
    )

    quantiles = [0, 0.05, 0.2, 0.5, 0.99, 1]
    count, *estimates = quantile_sketch.estimate_quantiles(
        full_sketch, [], {f"q{i}": q for i, q in enumerate(quantiles)}
    ).first()
    assert count == len(samples)
    assert estimates == pytest.approx(
        np.quantile(samples, quantiles, method="inverted_cdf"),
        rel=quantile_sketch.ACCURACY,
    )


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_thresholds_apply_per_language_and_source(
    spark, corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    metrics_df = add_text_metrics(create_small_df(spark, corpus, SCHEMA))
    result_df = apply_thresholds(metrics_df, fit_thresholds(sketch_signals(metrics_df)))
    assert result_df.count() == len(corpus)
    assert sorted(
        collect_rows(
            result_df.where("NOT kept").select(
                "doc_id", "base_failed", "failed_signals"
            )
        )
    ) == [
        (900, False, ["symbols"]),
        (902, False, ["symbols"]),
        (903, False, ["word_length"]),
        (905, False, ["capitals"]),
        (906, True, []),
        (907, True, ["repeated_words"]),
    ]
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(result_df) + get_physical_plan(sketch_signals(metrics_df)),
    )


def test_thresholds_are_inclusive_and_unknown_language_uses_only_base_rules(spark):
    words = [f"w{i}" for i in range(20)]
    texts = {
        "on": words[:19] + ["##"],
        "over": words[:19] + ["###"],
        "short": words[:19],
    }
    rows = [
        (0, " ".join(text), lang, name)
        for name, text in texts.items()
        for lang in ("en", "new")
    ]
    schema = "lang string, source string, signal string, low double, high double"
    thresholds_df = create_small_df(spark, [("en", None, "symbols", None, 0.1)], schema)
    result_df = apply_thresholds(
        add_text_metrics(create_small_df(spark, rows, SCHEMA)), thresholds_df
    )
    assert_same_rows(
        result_df.where("kept").select("lang", "source"),
        [("en", "on"), ("new", "on"), ("new", "over")],
    )


def test_merged_sketches_give_same_thresholds_as_full_corpus(spark, corpus):
    first_sketch, second_sketch, full_sketch = (
        sketch_signals(add_text_metrics(create_small_df(spark, rows, SCHEMA)))
        for rows in (corpus[::2], corpus[1::2], corpus)
    )
    assert_same_rows(
        fit_thresholds(first_sketch.union(second_sketch)),
        fit_thresholds(full_sketch),
        tolerance=0,
    )


def test_filter_documents_leaves_passing_rows_unchanged(spark, corpus):
    conflicting_columns = ["kept", "n_words", "row", "bounds", "a.b"]
    docs = create_small_df(spark, corpus, SCHEMA).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )
    expected = [
        (*row, *conflicting_columns)
        for row in corpus
        if row[0] not in (900, 902, 903, 905, 906, 907)
    ]
    assert_same_rows(filter_documents(docs), expected)
    assert filter_documents(docs.limit(0)).collect() == []


def test_query_matches_reference_counts_and_quality_labels(spark, sample_dir):
    result_df = queries.adaptive_quality_rules(spark, sample_dir)
    docs = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in docs],
    )
    labelled_df = result_df.join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    ).where("NOT base_failed")
    pass_rates_df = labelled_df.groupBy("quality").agg(
        avg(col("kept").cast("int")).alias("share")
    )
    low_quality_rate, high_quality_rate = values(pass_rates_df.sort("quality"), "share")
    assert low_quality_rate < 0.1 and high_quality_rate > 0.95
