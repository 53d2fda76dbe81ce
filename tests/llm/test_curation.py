"""End-to-end tests of the curation jobs, using synthetic text with Parquet input and output."""

import math
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array_join, lit

from chainsieve.llm.curation import (
    audit_sources,
    draw_like_target,
    draw_with_model,
    filter_quality,
)
from chainsieve.session import create_small_df
from tests.llm.samples import SYLLABLES, random_text
from tests.llm.test_divergence import reference_audit
from tests.llm.test_importance import reference_buckets, reference_resampling
from tests.support import assert_same_rows, values

CONFLICTING_COLUMNS = ("document", "row", "weight", "kept", "a.b")


@pytest.fixture
def landed(spark, tmp_path):
    def write_documents(name: str, rows) -> str:
        docs = create_small_df(
            spark, rows, "doc_id long, text string, lang string, source string"
        ).coalesce(2)
        docs.withColumns(
            {column: lit(column) for column in CONFLICTING_COLUMNS}
        ).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_documents


def test_quality_filter_rejects_spam_using_previous_crawl_sketches(
    spark, landed, output
):
    rng = random.Random(21)
    clean = [(i, random_text(rng, 60), "en", "news") for i in range(60)]
    spam = [
        (i, random_text(rng, 60).replace(" ", "$ "), "en", "news")
        for i in range(100, 108)
    ]
    second_crawl_path = landed(
        "second", [*spam, clean[0], clean[0], (None, None, None, None)]
    )
    filter_quality(spark, landed("first", clean), f"{output}/1")
    filter_quality(spark, second_crawl_path, f"{output}/2", earlier=f"{output}/1")

    kept, rejected, sketches, summary = (
        spark.read.parquet(f"{output}/2/{name}")
        for name in ("kept", "rejected", "sketches", "summary")
    )
    assert_same_rows(kept, [(*clean[0], *CONFLICTING_COLUMNS)] * 2)
    expected = [(None, "base_rules"), *((row[0], "symbols") for row in spam)]
    assert_same_rows(
        rejected.select("document.doc_id", array_join("reasons", ",")), expected
    )
    assert sum(values(sketches.filter("signal = 'symbols'"), "count")) == 70
    assert_same_rows(
        summary.select("kept", "documents", "words"),
        [(True, 2, 120), (False, 8, 480), (False, 1, 0)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        filter_quality(spark, second_crawl_path, f"{output}/2")


def test_writes_only_sampled_rows_when_cutoff_splits_duplicates(spark, landed, output):
    rng = random.Random(22)
    targets = [random_text(rng, 40, SYLLABLES[:4])] * 100
    texts = (
        [(i, random_text(rng, 40)) for i in range(45)]
        + [(None, targets[0])] * 15
        + [(50, None), (51, "")]
    )
    corpus_path = landed("corpus", [(*row, "en", None) for row in texts])
    draw_like_target(
        spark,
        corpus_path,
        landed("target", [(0, text, None, None) for text in targets]),
        output,
        0.2,
        seed=3,
    )

    expected = reference_resampling(texts, targets, True, 20, 3)
    sampled_rows = [
        (*row, "en", None, *CONFLICTING_COLUMNS)
        for row, scored in zip(texts, expected, strict=True)
        if scored[-1]
    ]
    assert 0 < sum(row[0] is None for row in sampled_rows) < 15
    assert_same_rows(spark.read.parquet(f"{output}/scores").drop("n_words"), expected)
    assert_same_rows(spark.read.parquet(f"{output}/drawn"), sampled_rows)


def test_overview_lists_nearest_and_farthest_sources_and_distinctive_terms(
    spark, landed, output
):
    texts = {
        "daily": "the vote the law",
        "weekly": "the law the vote",
        "shop": "buy buy buy now the",
    }
    rows = [(0, text, "en", source) for source, text in texts.items()] * 3 + [
        (1, "allein", "de", None)
    ]
    audit_sources(spark, landed("corpus", rows), output)
    assert_same_rows(
        spark.read.parquet(f"{output}/divergences"),
        reference_audit([(*row[2:], row[1]) for row in rows]),
    )
    overview = spark.read.parquet(f"{output}/overview")
    assert_same_rows(
        overview.select(
            "source", "nearest", "farthest", array_join("telling_terms", " ")
        ),
        [
            ("daily", "weekly", "shop", "law vote the"),
            ("weekly", "daily", "shop", "law vote the"),
            ("shop", "daily", "daily", "buy now"),
        ],
    )


def test_incremental_audit_matches_full_recompute(spark, landed, output):
    # "rare" only reaches the three-document minimum with the second crawl, which omits the source that has no terms.
    first_crawl = [
        (1, "the rare vote", "en", "daily"),
        (2, "the the law", "en", "shop"),
        (3, None, "en", None),
    ] * 2
    second_crawl = [
        (4, "The RARE law", "en", "weekly"),
        first_crawl[1],
        (5, "", None, "daily"),
    ]
    audit_sources(spark, landed("first", first_crawl), f"{output}/1")
    audit_sources(
        spark, landed("second", second_crawl), f"{output}/2", earlier=f"{output}/1"
    )
    expected = reference_audit(
        [(*row[2:], row[1]) for row in first_crawl + second_crawl]
    )
    assert "rare" in {row[3] for row in expected}
    assert_same_rows(spark.read.parquet(f"{output}/2/divergences"), expected)
    assert (
        sum(values(spark.read.parquet(f"{output}/2/tally/sources"), "documents")) == 9
    )


def reference_kl_divergence(targets: list[str], texts: list[str | None]) -> float:
    def bucket_probabilities(corpus: list[str | None]) -> list[float]:
        counts = Counter(
            bucket
            for text in corpus
            for bucket in reference_buckets(text, with_pairs=True)
        )
        smoothed_total = counts.total() + 10_000
        return [(counts[bucket] + 1) / smoothed_total for bucket in range(10_000)]

    return sum(
        p * math.log(p / q)
        for p, q in zip(
            bucket_probabilities(targets), bucket_probabilities(texts), strict=True
        )
    )


def test_resampling_reduces_kl_divergence_and_saved_model_reproduces_scores(
    spark, landed, output
):
    rng = random.Random(23)
    targets = [random_text(rng, 200, SYLLABLES[:2]) for _ in range(300)]
    texts = [
        random_text(rng, 200, SYLLABLES if i % 10 else SYLLABLES[:2])
        for i in range(200)
    ] + [None, ""]
    rows = [(i, text, "en", None) for i, text in enumerate(texts)]
    draw_like_target(
        spark,
        landed("corpus", rows),
        landed("target", [(0, text, "", "") for text in targets]),
        output,
    )
    divergences = reference_kl_divergence(targets, texts), reference_kl_divergence(
        targets, texts[:200:10]
    )
    assert_same_rows(spark.read.parquet(f"{output}/distances"), [(20, *divergences)])
    assert divergences[1] < divergences[0]

    draw_with_model(
        spark, landed("later", rows[150:]), f"{output}/model.json", f"{output}/later"
    )
    initial_scores, later_scores = (
        spark.read.parquet(f"{path}/scores").drop("rank")
        for path in (output, f"{output}/later")
    )
    assert_same_rows(later_scores, initial_scores.filter("doc_id >= 150"))
    assert sorted(values(spark.read.parquet(f"{output}/later/drawn"), "doc_id")) == [
        150,
        160,
        170,
        180,
        190,
    ]


def test_empty_corpus_produces_empty_tables(spark, landed, output):
    empty_path = landed("nothing", [])
    filter_quality(spark, empty_path, output)
    draw_like_target(spark, empty_path, empty_path, output)
    audit_sources(spark, empty_path, output)
    assert all(
        spark.read.parquet(f"{output}/{name}").isEmpty()
        for name in ("kept", "rejected", "drawn", "overview")
    )
