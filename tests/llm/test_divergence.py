"""Test the source divergence audit against pure-Python and SQL reference implementations."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from chainsieve.llm import divergence, queries, queries_sql
from chainsieve.llm.divergence import SCALE, _frequency, source_divergence
from chainsieve.llm.term_counts import count_terms
from chainsieve.session import create_small_df
from tests.llm.samples import SYLLABLES, run_corpus_sql, random_text
from tests.support import assert_same_rows, assert_same_table

SCHEMA = "lang string, source string, text string"
# Terms on both sides of each length-bucket boundary that differ only in their last byte, plus non-ASCII terms.
EDGE_CASE_TERMS = [
    prefix_len * "q" + suffix
    for prefix_len in (6, 7, 8, 14, 15, 16, 31, 32, 700)
    for suffix in "abé"
] + ["Éa", "éA", "語😀"]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())


def reference_audit(rows, min_documents=3, smoothing=1, top_terms=200) -> list[tuple]:
    def smoothed_frequencies(counts: Counter) -> dict[bytes, int]:
        smoothed_total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + SCALE * (counts[term] + smoothing) // smoothed_total
            for term in vocabulary
        }

    audit_rows = []
    for lang in {row[0] or "" for row in rows}:
        tokenized = [
            (source or "", tokenize(text))
            for doc_lang, source, text in rows
            if (doc_lang or "") == lang
        ]
        doc_frequencies = Counter(term for _, terms in tokenized for term in set(terms))
        vocabulary = [
            term for term in doc_frequencies if doc_frequencies[term] >= min_documents
        ]
        counts = {
            name: Counter(
                term for source, terms in tokenized if source == name for term in terms
            )
            for name, _ in tokenized
        }
        frequencies = {
            name: smoothed_frequencies(term_counts)
            for name, term_counts in counts.items()
        }
        q = smoothed_frequencies(sum(counts.values(), Counter()))
        for name, p in frequencies.items():
            other_frequencies = {
                other: frequencies[other] for other in frequencies if other != name
            }
            pair_scores = {
                other.encode(): sum((p[t] - r[t]) ** 2 // r[t] for t in p)
                for other, r in other_frequencies.items()
            }
            term_scores = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in p
                if counts[name][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = enumerate(
                    sorted(scores, key=lambda item: (-scores[item], item))[:limit],
                    start=1,
                )
                audit_rows += [
                    (lang, name, part, item.decode(), scores[item], rank)
                    for rank, item in ranked
                ]
    return audit_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    sources = ["hot"] * 5 + ["news", "forum", "Ünï", None, ""]
    random_rows = [
        (
            rng.choice(["en", "de", None, ""]),
            source,
            random_text(rng, 60, SYLLABLES[len(source or "") :]),
        )
        for source in rng.choices(sources, k=120)
    ]
    edge_cases = [
        ("en", "edges", "1_\x00".join(rng.sample(EDGE_CASE_TERMS, 20)))
        for _ in range(6)
    ]
    edge_cases += [
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("xx", "one", "too rare"),
        ("xx", "two", ""),
    ]
    edge_cases += [("solo", "only", "Tie TIE knot KNOT")] * 3 + [
        ("de", "twin", "ab ba"),
        ("de", "twin2", "ba ab"),
    ] * 2
    return random_rows + edge_cases


def test_terms_of_every_length_are_counted_exactly(spark, rows):
    rows = [(lang or "", source or "", text or "") for lang, source, text in rows]
    rows += [
        ("en", "long", "Word after word, " * 600_000 + "終" * 50_000),
        ("en", "long", "word"),
    ]
    occurrences = Counter(
        (*row[:2], term.decode()) for row in rows for term in tokenize(row[2])
    )
    doc_frequencies = Counter(
        (*row[:2], term.decode()) for row in rows for term in set(tokenize(row[2]))
    )
    expected = [
        (*key, count, doc_frequencies[key]) for key, count in occurrences.items()
    ]
    assert_same_rows(
        count_terms(create_small_df(spark, rows, SCHEMA).coalesce(2)), expected
    )


@pytest.mark.parametrize(
    "settings", [{}, {"min_documents": 1, "smoothing": 5, "top_terms": 3}]
)
def test_sharded_audit_matches_reference(spark, rows, settings):
    conflicting_columns = dict.fromkeys(
        ["term", "p", "rank", "value", "a.b"], lit("other")
    )
    docs = (
        create_small_df(spark, rows, SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    assert_same_rows(
        source_divergence(docs, counts_per_shard=150, **settings),
        reference_audit(rows, **settings),
    )


@pytest.mark.parametrize("sources_per_block", [1, 3])
def test_each_task_compares_at_most_two_source_blocks(
    spark, rows, monkeypatch, sources_per_block
):
    original_compare = divergence._compare_sources

    def compare_with_size_check(entries, sources):
        if len(sources) > 2 * sources_per_block:
            raise ValueError(f"{len(sources)} sources met in one task")
        return original_compare(entries, sources)

    monkeypatch.setattr(divergence, "_compare_sources", compare_with_size_check)
    shard_options = {"counts_per_shard": 40, "sources_per_block": sources_per_block}
    assert_same_rows(
        source_divergence(create_small_df(spark, rows, SCHEMA), **shard_options),
        reference_audit(rows),
    )


def test_frequencies_stay_exact_beyond_64_bits(spark):
    count = 3 * 10**12 + 1
    total_count = 9 * 10**12 + 4
    totals = create_small_df(
        spark, [(count, total_count)], "occurrences long, mass long"
    )
    assert (
        totals.select(_frequency(col("occurrences"), "mass")).first()[0]
        == 1 + SCALE * count // total_count
    )


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(create_small_df(spark, [], SCHEMA)).collect() == []


def test_audit_query_matches_sql_reference(spark, sample_dir):
    audit = queries.source_divergence_audit(spark, sample_dir).toArrow()
    assert_same_table(audit, run_corpus_sql(queries_sql.SOURCE_DIVERGENCES, sample_dir))
