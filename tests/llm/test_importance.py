"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsieve.llm import hashed_features, queries
from chainsieve.llm.hashed_features import ALPHABET, FeatureHasher
from chainsieve.llm.importance import fit_importance, resample
from chainsieve.llm.words import Words
from chainsieve.session import create_small_df
from tests.llm.samples import SYLLABLES, documents, random_text
from tests.support import assert_same_rows, collect_rows, values

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]
PIECES = [
    "the",
    "The",
    "é",
    "É",
    "9",
    "x" * 8,
    "x" * 16,
    "y" * 63,
    "語" * 30,
    " ",
    " ",
    "-",
    "\n",
    "\x00",
]


def reference_buckets(
    text: str | None, with_pairs: bool, n_buckets: int = 10_000
) -> list[int]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    bigrams = [b" ".join(pair) for pair in pairwise(words)] if with_pairs else []
    return [zlib.crc32(feature) % n_buckets for feature in words + bigrams]


def reference_gumbel_noise(doc_id: int | None, seed: int) -> int:
    id_hash = int(
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()[:8],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))


def reference_resampling(
    docs, targets, with_pairs: bool, percent: int, seed: int
) -> list[tuple]:
    features = [reference_buckets(text, with_pairs) for _, text in docs]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text, with_pairs)
    )
    corpus_size = corpus_counts.total() + 10_000
    target_size = target_counts.total() + 10_000
    log_ratios = {
        i: math.floor(
            1000
            * math.log(
                (target_counts[i] + 1)
                * corpus_size
                / ((corpus_counts[i] + 1) * target_size)
            )
        )
        for i in corpus_counts
    }
    weights = [sum(map(log_ratios.get, doc_features)) for doc_features in features]
    scores = [
        weight + reference_gumbel_noise(doc_id, seed)
        for weight, (doc_id, _) in zip(weights, docs, strict=True)
    ]
    eligible = [
        i
        for i, (_, text) in enumerate(docs)
        if len(reference_buckets(text, False)) >= 20
    ]
    eligible.sort(key=lambda i: (-scores[i], docs[i][0] is None, docs[i][0]))
    ranks = {
        i: rank
        for rank, i in enumerate(eligible[: percent * len(eligible) // 100], start=1)
    }
    return [
        (doc[0], len(features[i]), weights[i], scores[i], ranks.get(i))
        for i, doc in enumerate(docs)
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join),
        max_size=6,
    ),
    st.booleans(),
)
def test_cached_and_uncached_features_match_crc32_buckets(texts, use_cache):
    cached_features = (
        (
            ["the", "é", "x" * 8, "x" * 16],
            ["the the", "é the", "the 9", f"{'x' * 16} é"],
        )
        if use_cache
        else ()
    )
    actual = [[] for _ in texts]
    for doc_indices, buckets in FeatureHasher(977, True, *cached_features).features(
        Words.of(pa.array(texts, pa.string()), ALPHABET)
    ):
        for doc_index, bucket in zip(doc_indices, buckets, strict=True):
            actual[doc_index].append(bucket)
    assert actual == [reference_buckets(text, True, 977) for text in texts]


def test_frequent_features_use_cached_hashes(spark, monkeypatch):
    docs = documents(spark, [(1, "To be, or not TO BE " + "z" * 17)])
    hasher = FeatureHasher.fit(docs, 100, with_pairs=True, sample_texts=10)
    assert (hasher.head_words, hasher.head_pairs[0]) == (
        ["be", "to", "not", "or"],
        "to be",
    )
    cache_misses = []
    monkeypatch.setattr(
        hashed_features,
        "_continued",
        lambda states, _, indices: cache_misses.append(indices.tolist()) or states,
    )
    list(hasher.features(Words.of(pa.array(["to be unseen or to"]), ALPHABET)))
    assert cache_misses == [[2], [2, 3, 4]]


@pytest.mark.parametrize(("with_pairs", "head_sample"), [(True, 40), (False, 0)])
def test_resampling_matches_reference(spark, as_if_large, with_pairs, head_sample):
    rng = random.Random(13)
    targets = [random_text(rng, 200, SYLLABLES[:4]) for _ in range(20)] + [None]
    rows = [
        (i, random_text(rng, rng.randint(15, 60), SYLLABLES[: 4 if i < 20 else 12]))
        for i in range(200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "?!"),
        (None, targets[0]),
        (203, random_text(rng, 150_000, SYLLABLES[4:])),
    ]
    rows += [(204, targets[1])] * 4
    docs = documents(spark, rows, "weight", "rank", "place", "part", "a.b")
    target_docs = documents(spark, list(enumerate(targets)))
    model = fit_importance(
        docs, target_docs, with_pairs=with_pairs, head_sample=head_sample
    )
    resampled = resample(model.weigh(docs), 0.29, seed=5)
    assert_same_rows(
        resampled.select(RESULT_COLUMNS),
        reference_resampling(rows, targets, with_pairs, 29, 5),
    )
    assert collect_rows(resampled.select("place", "part", "`a.b`").distinct()) == [
        ("place", "part", "a.b")
    ]
    assert set(values(resampled.filter("rank <= 15"), "doc_id")) <= {
        *range(20),
        None,
        204,
    }


def test_ties_break_by_smallest_id_and_duplicates_are_ranked_across_partitions(
    spark, as_if_large
):
    rows = [
        (doc_id, 20, -reference_gumbel_noise(doc_id, 0))
        for doc_id in [None, 9, *[5] * 997, 2]
    ]
    resampled = resample(
        create_small_df(spark, rows, "doc_id long, n_words long, weight long"), 1
    )
    assert values(resampled.orderBy("rank"), "doc_id") == [2, *[5] * 997, 9, None]
    assert sorted(values(resampled, "rank")) == list(range(1, 1_001))
    assert max(resampled.rdd.glom().map(len).collect()) < 300


def test_resample_handles_empty_tables_and_rejects_invalid_fraction(spark):
    empty_docs = documents(spark, [])
    rows = [(1, "word " * 20)]
    assert (
        resample(
            fit_importance(empty_docs, empty_docs).weigh(empty_docs), 0.5
        ).collect()
        == []
    )
    weighted_docs = fit_importance(documents(spark, rows), empty_docs).weigh(
        documents(spark, rows)
    )
    assert_same_rows(
        resample(weighted_docs, 1).select(RESULT_COLUMNS),
        reference_resampling(rows, [], True, 100, 0),
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        resample(weighted_docs, 10)


def test_resampling_query_samples_ten_percent_using_unigrams(spark, sample_dir):
    docs = collect_rows(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text")
    )
    targets = values(queries.read(spark, sample_dir, "benchmark"), "text")
    assert_same_rows(
        queries.importance_resampling(spark, sample_dir),
        reference_resampling(docs, targets, False, 10, 2024),
    )
