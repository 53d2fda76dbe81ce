import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainsieve.llm import top_k
from chainsieve.llm.queries import exact_top_k
from chainsieve.llm.queries_sql import TOP_INNER_PRODUCTS
from chainsieve.session import create_small_df
from tests.llm.samples import run_corpus_sql
from tests.support import assert_same_table


def brute_force(queries, vectors, k):
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        ]
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def make_clustered_vectors(count: int, norm_sigma: float) -> list:
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(30, 6))[rng.integers(30, size=count)]
    directions += 0.1 * rng.normal(size=(count, 6))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return list(
        enumerate(
            (200 * directions * rng.lognormal(0, norm_sigma, (count, 1)))
            .astype(int)
            .tolist()
        )
    )


def test_search_matches_brute_force_across_blocks(spark):
    vectors = make_clustered_vectors(1_500, 1.0)
    vectors += [(2_000 + i, vectors[0][1]) for i in range(40)] + [
        (3_000, [0] * 6),
        vectors[7],
        vectors[7],
    ]
    # Cover inner products that exceed double precision, and a query whose few candidates all have negative scores.
    vectors += [
        (4_000, [2**31 + 1, 1]),
        (4_001, [2**31 + 1, 2]),
        (4_002, [2**31 + 1, 3]),
        (4_020, [-1, -1]),
    ]
    vectors += [(5_020, []), (5_021, []), (5_022, [])]
    queries = [row for row in vectors if row[0] % 20 == 0]
    invalid_rows = [(None, [999] * 6), (5_000, None), (5_040, [999, None])]
    schema = "vec_id long, embedding array<long>, block string"
    df = create_small_df(
        spark, [(*row, "extra") for row in vectors + invalid_rows], schema
    ).coalesce(2)
    result_df = top_k.top_k_products(
        df.filter("vec_id % 20 = 0"), df, 5, block_values=400
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(queries, vectors, 5)


@pytest.mark.parametrize(("spread", "by_coordinates"), [(0.0, True), (1.5, False)])
def test_buckets_are_pruned_by_coordinates_or_by_norm(
    monkeypatch, spread, by_coordinates
):
    vectors = make_clustered_vectors(8_000, spread)
    score_counts = {True: 0, False: 0}
    real_products = top_k._products

    def products_spy(left, right, paired):
        scores = real_products(left, right, paired)
        score_counts[paired] += scores.size
        return scores

    monkeypatch.setattr(top_k, "_products", products_spy)
    block = pa.table(
        list(map(list, zip(*vectors, strict=True))), names=["id", "vector"]
    )
    queries = (
        block[:30]
        .rename_columns(["own_id", "own_vector"])
        .append_column("own_floor", pa.nulls(30, pa.int64()))
    )
    actual = {
        tuple(row.values())
        for row in top_k._search_block(block, queries, 3).to_pylist()
    }
    assert actual == {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(vectors[:30], vectors, 3)
    }
    assert sum(score_counts.values()) < 30 * 8_000 / 4
    assert (score_counts[True] > 0) == by_coordinates


def test_float_vectors_are_scored_as_doubles_and_empty_input_returns_no_rows(spark):
    rows = [
        (1, [0.5, 0.25]),
        (2, [0.25, -1.0]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k.top_k_products(df, df).collect())) == [
        (1, 1, 2, -0.125),
        (2, 1, 1, -0.125),
    ]
    assert top_k.top_k_products(df, df.limit(0)).collect() == []


def test_vectors_are_replicated_only_to_queries_that_probe_them(spark, monkeypatch):
    vectors = make_clustered_vectors(3_000, 1.5)
    replica_counts = []
    real_copies_for = top_k._copies_for

    def copies_for_spy(queries, assigned_vectors):
        replica_counts.append(real_copies_for(queries, assigned_vectors).count())
        return real_copies_for(queries, assigned_vectors)

    monkeypatch.setattr(top_k, "_copies_for", copies_for_spy)
    df = create_small_df(spark, vectors, "vec_id long, embedding array<long>").coalesce(
        2
    )
    result_df = top_k.top_k_products(df.filter("vec_id < 400"), df, 3, block_values=600)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        vectors[:400], vectors, 3
    )
    assert replica_counts[-1] < 4 * len(vectors) / 10


def test_int64_score_overflow_raises(spark):
    df = create_small_df(
        spark,
        [(1, [2**40]), (2, [3]), (3, [2**41])],
        "vec_id long, embedding array<long>",
    )
    in_range_df = df.filter("vec_id < 3")
    assert {
        row.score for row in top_k.top_k_products(in_range_df, in_range_df).collect()
    } == {3 * 2**40}
    with pytest.raises(Exception, match="vectors 1 and 3 exceeds 64 bits"):
        top_k.top_k_products(in_range_df, df).collect()


def test_query_matches_reference_sql_with_edge_case_vectors(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = [
        None,
        [],
        [9.0],
        [0.5] * 70,
        [1.0, None],
        [math.nan] * 64,
        [math.inf] * 64,
    ]
    edge_cases = [
        {"vec_id": 10**6 + 100 * i + j, "embedding": vec}
        for i, vec in enumerate(vectors)
        for j in (0, 1)
    ]
    pq.write_table(
        pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)]),
        tmp_path / "embeddings.parquet",
    )
    assert_same_table(
        exact_top_k(spark, str(tmp_path)).toArrow(),
        run_corpus_sql(TOP_INNER_PRODUCTS, str(tmp_path)),
    )
