import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainsieve.llm import linking
from chainsieve.llm.arrays import matrix_to_lists, lists_to_matrix, rebatch_by_group
from chainsieve.llm.components import connected_components
from chainsieve.llm.embedding_dedup import find_embedding_duplicates
from chainsieve.llm.jaccard_join import LSHForest, jaccard_join
from chainsieve.llm.linking import ComparisonCell
from chainsieve.llm.queries import embedding_near_dedup, ngram_jaccard_join
from chainsieve.session import create_small_df
from chainsieve.sources.workspace import stored
from tests.llm.samples import documents, apply_random_edits, random_text

EMBEDDING = "vec_id long, embedding array<float>, label int"


def reference_connected_components(ids, adjacency: np.ndarray) -> Counter:
    """Return a Counter of (id, smallest id in its component, degree) tuples from an adjacency matrix."""
    np.fill_diagonal(adjacency, False)
    min_ids = np.array([math.inf if row_id is None else row_id for row_id in ids])
    while (
        (
            next_ids := np.minimum(
                min_ids, np.where(adjacency, min_ids, math.inf).min(axis=1)
            )
        )
        < min_ids
    ).any():
        min_ids = next_ids
    return Counter(
        zip(ids, min_ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    )


def text_adjacency_matrix(texts) -> np.ndarray:
    def build_shingles(words):
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [build_shingles((text or "").lower().split()) for text in texts]
    return np.array(
        [
            [bool(a) and 9 * len(a & b) >= 4 * (len(a) + len(b)) for a in shingle_sets]
            for b in shingle_sets
        ]
    )


def test_jaccard_join_matches_brute_force_across_tiles(spark):
    rng = random.Random(5)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    edit_chain = [random_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = (
        edit_chain
        + [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(60)]
        + [original] * 30
    )
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    # The first two share four of five shingles, so their similarity is exactly at the threshold.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "Two words",
        "two\nWORDS",
        "two",
        None,
        None,
        "",
        " \n",
    ]
    texts += [
        long_text := random_text(rng, 40_000),
        apply_random_edits(rng, long_text, 50),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, original),
        (900, "said twice"),
        (900, "said twice"),
    ]

    clusters = jaccard_join(
        documents(spark, rows, "key", "found", "n_links"), tile_nodes=16
    )
    expected = reference_connected_components(
        [row[0] for row in rows], text_adjacency_matrix([row[1] for row in rows])
    )
    annotated = clusters.annotated().collect()
    representatives = clusters.representatives().collect()
    assert (
        Counter((row.doc_id, row.class_id, row.n_links) for row in annotated)
        == expected
    )
    assert sorted(row.doc_id for row in representatives) == sorted(
        {class_id for _, class_id, _ in expected}
    )
    assert {row[2:] for row in representatives} == {("key", "found", "n_links")}


@pytest.fixture
def fetches(monkeypatch) -> list[int]:
    """Record how many comparison cells each fetched node's content is replicated to."""
    cell_counts = []
    original_with_content = linking._with_content

    def spy_with_content(requested_nodes, items):
        cell_counts.extend(len(row.cells) for row in requested_nodes.collect())
        return original_with_content(requested_nodes, items)

    monkeypatch.setattr(linking, "_with_content", spy_with_content)
    return cell_counts


def test_near_duplicates_are_compared_once_across_trees(spark, fetches):
    rng = random.Random(6)
    original = random_text(rng, 150)
    texts = [apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(400)]
    rows = (
        jaccard_join(documents(spark, enumerate(texts)), tile_nodes=100)
        .annotated()
        .collect()
    )
    expected = reference_connected_components(range(400), text_adjacency_matrix(texts))
    assert Counter((row.doc_id, row.class_id, row.n_links) for row in rows) == expected
    assert max(fetches) == 4


def test_jaccard_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    rows = ngram_jaccard_join(spark, str(data_root / "sf0.001")).collect()
    assert Counter(row[:3] for row in rows) == reference_connected_components(
        table["doc_id"], text_adjacency_matrix(table["text"])
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_forest_shortens_prefixes_to_reach_target_recall(recall):
    forest = LSHForest(0.8, 1, recall, trees=16)
    rng = random.Random(2)
    pair_indices = np.arange(2)
    n_matches = 0
    for _ in range(1_000):
        words = [str(rng.random()) for _ in range(50)]
        shingle_sets = forest.describe(
            pa.array([" ".join(words[:45]), " ".join(words[5:])])
        )
        buckets = lists_to_matrix(forest.lists(shingle_sets))
        n_matches += len(
            forest.links(
                ComparisonCell(
                    pair_indices,
                    shingle_sets,
                    buckets,
                    pair_indices,
                    pair_indices,
                    buckets == buckets[::-1],
                )
            )[0]
        )
    assert recall - 0.003 <= n_matches / 1_000 <= recall + 0.09


def test_embedding_links_match_brute_force_near_threshold(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(400, 64))
    # This noise level produces cosine similarities on both sides of 0.98.
    vectors = np.vstack([centres, centres + 0.19 * rng.normal(size=centres.shape)])
    dense_cluster = centres[0] + 0.14 * rng.normal(size=(80, 64))
    vectors = np.vstack([vectors, dense_cluster, *[centres[1]] * 20, 3 * centres[2]])
    vectors, labels = vectors.astype(np.float32).astype(float), (
        rng.random(len(vectors)) < 0.1
    ).astype(int)
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    invalid_rows = [
        (vector, 0)
        for vector in (
            None,
            [],
            [0.0] * 64,
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.inf],
        )
    ]
    edge_cases = [
        (-i, *row)
        for i, row in enumerate(
            [*invalid_rows, (rows[0][1], None)] * 2 + [([1.0, 2.0], 0)], 1
        )
    ]

    embeddings = create_small_df(spark, rows + edge_cases, EMBEDDING).coalesce(2)
    result = (
        find_embedding_duplicates(embeddings, 0.98, "label", exact=True, tile_nodes=32)
        .annotated("component_id")
        .collect()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = reference_connected_components(
        range(len(rows)),
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels),
    )
    assert sum(n_links for _, _, n_links in expected) > 3_000
    expected.update((row[0], row[0], 0) for row in edge_cases)
    assert (
        Counter((row.vec_id, row.component_id, row.n_links) for row in result)
        == expected
    )


@pytest.mark.parametrize(
    ("dimension", "crowd", "noise", "threshold"),
    [
        (64, 666, 0.1, 0.98),
        (64, 200, 0.1, 0.98),
        (64, 666, 0.16, 0.98),
        (4, 0, 0, 0.98),
        (64, 0, 0, 0.4),
    ],
)
def test_exact_search_finds_all_links_in_dense_clusters_and_across_pivots(
    spark, dimension, crowd, noise, threshold
):
    vectors = np.random.default_rng(7).normal(size=(2_000, dimension))
    vectors[:crowd] = vectors[-1] + noise * vectors[:crowd]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = create_small_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], EMBEDDING
    ).coalesce(2)

    result = find_embedding_duplicates(
        embeddings, threshold, "label", exact=True, tile_nodes=128
    ).annotated()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = reference_connected_components(
        range(len(vectors)), unit_vectors @ unit_vectors.T >= threshold
    )
    assert sum(n_links for _, _, n_links in expected) > 500
    assert (
        Counter(map(tuple, result.select("vec_id", "class_id", "n_links").collect()))
        == expected
    )


def reference_link_counts(vectors: np.ndarray, threshold: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return np.hstack(
        [
            (chunk @ unit_vectors.T >= threshold).sum(axis=1) - 1
            for chunk in np.array_split(unit_vectors, 20)
        ]
    )


def actual_link_counts(spark, vectors: np.ndarray, threshold: float) -> np.ndarray:
    embeddings = spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": matrix_to_lists(vectors)}
        )
    )
    clusters = find_embedding_duplicates(stored(embeddings), threshold)
    return (
        clusters.annotated()
        .select("vec_id", "n_links")
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("dimension", "threshold"), [(64, 0.98), (384, 0.98), (384, 0.95)]
)
def test_shared_pivots_find_pairs_near_threshold_and_prune_unrelated_vectors(
    spark, fetches, dimension, threshold
):
    vectors = (
        np.random.default_rng(8).normal(size=(6_000, dimension)).astype(np.float32)
    )
    # This noise level produces cosine similarities on both sides of the threshold.
    vectors[:500] = vectors[500:1_000] + math.sqrt(threshold**-2 - 1) * vectors[:500]
    actual = actual_link_counts(spark, vectors, threshold)
    expected = reference_link_counts(vectors, threshold)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 400
    assert len(fetches) < 1_100


def test_finds_all_links_when_a_third_of_vectors_are_near_duplicates(spark, fetches):
    vectors = np.random.default_rng(9).normal(size=(21_000, 64)).astype(np.float32)
    vectors[:7_000] = vectors[-1] + 0.13 * vectors[:7_000]
    actual = actual_link_counts(spark, vectors, 0.98)
    expected = reference_link_counts(vectors, 0.98)
    assert (actual == expected).all() and expected.sum() > 10_000_000
    assert np.mean(fetches) < 8


def test_embedding_query_links_only_vectors_with_same_label(spark, tmp_path):
    vectors = np.random.default_rng(10).normal(size=(300, 16))
    vectors[:100] = vectors[200:] * 3 + 0.1 * vectors[:100]
    ids = [*range(299), 0]
    labels = np.arange(300) % 150 // 100
    rows = [
        (*row, "other", "other")
        for row in zip(ids, vectors.tolist(), labels.tolist(), strict=True)
    ]
    edge_cases = [
        (-1, None, 0),
        (-2, [0.0] * 16, 0),
        (-3, [math.nan] * 16, 0),
        (-4, rows[0][1], None),
        (-5, [1.0], 0),
    ]
    embeddings = create_small_df(
        spark,
        rows + [(*row, "", "") for row in edge_cases],
        f"{EMBEDDING}, n_links string, `a.b` string",
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = reference_connected_components(
        ids, (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    )
    expected.update((row[0], row[0], 0) for row in edge_cases)
    result = embedding_near_dedup(spark, str(tmp_path)).collect()
    assert (
        Counter((row.vec_id, row.component_id, row.n_links) for row in result)
        == expected
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    with pytest.raises(ValueError, match="exact=True"):
        find_embedding_duplicates(embeddings, 0.3)


def test_double_vectors_preserve_range_and_precision(spark):
    # In single precision, the two cosines would be equal and the first vector would overflow to infinity.
    above, below = (
        [cosine, math.sqrt(1 - cosine**2)] for cosine in (0.98 + 1e-12, 0.98 - 1e-12)
    )
    rows = [(1, [1e200, 0.0]), (2, above), (3, [below[0], -below[1]])]
    result = find_embedding_duplicates(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    ).annotated()
    assert sorted(result.select("vec_id", "class_id", "n_links").collect()) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
    ]


def test_empty_tables_produce_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).representatives().collect() == []
    assert (
        find_embedding_duplicates(create_small_df(spark, [], EMBEDDING))
        .annotated()
        .collect()
        == []
    )


@pytest.mark.parametrize("edges_at_once", [3, 100])
def test_long_path_forms_single_component(spark, edges_at_once):
    nodes = random.Random(1).sample(range(10**6), 40)
    edges = create_small_df(
        spark, [*zip(nodes, nodes[1:]), (-1, -2), (-3, -3)], "one long, other long"
    )
    components = connected_components(edges, edges_at_once)
    assert dict(components.collect()) == dict.fromkeys(nodes, min(nodes)) | {
        -1: -2,
        -2: -2,
    }


def test_rebatching_keeps_groups_intact_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3], [4, 4])
    ]
    assert [
        group["key"].to_pylist() for group in rebatch_by_group(batches, ["key"])
    ] == [[1, 1], [2, 2, 2], [3], [4, 4]]
    assert [
        len(group) for group in rebatch_by_group(batches, ["key"], min_bytes=24)
    ] == [5, 3]
