"""Exact top-k inner product search over vectors bucketed by norm (LEMP: Teflioudi et al., 2015).

Vectors are ordered by descending norm and partitioned into blocks. An initial search of the largest-norm vectors gives
each query a score threshold, and therefore a norm below which blocks can be pruned. Each query block is then cogrouped
with only the vector blocks it needs. Within a block, the score threshold becomes a local cosine threshold for each
bucket of similar norms, which determines whether the bucket is skipped, pruned by norm or pruned by coordinate.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from chainsieve.llm.arrays import lists_to_matrix, concat_ranges, find_runs
from chainsieve.llm.frames import all_finite, quoted_col, ship_library
from chainsieve.operators.lookups import join_small_lookup
from chainsieve.sources.workspace import materialize

BUCKET_ROWS = 1_024
FOCUS_COORDINATES = 4
# Norms within one band differ by at most this factor. Doubles span fewer than 8,000 such bands.
BAND_RATIO = 1.1
MAX_BANDS = 1_000_000
# A candidate from a coordinate list costs about as much as this many products in a matrix multiplication.
_LOOKUP_COST = 4
_QUERIES_AT_ONCE = 512
# Tolerance applied to bounds so that rounding errors cannot prune a tie.
_SLACK = 1e-6
# Sentinel values used within a task for scores that overflow a long.
_BEYOND_LONG = (-(2**63), 2**63 - 1)

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, as ``query_id, rank, vec_id, score``.

    Ties go to the smaller id, and a query never matches a row with its own id. If both inputs hold integers, scores are
    exact longs and a result that overflows fails the job; otherwise scores are doubles. Only vectors of the same
    dimension are compared, and empty vectors score 0.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate vectors are matched
    separately, while queries are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is empty. Each task holds one block from each input, of about
    ``block_values`` values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    probe_df = _select_valid_vectors(vectors, id_column, vector_column, numeric_type)
    query_df = (
        _select_valid_vectors(queries, id_column, vector_column, numeric_type)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )

    dimension = size("vector")
    block_rows = greatest(
        floor(block_values / greatest("dimension", lit(1))), lit(k + 1)
    )
    num_query_blocks = math.ceil(
        (query_df.agg(F.sum(greatest(dimension, lit(1)))).first()[0] or 1)
        / block_values
    )
    query_df = query_df.withColumn("dimension", dimension)
    band = floor(log(BAND_RATIO, greatest(_l2_norm("vector"), lit(1e-150))))
    probe_df = probe_df.withColumns({"dimension": dimension, "band": band})

    bands = _compute_norm_bands(probe_df)
    # Salt with the input partition id: it spreads even identical rows and is stable across task retries.
    position = col("first_place") + pmod(
        xxhash64("id", spark_partition_id()), col("members")
    )
    probe_df = probe_df.join(broadcast(bands), ["dimension", "band"]).withColumn(
        "place", position
    )

    def search(candidates: DataFrame, search_queries: DataFrame) -> DataFrame:
        """Range-partition queries by ``last_block`` and search only the vector blocks that each query block needs."""
        group_keys = ["dimension", "block", "query_block"]
        partitioned = search_queries.repartitionByRange(
            num_query_blocks, "dimension", "last_block", "id"
        )
        partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
        num_partitions = (partitioned.agg(F.max("range")).first()[0] or 0) + 1
        search_queries = partitioned.withColumn(
            "query_block", floor(col("range") * (num_query_blocks / num_partitions))
        )
        replicated_queries = search_queries.withColumn(
            "block", explode(sequence(lit(0), "last_block"))
        )
        left = _copies_for(
            search_queries,
            candidates.withColumn("block", floor(col("place") / block_rows)),
        )
        left = left.select(*group_keys, "id", "vector")
        # Alias the columns to avoid ambiguous references, since both sides may derive from the same DataFrame.
        right = replicated_queries.select(
            *(
                col(name).alias(f"own_{name}")
                for name in (*group_keys, "id", "vector", "floor")
            )
        )
        matches = (
            left.groupBy(group_keys)
            .cogroup(right.groupBy([f"own_{name}" for name in group_keys]))
            .applyInArrow(
                lambda block, query_block: _search_block(block, query_block, k),
                f"query_id long, vec_id long, score {numeric_type}",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )

    seed_queries = query_df.withColumns(
        {"last_block": lit(0).cast("long"), "floor": lit(None).cast(numeric_type)}
    )
    seed_matches = search(
        probe_df.where(col("place") < least(block_rows, lit(4 * BUCKET_ROWS + k))),
        seed_queries,
    )
    thresholds = seed_matches.where(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )

    band_bounds = bands.groupBy("dimension").agg(
        collect_list(struct("longest", "last_place")).alias("bands")
    )
    query_df = query_df.join(thresholds, "id", "left").join(
        broadcast(band_bounds), "dimension"
    )
    query_df = query_df.withColumn("own", _l2_norm("vector") * (1 + _SLACK))
    # Cauchy-Schwarz: an inner product cannot exceed the product of the two norms.
    candidate_bands = F.filter(
        "bands",
        lambda band: isnull("floor") | (band["longest"] * col("own") >= col("floor")),
    )
    last_block = floor(array_max(candidate_bands["last_place"]) / block_rows)
    top_k = search(
        probe_df,
        query_df.select(
            "id", "vector", "dimension", "floor", last_block.alias("last_block")
        ),
    )
    if numeric_type == "double":
        return top_k
    overflow = raise_error(
        format_string(
            "The product of vectors %d and %d exceeds 64 bits", "query_id", "vec_id"
        )
    )
    return top_k.withColumn(
        "score",
        when(col("score").isin(*_BEYOND_LONG), overflow).otherwise(col("score")),
    )


def _copies_for(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replicate each vector once for every ``query_block`` that searches its ``block``."""
    scan_limits = queries.groupBy("dimension", "query_block").agg(
        F.max("last_block").alias("last_block")
    )
    lookup = scan_limits.groupBy("dimension").agg(
        collect_list(struct("query_block", "last_block")).alias("visits")
    )
    query_blocks = F.filter(
        "visits", lambda limit: limit["last_block"] >= col("block")
    )["query_block"]
    return join_small_lookup(vectors, lookup, ["dimension"]).withColumn(
        "query_block", explode(query_blocks)
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    vector = quoted_col(vector_column)
    valid_df = rows.where(quoted_col(id_column).isNotNull() & all_finite(vector))
    return valid_df.select(
        quoted_col(id_column).cast("long").alias("id"),
        vector.cast(f"array<{number}>").alias("vector"),
    )


def _l2_norm(vector_column: str) -> Column:
    return sqrt(
        aggregate(
            vector_column,
            lit(0.0),
            lambda acc, x: acc + x.cast("double") * x.cast("double"),
        )
    )


def _compute_norm_bands(probe_df: DataFrame) -> DataFrame:
    """Compute each band's maximum norm and range of row positions, with bands ordered by descending norm."""
    max_norm = F.max(_l2_norm("vector")).alias("longest")
    bands = probe_df.groupBy("dimension", "band").agg(
        count("*").alias("members"), max_norm
    )
    end = F.sum("members").over(Window.partitionBy("dimension").orderBy(desc("band")))
    bands = bands.withColumns(
        {"first_place": end - col("members"), "last_place": end - 1}
    )
    collected = bands.limit(MAX_BANDS + 1).toArrow()
    if len(collected) > MAX_BANDS:
        raise ValueError("The vectors have too many different dimensions")
    return probe_df.sparkSession.createDataFrame(collected, bands.schema)


def _search_block(block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in one block, excluding those below its score threshold."""
    dtype = query_block["own_floor"].type.to_pandas_dtype()
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
    query_ids = query_block["own_id"].to_numpy()
    if len(block) and len(query_block):
        queries = _Vectors(query_ids, lists_to_matrix(query_block["own_vector"]))
        probes = _Vectors(block["id"].to_numpy(), lists_to_matrix(block["vector"]))
        min_score = -np.inf if dtype == np.float64 else np.iinfo(np.int64).min
        thresholds = query_block["own_floor"].fill_null(min_score).to_numpy().copy()
        norm_order = np.argsort(-probes.lengths)
        for start in range(0, len(block), BUCKET_ROWS):
            bucket = probes.take(norm_order[start : start + BUCKET_ROWS])
            for matches in _search_bucket(bucket, queries, thresholds, k):
                top_k = _merge_top_k(top_k, matches, thresholds, k)
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


class _Vectors:
    """A batch of vectors decomposed into L2 norms (``lengths``) and unit vectors (``directions``)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.lengths = np.linalg.norm(values, axis=1)

    def take(self, rows: np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[rows], self.values[rows])

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.where(self.lengths > 0, self.lengths, 1)[:, None]


def _search_bucket(
    bucket: _Vectors, queries: _Vectors, thresholds: np.ndarray, k: int
) -> Iterator[Matches]:
    """Yield verified matches from one bucket, using the cheaper of norm and coordinate pruning for each query."""
    with np.errstate(divide="ignore", invalid="ignore"):
        min_norms = np.where(
            thresholds > 0, thresholds / queries.lengths * (1 - _SLACK), 0
        )
        min_cosines = np.where(thresholds > 0, min_norms / bucket.lengths[0], -1)
    candidate_counts = np.searchsorted(-bucket.lengths, -min_norms, "right")

    # Below this cosine, the bounds on a coordinate span nearly all its values.
    selective_idx = np.flatnonzero((min_cosines > 0.6) & (candidate_counts > 0))
    if len(selective_idx):
        coord_lists = _CoordinateLists(
            bucket, queries.directions[selective_idx], min_cosines[selective_idx]
        )
        lookup_idx = np.flatnonzero(
            coord_lists.scan_lengths * _LOOKUP_COST < candidate_counts[selective_idx]
        )
        candidate_counts[selective_idx[lookup_idx]] = 0
        for start in range(0, len(lookup_idx), _QUERIES_AT_ONCE):
            query_idx, rows = coord_lists.candidates(
                lookup_idx[start : start + _QUERIES_AT_ONCE]
            )
            query_idx = selective_idx[query_idx]
            scores = _products(queries.take(query_idx), bucket.take(rows), paired=True)
            is_match = (scores >= thresholds[query_idx]) & (
                queries.ids[query_idx] != bucket.ids[rows]
            )
            yield query_idx[is_match], bucket.ids[rows[is_match]], scores[is_match]

    scan_order = np.argsort(-candidate_counts)[: np.count_nonzero(candidate_counts)]
    for start in range(0, len(scan_order), _QUERIES_AT_ONCE):
        query_idx = scan_order[start : start + _QUERIES_AT_ONCE]
        candidates = bucket.take(np.arange(candidate_counts[query_idx[0]]))
        scores = _products(queries.take(query_idx), candidates, paired=False)
        cutoffs = thresholds[query_idx, None]
        not_self = queries.ids[query_idx, None] != candidates.ids
        if len(candidates.ids) > k:
            cutoffs = np.maximum(
                cutoffs,
                np.partition(np.where(not_self, scores, cutoffs), -k, axis=1)[:, [-k]],
            )
        query_rows, rows = np.nonzero(not_self & (scores >= cutoffs))
        yield query_idx[query_rows], candidates.ids[rows], scores[query_rows, rows]


class _CoordinateLists:
    """A bucket's unit vectors sorted by each coordinate, with the feasible coordinate ranges for each query.

    By the triangle inequality, the angles that two vectors make with any axis differ by at most the angle between them.
    """

    def __init__(
        self, bucket: _Vectors, directions: np.ndarray, min_cosines: np.ndarray
    ):
        self._bucket = bucket
        self._focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(directions, self._focus, 1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None] + _SLACK
        self._low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _SLACK
        self._high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _SLACK

        # Shift each coordinate into a disjoint range so that all lists fit in one sorted array.
        shifted = (bucket.directions + 4 * np.arange(directions.shape[1])).T.ravel()
        order = shifted.argsort()
        self._rows = order % len(bucket.ids)
        starts, ends = (
            np.searchsorted(shifted[order], bound + 4 * self._focus)
            for bound in (self._low, self._high)
        )
        shortest = np.arange(len(starts)), (ends - starts).argmin(axis=1)
        self._scan_starts = starts[shortest]
        self.scan_lengths = (ends - starts)[shortest]

    def candidates(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's shortest range and return the (query, row) pairs that also lie in its other ranges."""
        rows = self._rows[
            concat_ranges(self._scan_starts[query_idx], self.scan_lengths[query_idx])
        ]
        query_idx = query_idx.repeat(self.scan_lengths[query_idx])
        values = self._bucket.directions[rows[:, None], self._focus[query_idx]]
        in_bounds = (
            (values >= self._low[query_idx]) & (values <= self._high[query_idx])
        ).all(axis=1)
        return query_idx[in_bounds], rows[in_bounds]


def _products(left: _Vectors, right: _Vectors, paired: bool) -> np.ndarray:
    """Compute inner products, row-wise if ``paired`` and otherwise for all pairs.

    Integer inputs are multiplied as doubles only when the result is exact.
    """
    dtype = left.values.dtype
    needs_bigint = (
        dtype == np.int64
        and left.lengths.max(initial=0) * right.lengths.max(initial=0) > 2**52
    )
    left_values, right_values = (
        side.values.astype(object if needs_bigint else np.float64)
        for side in (left, right)
    )
    products = (
        (left_values * right_values).sum(axis=1)
        if paired
        else left_values @ right_values.T
    )
    return (products.clip(*_BEYOND_LONG) if needs_bigint else products).astype(dtype)


def _merge_top_k(
    top_k: Matches, new_matches: Matches, thresholds: np.ndarray, k: int
) -> Matches:
    """Merge new matches into each query's top ``k``, raising ``thresholds`` in place for queries with ``k`` matches."""
    if not len(new_matches[0]):
        return top_k
    query_idx, ids, scores = map(np.concatenate, zip(top_k, new_matches, strict=True))
    order = np.lexsort((~ids, scores, query_idx))[::-1]
    run_starts, counts = find_runs(query_idx[order])
    kth_idx = order[run_starts[counts >= k] + k - 1]
    thresholds[query_idx[kth_idx]] = scores[kth_idx]
    top_idx = order[concat_ranges(run_starts, np.minimum(counts, k))]
    return query_idx[top_idx], ids[top_idx], scores[top_idx]
