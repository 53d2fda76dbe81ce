"""Connected components of a graph represented as an edge list DataFrame."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from chainsieve.operators.lookups import MIN_PIECES, ROWS_PER_PIECE, salted_left_join
from chainsieve.session import create_small_df
from chainsieve.sources.workspace import materialize

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` in ``edges`` (two long columns) with the minimum node id in its connected component.

    In each iteration, tasks compute local components over batches of ``batch_size`` edges. Each node is contracted
    into the minimum node that any batch connects it to, leaving the edges between contracted nodes. With randomly
    ordered node ids, such as hashes, the number of iterations is at most logarithmic.
    """
    iterations = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        # Detect and salt hot keys only when there are enough edges for one to exist.
        hot_keys = None if edge_count > MIN_PIECES * ROWS_PER_PIECE else {}
        coalesced = edges.coalesce(math.ceil(edge_count / batch_size))
        local_leaders = coalesced.mapInArrow(
            lambda batches: _contract_edges(batches, batch_size),
            "node long, leader long",
        )
        leaders = materialize(
            local_leaders.groupBy("node").agg(F.min("leader").alias("leader"))
        )
        iterations.append((leaders, hot_keys))
        for endpoint in ("low", "high"):
            edges = salted_left_join(
                edges,
                leaders.toDF(endpoint, f"{endpoint}_leader"),
                [endpoint],
                hot_keys,
            )
        edges, edge_count = _deduplicate_edges(
            edges.select("low_leader", "high_leader")
        )

    if not iterations:
        return create_small_df(edges.sparkSession, [], "node long, component long")
    components = iterations.pop()[0].toDF("node", "component")
    for leaders, hot_keys in reversed(iterations):
        joined = salted_left_join(
            leaders, components.toDF("leader", "component"), ["leader"], hot_keys
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component. Edge endpoints are indices into the distinct ``nodes``."""
    parent = np.arange(len(nodes))
    while len(src):
        ascending = nodes[src] < nodes[dst]
        lower = np.where(ascending, src, dst)
        higher = np.where(ascending, dst, src)
        min_neighbor = nodes.copy()
        np.minimum.at(min_neighbor, higher, nodes[lower])
        is_min = nodes[lower] == min_neighbor[higher]
        parent[higher[is_min]] = lower[is_min]
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes[parent]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < batch_size
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        for chunk in (
            pa.Table.from_batches(buffer).combine_chunks().to_batches(batch_size)
        ):
            nodes, indices = np.unique(
                [chunk["low"].to_numpy(), chunk["high"].to_numpy()], return_inverse=True
            )
            yield pa.record_batch(
                {"node": nodes, "leader": find_component_roots(nodes, *indices)}
            )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate undirected edges, and return the checkpointed edges and their count."""
    ordered = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    distinct_edges = materialize(ordered.filter("low < high").distinct())
    return distinct_edges, distinct_edges.count()
