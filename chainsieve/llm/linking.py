"""Spark pipeline that groups near duplicates using an inverted index, shared by text and embedding deduplication.

An index assigns each item to a few posting lists and verifies the candidate pairs in a list. The pipeline steps are:

1. Collapse all rows with identical content into one *node*.
2. Drop single-member posting lists early, while they contain only node ids.
3. Group each large set of near duplicates, which shares many posting lists, into one *cluster* (the ``crowd``
   column), so that its pairs are verified only once.
4. If the index provides short signatures, use them to prune members with no likely match in their list.
5. Split clusters and long lists into tiles. Each pair of tiles is a *cell*. Merge cells with identical members.
6. Fetch content only for the nodes assigned to a cell. Each task verifies one bounded cell at a time and emits a
   link count and one neighbour per member instead of every pair.
7. Compute connected components over those neighbours to get the duplicate classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chainsieve.llm.arrays import lists_to_padded_matrix, find_runs, rebatch_by_group
from chainsieve.llm.components import connected_components, find_component_roots
from chainsieve.llm.frames import (
    apply_in_slices,
    unique_column_name,
    with_struct_fields,
)
from chainsieve.operators.lookups import (
    MIN_PIECES,
    ROWS_PER_PIECE,
    HotKeys,
    find_hot_keys,
    salted_left_join,
)
from chainsieve.sources.workspace import materialize

TILE_NODES = 1_024
TILE_BYTES = 1 << 23
# Minimum posting list length considered for clustering.
CROWD_NODES = 32
# When salting duplicated content across tasks, content larger than this counts as several rows.
_USUAL_ROW_BYTES = 2_000
_REPORTED_AT_ONCE = 10_000
_SCREENED_BYTES = 1 << 22


@dataclass(frozen=True)
class ComparisonCell:
    """A block of candidate pairs: each ``left`` node is compared with every ``right`` node that comes after it."""

    nodes: np.ndarray
    descriptions: pa.Array
    # Posting list ids per node. Shorter rows are padded by repeating their last id.
    lists: np.ndarray
    left: np.ndarray
    right: np.ndarray
    # Mask over ``lists``: whether this cell is responsible for verifying that list's pairs.
    in_charge: np.ndarray


class SimilarityIndex(Protocol):
    def describe(self, contents: pa.Array) -> pa.Array:
        """Encode each item as the binary description used for indexing and verification."""

    def lists(self, descriptions: pa.Array) -> pa.Array:
        """Return each item's posting list ids as longs. An item that cannot match anything has none."""

    def links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        """Return a cell's verified pairs. A pair that shares several posting lists must be reported by only one."""

    def all_links(self, cell: ComparisonCell) -> tuple[np.ndarray, np.ndarray]:
        """Return all of a cell's verified pairs, regardless of which posting lists they share."""


@runtime_checkable
class ScreeningIndex(SimilarityIndex, Protocol):
    def signatures(self, descriptions: pa.Array) -> pa.Array:
        """Return a short signature per item. These are passed to ``lists`` instead of the descriptions."""

    def resemble(
        self, signatures: pa.Array, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that are similar enough to need full verification."""


@dataclass(frozen=True)
class DuplicateClasses:
    """Input rows and the duplicate classes formed by the links between them."""

    rows: DataFrame
    row_id: Column
    key: Column
    # One row per content key with a near or exact duplicate: link count, class id and a representative flag.
    classes: DataFrame
    busy: HotKeys

    def annotated(self, class_column: str = "class_id") -> DataFrame:
        """Add ``n_links``, the class id (its smallest row id) and ``kept``, which is true if the row has that id.

        Existing columns with these names are overwritten. Exact duplicates count as links to each other. A class id
        is null only if every id in the class is null.
        """
        joined_df, match_column = self._joined()
        class_id = coalesce(col(match_column)["class_id"], self.row_id)
        n_links = coalesce(col(match_column)["n_links"], lit(0))
        columns = {
            "n_links": n_links,
            class_column: class_id,
            "kept": self.row_id.eqNullSafe(class_id),
        }
        return joined_df.withColumns(columns).drop(
            match_column, unique_column_name(self.rows, "content_key")
        )

    def representatives(self) -> DataFrame:
        """Deduplicate to exactly one unchanged row per class, choosing one with the smallest id."""
        joined_df, match_column = self._joined()
        key_column = unique_column_name(self.rows, "content_key")
        id_column = unique_column_name(self.rows, "row_id")
        is_representative = col(match_column)["leads"] & self.row_id.eqNullSafe(
            col(match_column)["class_id"]
        )
        selected_df = joined_df.filter(
            col(match_column).isNull() | is_representative
        ).withColumn(id_column, self.row_id)
        return selected_df.dropDuplicates([key_column, id_column]).drop(
            match_column, key_column, id_column
        )

    def _joined(self) -> tuple[DataFrame, str]:
        key_column = unique_column_name(self.rows, "content_key")
        match_column = unique_column_name(self.rows, "found")
        keyed_df = self.rows.select(struct("*").alias("row"), self.key.alias("key"))
        joined_df = salted_left_join(keyed_df, self.classes, ["key"], self.busy)
        return (
            joined_df.select(
                "row.*", col("key").alias(key_column), col("found").alias(match_column)
            ),
            match_column,
        )


def link_duplicates(
    rows: DataFrame,
    row_id: Column,
    content: Column,
    scope: Column,
    index: SimilarityIndex,
    tile_nodes: int = TILE_NODES,
) -> DuplicateClasses:
    """Link rows within the same ``scope`` whose ``content`` is similar according to the index."""
    spark = rows.sparkSession
    key = struct(
        *(xxhash64(lit(half), scope, content).alias(half) for half in ("high", "low"))
    )
    items = rows.select(
        key.alias("key"),
        row_id.alias("id"),
        scope.alias("scope"),
        content.alias("content"),
    )

    sketch_schema = "struct<lists: array<long>, signature: binary, size: int>"
    sketched_df = with_struct_fields(
        items,
        apply_in_slices(
            spark, partial(_sketch_contents, index), sketch_schema, col("content")
        ),
    )
    nodes = sketched_df.groupBy("key", "scope", "lists", "signature", "size")
    nodes = nodes.agg(F.min("id").alias("id"), count("*").alias("copies"))
    # Hashing a single long is bijective, so node ids are unique and in the random order connected components needs.
    nodes = materialize(
        nodes.withColumn("node", xxhash64(monotonically_increasing_id()))
    )

    postings, list_stats = _shared_postings(nodes, tile_nodes)
    clusters = _assign_clusters(
        postings, _find_oversized_groups(list_stats, "leader", tile_nodes)
    )
    postings = postings.join(clusters.drop("size"), "node", "left")
    if isinstance(index, ScreeningIndex):
        postings = _screen_postings(postings, nodes, index, tile_nodes)
    list_tiles = _assign_list_tiles(
        materialize(postings),
        _find_oversized_groups(list_stats, "list", tile_nodes),
        tile_nodes,
    )
    cells = _cells_by_node(
        list_tiles.unionByName(
            _assign_cluster_tiles(clusters, tile_nodes), allowMissingColumns=True
        )
    )
    candidates = cells.join(
        nodes.select("node", "key", "id", "copies", "lists"), "node"
    )
    description = apply_in_slices(spark, index.describe, "binary", col("content"))
    members = _with_content(candidates, items).withColumn("description", description)
    members = members.select(
        "node", "crowd", "copies", "lists", "description", inline("cells")
    )
    partitioned_df = members.repartition("cell").sortWithinPartitions(
        "cell", "is_right", "node"
    )
    verified_df = materialize(
        partitioned_df.mapInArrow(
            partial(_verify_candidates, index), "node long, links long, neighbour long"
        )
    )
    weighted_count = col("copies") * greatest(col("size") / _USUAL_ROW_BYTES, lit(1))
    return DuplicateClasses(
        rows,
        row_id,
        key,
        _build_duplicate_classes(nodes, verified_df),
        find_hot_keys(nodes, ["key"], weighted_count),
    )


def _sketch_contents(index: SimilarityIndex, contents: pa.Array) -> pa.Array:
    descriptions = index.describe(contents)
    if isinstance(index, ScreeningIndex):
        list_ids = index.lists(signatures := index.signatures(descriptions))
    else:
        list_ids = index.lists(descriptions)
        signatures = pa.nulls(len(contents), pa.binary())
    sizes = pc.binary_length(descriptions)
    return pa.StructArray.from_arrays(
        [list_ids, signatures, sizes], ["lists", "signature", "size"]
    )


def _shared_postings(nodes: DataFrame, tile_nodes: int) -> tuple[DataFrame, DataFrame]:
    """Return postings and per-list stats for lists with multiple ``members``. The ``leader`` is the lowest node."""
    all_postings = nodes.select(
        "scope",
        explode("lists").alias("name"),
        F.size("lists").alias("of"),
        "node",
        "size",
    )
    all_postings = all_postings.withColumn("list", struct("name", "scope")).drop(
        "name", "scope"
    )
    counts = all_postings.groupBy("list").agg(
        count("*").alias("members"), F.min("node").alias("leader")
    )
    list_stats = materialize(counts.filter("members > 1"))
    postings = salted_left_join(
        all_postings,
        list_stats,
        ["list"],
        _find_oversized_groups(list_stats, "list", tile_nodes),
    )
    return materialize(postings.filter("members > 1")), list_stats


def _assign_clusters(postings: DataFrame, hot_leaders: HotKeys) -> DataFrame:
    """Return the cluster id (``crowd``) and ``size`` of each clustered node.

    This heuristic affects only performance, not correctness. Each node votes for the lowest node that leads at least
    a quarter of its posting lists, which only a near duplicate is likely to do. All members of a list join the cluster
    that the list's leader voted for, provided that cluster's vote count is at least half the list's length.
    """
    long_lists = postings.filter(col("members") >= CROWD_NODES)
    leader = col("leader")
    leader_counts = long_lists.repartition("node").groupBy("node", "of", leader).count()
    cluster_vote = F.min(when(4 * col("count") >= col("of"), leader)).alias("crowd")
    votes = leader_counts.groupBy("node").agg(
        cluster_vote, bool_or(leader == col("node")).alias("leads")
    )
    leaders = votes.filter("leads").select(col("node").alias("leader"), "crowd")
    candidate_clusters = leaders.join(votes.groupBy("crowd").count(), "crowd")
    assignments = salted_left_join(
        long_lists, candidate_clusters, ["leader"], hot_leaders
    ).filter(2 * col("count") >= col("members"))
    return materialize(
        assignments.groupBy("node", "size").agg(F.min("crowd").alias("crowd"))
    )


def _screen_postings(
    postings: DataFrame, nodes: DataFrame, index: ScreeningIndex, tile_nodes: int
) -> DataFrame:
    """Drop postings with no similar signature in their list. Lists longer than a tile are verified in full."""
    is_oversized = col("members") > tile_nodes
    group_key = xxhash64("list", when(is_oversized, col("node")))
    signatures_df = postings.join(
        nodes.select("node", "signature"), "node"
    ).withColumns({"group": group_key, "passes": is_oversized})
    partitioned_df = signatures_df.repartition("group").sortWithinPartitions("group")
    return partitioned_df.mapInArrow(
        partial(_screen_posting_batches, index), signatures_df.schema
    ).select(postings.columns)


def _screen_posting_batches(
    index: ScreeningIndex, postings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Screen many lists at once by comparing members at increasing offsets, skipping pairs where both have passed."""
    for batch in rebatch_by_group(postings, ["group"], _SCREENED_BYTES):
        starts, counts = find_runs(batch["group"].to_numpy())
        ends = np.repeat(starts + counts, counts)
        passes = batch["passes"].to_numpy(zero_copy_only=False)
        indices = np.arange(len(batch))
        for offset in range(1, counts.max()):
            indices = indices[indices + offset < ends[indices]]
            pending = indices[~(passes[indices] & passes[indices + offset])]
            matched = pending[
                index.resemble(batch["signature"], pending, pending + offset)
            ]
            passes[matched] = passes[matched + offset] = True
        yield batch.filter(passes)


def _assign_list_tiles(
    postings: DataFrame, hot_lists: HotKeys, tile_nodes: int
) -> DataFrame:
    """Assign each posting a ``tile`` in its list and the number of tiles to compare it against (``meets``).

    Pairs within a list's largest cluster need no comparison here, so its members go in the trailing tiles and are
    compared only against the leading ones.
    """
    members = col("members")
    size = col("size")
    main_cluster = col("main")
    largest_cluster = F.max(
        when(isnotnull("crowd"), struct(members, size, "crowd"))
    ).alias("main")
    cluster_stats = postings.groupBy("list", "crowd").agg(
        count("*").alias("members"), F.sum(size).alias("size")
    )
    list_stats = cluster_stats.groupBy("list").agg(
        F.sum(members).alias("members"), F.sum(size).alias("size"), largest_cluster
    )
    other_count = members - zeroifnull(main_cluster["members"])
    layouts = list_stats.filter((other_count > 0) & (members > 1)).select(
        "list",
        main_cluster["crowd"].alias("main"),
        _tile_count(
            other_count, size - zeroifnull(main_cluster["size"]), tile_nodes
        ).alias("first_tiles"),
        zeroifnull(
            _tile_count(main_cluster["members"], main_cluster["size"], tile_nodes)
        ).alias("last_tiles"),
    )
    first_tiles = col("first_tiles")
    last_tiles = col("last_tiles")
    in_main_cluster = col("crowd") == main_cluster
    tile = when(in_main_cluster, first_tiles + pmod("node", last_tiles)).otherwise(
        pmod("node", first_tiles)
    )
    tiles_to_compare = when(in_main_cluster, first_tiles).otherwise(
        first_tiles + last_tiles
    )
    joined_df = salted_left_join(postings, layouts, ["list"], hot_lists).filter(
        first_tiles > 0
    )
    return joined_df.select(
        "node", "crowd", "list", tile.alias("tile"), tiles_to_compare.alias("meets")
    )


def _assign_cluster_tiles(clusters: DataFrame, tile_nodes: int) -> DataFrame:
    """Assign each node a ``tile`` in its cluster. All tiles are compared, so ``meets`` is the cluster's tile count."""
    tile_count = _tile_count(count("*"), F.sum("size"), tile_nodes)
    layouts = clusters.groupBy("crowd").agg(
        count("*").alias("members"), tile_count.alias("meets")
    )
    joined_df = salted_left_join(
        clusters,
        layouts,
        ["crowd"],
        _find_oversized_groups(layouts, "crowd", tile_nodes),
    )
    return joined_df.select(
        "node", "crowd", pmod("node", col("meets")).alias("tile"), "meets"
    )


def _tile_count(members: Column, size: Column, tile_nodes: int) -> Column:
    return ceil(greatest(members / tile_nodes, least(size / TILE_BYTES, members)))


def _find_oversized_groups(groups: DataFrame, key: str, tile_nodes: int) -> HotKeys:
    """Find hot keys to salt, at a much lower threshold than usual as members are replicated per tile after the join."""
    return find_hot_keys(
        groups, [key], col("members") * (MIN_PIECES * ROWS_PER_PIECE / tile_nodes)
    )


def _cells_by_node(tiled_df: DataFrame) -> DataFrame:
    """Collect each node's cells: the cell id, the node's side and the lists to verify (none for a cluster's cell)."""
    tile, other_tile = col("tile"), col("other")
    tile_pairs = tiled_df.withColumn(
        "other", explode(sequence(lit(0), col("meets") - 1))
    )
    group_keys = "list", when(isnull("list"), col("crowd"))
    cells = tile_pairs.groupBy(
        *group_keys, least(tile, other_tile), greatest(tile, other_tile)
    ).agg(
        sort_array(
            collect_list(struct("node", "crowd", (tile > other_tile).alias("is_right")))
        ).alias("members"),
        bool_or(tile != other_tile).alias("two_sided"),
    )
    # A small group of near duplicates shares many lists. Merge its identical cells to fetch the content only once.
    grouped_cells = cells.groupBy(
        "members", "two_sided", isnull("list").alias("of_crowd")
    )
    merged_cells = grouped_cells.agg(collect_set("list.name").alias("judged")).filter(
        F.size("members") > 1
    )
    cell_id = xxhash64("members", "two_sided", "of_crowd").alias("cell")
    assignments = merged_cells.select(cell_id, "two_sided", "judged", inline("members"))
    assignment = struct("cell", "two_sided", "is_right", "judged")
    return assignments.groupBy("node", "crowd").agg(
        collect_list(assignment).alias("cells")
    )


def _with_content(wanted: DataFrame, items: DataFrame) -> DataFrame:
    """Join each node to its source row's content. Including the id in the join key avoids skew from duplicates."""
    join_key = struct("key", "id").alias("address")
    joined_df = wanted.select(join_key, "*").join(
        items.select(join_key, "content"), "address"
    )
    return joined_df.drop("address", "key", "id").dropDuplicates(["node"])


def _verify_candidates(
    index: SimilarityIndex, members: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per cell and linked node, the number of linked rows and the lowest node in its connected component."""
    results, buffered_rows = [], 0
    for batch in rebatch_by_group(members, ["cell"]):
        indices = np.arange(len(batch))
        left_count = len(batch) - batch["is_right"].true_count
        sides = (
            (indices[:left_count], indices[left_count:])
            if batch["two_sided"][0].as_py()
            else (indices, indices)
        )
        if not all(map(len, sides)):
            continue
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        list_ids = lists_to_padded_matrix(batch["lists"])
        owned_lists = batch["judged"][0].values.to_numpy()
        cell = ComparisonCell(
            nodes,
            batch["description"],
            list_ids,
            *sides,
            (list_ids[..., None] == owned_lists).any(axis=2),
        )
        first, second = (
            _filter_cross_cluster_pairs(batch["crowd"], *index.links(cell))
            if len(owned_lists)
            else index.all_links(cell)
        )

        link_counts = np.bincount(first, copies[second], len(batch)) + np.bincount(
            second, copies[first], len(batch)
        )
        results.append(
            np.stack(
                [
                    nodes,
                    link_counts.astype(np.int64),
                    find_component_roots(nodes, first, second),
                ]
            )[:, link_counts > 0]
        )
        buffered_rows += len(batch)
        if buffered_rows > _REPORTED_AT_ONCE:
            yield pa.record_batch(
                list(np.hstack(results)), ["node", "links", "neighbour"]
            )
            results, buffered_rows = [], 0
    if results:
        yield pa.record_batch(list(np.hstack(results)), ["node", "links", "neighbour"])


def _filter_cross_cluster_pairs(
    cluster_ids: pa.Array, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs within the same cluster, since that cluster's own cells report them."""
    is_cross_cluster = (
        pc.not_equal(cluster_ids.take(first), cluster_ids.take(second))
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    return first[is_cross_cluster], second[is_cross_cluster]


def _build_duplicate_classes(nodes: DataFrame, verified_df: DataFrame) -> DataFrame:
    link_counts = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        connected_components(verified_df.select("node", "neighbour")), "node"
    )
    members = (
        nodes.filter(F.size("lists") > 0)
        .join(linked_nodes, "node", "left")
        .filter("links > 0 or copies > 1")
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    members = materialize(
        members.select("key", "id", n_links, coalesce("component", "node").alias("of"))
    )

    representative = F.min(struct(col("id").isNull(), "id", "key")).alias("leader")
    representatives = members.groupBy("of").agg(representative)
    is_representative = (col("key") == col("leader.key")).alias("leads")
    class_info = struct(
        "n_links", col("leader.id").alias("class_id"), is_representative
    )
    return salted_left_join(members, representatives, ["of"]).select(
        "key", class_info.alias("found")
    )
