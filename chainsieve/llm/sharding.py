"""Sharding by weighted rendezvous hashing, using only built-in DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from chainsieve.llm.frames import quoted_col, unique_column_name, uniform
from chainsieve.session import create_small_df
from chainsieve.sources.workspace import materialize

# Approximate number of key hash ranges across all shards. Slots are numbered within each range.
RANGES = 1 << 16

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard number to weight.
Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard with the highest rendezvous score for a key. Shards receive keys in proportion to their weight.

    A score depends only on the key and on the shard's number and weight, so adding, removing or reweighting a shard
    only moves keys into or out of that shard. Keys are compared as strings, and null is a valid key.
    """
    key_hash = xxhash64(lit(seed), key.cast("string"))
    scores = [
        struct(
            (weight / -ln(uniform(key_hash, lit(shard)))).alias("bid"),
            lit(shard).alias("shard"),
        )
        for shard, weight in _resolve_shard_weights(shards).items()
    ]
    return array_max(array(*scores))["shard"]


def assign_shards(
    rows: DataFrame,
    key_column: str,
    shards: Shards,
    *,
    seed: int = 0,
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Slots are ordered by key hash, which gives each shard a reproducible pseudorandom order. Rows with the same key
    share a shard, and their relative order is unspecified. No task sorts a whole shard: each hash range is numbered
    independently, from an offset computed in a counting pass. A range that exceeds ``rows_per_range`` because of key
    skew is split by salting.

    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    key = quoted_col(key_column)
    range_count = max(1, RANGES // len(_resolve_shard_weights(shards)))
    sort_hash = xxhash64(key.cast("string"), lit(seed))
    keys = shard, hash_range, salt = [
        unique_column_name(rows, name)
        for name in ("cell_shard", "cell_range", "cell_piece")
    ]
    key_exprs = (
        rendezvous_shard(key, shards, seed),
        pmod(sort_hash, lit(range_count)),
        lit(0).cast("long"),
    )
    keyed_df = rows.withColumns(dict(zip(keys, key_exprs, strict=True)))

    def collect_partition_sizes():
        """Collect row counts per partition: at most RANGES rows, plus one per ``rows_per_range`` salted rows."""
        return keyed_df.groupBy(keys).count().toArrow().to_pandas().sort_values(keys)

    sizes = collect_partition_sizes()
    skewed = sizes[sizes["count"] > rows_per_range]
    if len(skewed):
        n_salts_col = unique_column_name(rows, "cell_pieces")
        salt_counts = [
            (row[0], row[1], math.ceil(row[3] / rows_per_range))
            for row in skewed.itertuples(index=False)
        ]
        splits = create_small_df(
            rows.sparkSession,
            salt_counts,
            f"{shard} int, {hash_range} long, {n_salts_col} long",
        )
        keyed_df = keyed_df.join(broadcast(splits), [shard, hash_range], "left")
        # Duplicate rows differ only by position, so salt on that. Checkpoint so that both passes see the same salts.
        salt_expr = pmod(
            xxhash64(monotonically_increasing_id()), coalesce(n_salts_col, lit(1))
        )
        keyed_df = materialize(keyed_df.withColumn(salt, salt_expr).drop(n_salts_col))
        sizes = collect_partition_sizes()

    offset = unique_column_name(rows, "cell_offset")
    sizes[offset] = sizes.groupby(shard)["count"].cumsum() - sizes["count"]
    schema = f"{shard} int, {hash_range} long, {salt} long, {offset} long"
    offsets = create_small_df(
        rows.sparkSession, sizes[[*keys, offset]].itertuples(index=False), schema
    )
    # Shard and offset identify a window partition. The sort hash does not compress, so compute it after the shuffle.
    partitioned_df = (
        keyed_df.join(broadcast(offsets), keys)
        .drop(hash_range, salt)
        .repartition(shard, offset)
    )
    slot = (
        col(offset)
        + row_number().over(Window.partitionBy(shard, offset).orderBy(sort_hash, key))
        - 1
    )
    return partitioned_df.withColumns({"shard": col(shard), "slot": slot}).drop(
        shard, offset
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to ``shard=<number>/part=<number>``, one Parquet file per part, sorted by slot."""
    part_col = unique_column_name(sharded_df, "part")
    output_df = sharded_df.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    output_df.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)


def _resolve_shard_weights(shards: Shards) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive"
        )
    return {shard: float(weight) for shard, weight in weights.items() if weight > 0}
