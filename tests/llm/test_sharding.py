import math
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from chainsieve.llm import sharding
from chainsieve.llm.queries import rendezvous_sharding
from chainsieve.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.samples import documents
from tests.support import get_physical_plan


def assert_contiguous_slots(rows):
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def reference_shard(key: int, weights: dict[int, float]) -> int:
    def spark_hash(*parts: bytes) -> int:
        """Reproduce Spark's xxhash64: seed the first value with 42 and each later value with the previous hash."""
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part, state)
        return state

    key_hash = struct.pack("<Q", spark_hash(struct.pack("<i", 0), str(key).encode()))
    uniforms = {
        shard: ((spark_hash(key_hash, struct.pack("<i", shard)) >> 12) + 0.5) / 2**52
        for shard in weights
    }
    return max(weights, key=lambda shard: weights[shard] / -math.log(uniforms[shard]))


def test_rendezvous_shard_matches_reference_implementation(spark):
    weights = {0: 1, 3: 0.5, 7: 4}
    rows = (
        spark.range(-200, 200)
        .select("id", rendezvous_shard(col("id"), weights))
        .collect()
    )
    assert rows == [(key, reference_shard(key, weights)) for key in range(-200, 200)]


def test_query_handles_null_empty_and_very_long_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é" * 3_000_000)]
    layouts = [dict.fromkeys(range(count), 1) for count in (16, 17)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        rendezvous_sharding(spark, str(tmp_path))
        .drop("law", "slot")
        .orderBy("doc_id")
        .collect()
    )
    for row, (key, text) in zip(actual, rows, strict=True):
        data = (text or "").encode()
        assert row == (
            key,
            len(data) + 1,
            zlib.crc32(data),
            *(reference_shard(key, layout) for layout in layouts),
        )


def test_query_preserves_rows_with_null_and_duplicate_ids(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "bb"), (None, "ccc"), (None, None), (2, "")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rendezvous_sharding(spark, str(tmp_path)).collect()
    expected = [
        (key, len(text or "") + 1, zlib.crc32((text or "").encode()))
        for key, text in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert len({(row.doc_id, row.shard, row.grown_shard) for row in actual}) == 3
    assert_contiguous_slots(actual)


def test_query_does_not_shuffle_text_column(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*",
        get_physical_plan(rendezvous_sharding(spark, str(tmp_path))),
    )
    assert exchange_inputs
    assert "text#" not in "".join(exchange_inputs)


def test_slot_assignment_adds_only_shard_and_offset_to_shuffle(spark):
    plan = get_physical_plan(assign_shards(spark.range(100), "id", 3))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["3"]


def test_slots_are_ordered_by_range_and_hash_with_null_and_duplicate_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "RANGES", 12)
    docs = documents(
        spark, [(key, None) for key in [*range(200), 7, 7, None, None]]
    ).select("doc_id")
    sort_key = xxhash64(col("doc_id").cast("string"), lit(0))
    slot = (
        row_number().over(
            Window.partitionBy("shard").orderBy(pmod(sort_key, lit(4)), sort_key)
        )
        - 1
    )
    expected_df = docs.withColumn(
        "shard", rendezvous_shard(col("doc_id"), 3)
    ).withColumn("slot", slot)
    assert Counter(assign_shards(docs, "doc_id", 3).collect()) == Counter(
        expected_df.collect()
    )


def test_distribution_follows_weights_and_rebalancing_moves_only_affected_keys(spark):
    weights = {0: 1, 1: 2, 7: 5}
    layouts = [weights, weights | {9: 2}, weights | {1: 0}, weights | {0: 3}]
    rows = (
        spark.range(40_000)
        .select(*(rendezvous_shard(col("id"), layout) for layout in layouts))
        .collect()
    )
    fractions = {
        shard: count / len(rows)
        for shard, count in Counter(row[0] for row in rows).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 1: 2 / 8, 7: 5 / 8}, abs=0.01)
    assert sum(row[1] != row[0] for row in rows) / len(rows) == pytest.approx(
        2 / 10, abs=0.01
    )
    for before, after_add, after_drain, after_reweight in rows:
        assert after_add in (before, 9) and after_reweight in (before, 0)
        assert after_drain != 1 and before in (after_drain, 1)


def test_slots_are_contiguous_with_null_and_skewed_keys(spark):
    rows = (
        [(doc_id, "text") for doc_id in range(300)]
        + [(7, "text")] * 200
        + [(None, None)] * 50
    )
    docs = documents(spark, rows, "shard", "cell_range")
    result = assign_shards(docs, "doc_id", 5, rows_per_range=20).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in result}) == 301
    assert {row.cell_range for row in result} == {"cell_range"}
    assert_contiguous_slots(result)


def test_shards_are_written_in_slot_order(spark, output):
    write_shards(assign_shards(spark.range(100), "id", 2), output, rows_per_file=20)
    assert pq.read_table(f"{output}/shard=1/part=1")["slot"].to_pylist() == list(
        range(20, 40)
    )
    assert sorted(pq.read_table(output)["id"].to_pylist()) == list(range(100))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(documents(spark, []), "doc_id", 1).collect() == []
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard(col("doc_id"), 0)


def test_query_avoids_python_udfs_and_moves_keys_only_to_new_shard(spark, sample_dir):
    result_df = rendezvous_sharding(spark, sample_dir)
    rows = result_df.collect()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    }
    assert {row[:3] for row in rows} == expected
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
