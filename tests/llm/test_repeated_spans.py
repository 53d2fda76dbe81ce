import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsieve.llm.queries import suffix_array_dedup
from chainsieve.llm.repeated_spans import _AnchoredBlock, remove_repeated_spans
from chainsieve.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm.samples import documents, apply_random_edits, random_text


def brute_force(rows, width):
    """Yield the expected document ID, retained bytes and removed spans for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = (
            list(offsets)
            for removed, offsets in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        )
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, kept_bytes, tuple(
            (offsets[0], offsets[-1] + 1) for offsets in spans
        )


def make_edge_case_rows():
    rng = random.Random(3)
    passage, texts = random_text(rng, 30), [
        random_text(rng, rng.randint(1, 150)) for _ in range(60)
    ]
    texts += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(40)
    ]
    texts += [apply_random_edits(rng, rng.choice(texts), 3) for _ in range(30)] + [
        texts[5]
    ] * 25
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 50,
        "x" * 5_000,
        "ab" * 900,
        "é" * 40,
        "è" + "é" * 40,
        random_text(rng, 20) * 3,
    ]
    texts += [passage[:30], passage[30:60], random_text(rng, 9_000) + passage]
    rng.shuffle(texts)
    duplicate_id_text = random_text(rng, 20)
    return [
        *enumerate(texts, -9),
        (None, passage),
        (500, duplicate_id_text),
        (500, duplicate_id_text),
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 40, 256]),
    st.integers(1, 1_500),
    st.integers(1, 1_500),
)
def test_suffix_array_and_lcp_match_naive_sort(seed, alphabet_size, period, size):
    text = np.resize(
        np.random.default_rng(seed)
        .integers(alphabet_size, size=period)
        .astype(np.uint8),
        size,
    )
    data = text.tobytes()
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(range(size), key=lambda start: data[start:])
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in pairwise(suffix_array)
    ]
    assert permuted_lcp(text, suffix_array)[suffix_array].tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("width", "block_bytes", "crowd", "direct_blocks"),
    [
        (50, 1 << 22, 1 << 14, 99),
        (50, 4_000, 8, 99),
        (11, 20_000, 30, 99),
        (50, 4_000, 8, 1),
        (11, 20_000, 30, 1),
    ],
)
def test_span_removal_matches_brute_force_for_any_partitioning(
    spark, width, block_bytes, crowd, direct_blocks
):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, "block", "id", "kept_bytes", "a.b")
    partition_options = {
        "block_bytes": block_bytes,
        "crowd": crowd,
        "direct_blocks": direct_blocks,
    }
    result = remove_repeated_spans(docs, width, **partition_options).collect()
    actual = Counter(
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in result
    )
    assert actual == Counter(brute_force(rows, width))
    assert all(
        row.text in (None, row.kept_bytes.decode(errors="ignore")) for row in result
    )
    assert sum(row.text is None for row in result) == 1
    assert {(row.block, row.id, row["a.b"]) for row in result} == {
        ("block", "id", "a.b")
    }


def test_large_block_count_batches_reports_and_salts_common_passage_by_relay():
    def make_block(block_id: int, text: str) -> _AnchoredBlock:
        return _AnchoredBlock(
            pa.table({"block": [block_id], "id": [block_id], "text": [text.encode()]}),
            50,
        )

    large_block = make_block(7, random_text(random.Random(1), 200_000))
    assert (
        len(large_block.reports(250_000, fan=500))
        <= 500
        < len(large_block.anchors) / 100
    )

    duplicate_blocks = [
        make_block(block_id, random_text(random.Random(2), 30))
        for block_id in (0, 499, 500)
    ]
    hot_anchors = pa.table(
        {
            "bucket": [0],
            "homes": [np.ones(len(duplicate_blocks[0].anchors), np.uint32).tobytes()],
        }
    )
    routed = (
        block.stretches(hot_anchors, fan=500).select(["home", "text"]).drop_null()
        for block in duplicate_blocks
    )
    first_keys, same_relay_keys, next_relay_keys = (
        set(spans["home"].to_pylist()) for spans in routed
    )
    assert first_keys == same_relay_keys and first_keys.isdisjoint(next_relay_keys)


def test_removes_duplicate_span_at_end_of_large_document(spark):
    unique_text = random.Random(1).randbytes(9_000_000).hex()
    passage = random_text(random.Random(2), 20)
    result = (
        remove_repeated_spans(
            documents(spark, [(1, passage), (2, unique_text + passage)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [passage, unique_text]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_shuffles_corpus_once(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = set()
    for doc_id, kept_bytes, spans in brute_force(
        list(zip(table["doc_id"], table["text"], strict=True)), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.add(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result_df = suffix_array_dedup(spark, str(data_root / "sf0.001"))
    assert set(map(tuple, result_df.collect())) == expected
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
