import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainsieve.llm.bpe import StreamDecoder, StreamEncoder, Vocabulary, decode, encode
from chainsieve.llm.queries import TOKENIZER_FILE, bpe_round_trip
from chainsieve.session import create_small_df
from tests.llm.samples import documents, random_text

FRAGMENTS = [*"'res \n\x1c\xa01!é語🙂", "ll", "  ", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def encode_in_chunks(vocabulary, text, chunk_size):
    """Encode ``text`` in chunks and return the token IDs and the encoder's peak buffer size between chunks."""
    encoder = StreamEncoder(vocabulary)
    ids = []
    max_buffered = 0
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size]).tolist()
        max_buffered = max(max_buffered, encoder.held)
    return ids + encoder.feed("", last=True).tolist(), max_buffered


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
        "".join
    ),
    st.integers(1, 9),
)
def test_encoding_matches_reference_for_any_chunk_size(
    vocabulary, library, text, chunk_size
):
    assert (
        encode_in_chunks(vocabulary, text, chunk_size)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=", " \n", "0123456789", "ÃÂ語é", "'!"]
)
def test_long_pretoken_is_encoded_with_bounded_buffer(vocabulary, library, alphabet):
    text = "so " + "".join(random.Random(1).choices(alphabet, k=6_000)) + "'s end"
    ids, max_buffered = encode_in_chunks(vocabulary, text, 700)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert max_buffered < 3 * vocabulary.lookahead


def test_lookahead_equals_longest_leftward_merge_chain():
    a, b, c, d = b"abcd"
    tokens = [bytes([byte]) for byte in range(256)]
    leftward_vocab = Vocabulary(
        [*tokens, b"cd", b"bc", b"ab"],
        np.array([(c, d, 256), (b, c, 257), (a, b, 258)]),
        {},
    )
    rightward_vocab = Vocabulary(
        [*tokens, b"ab", b"bc", b"cd"],
        np.array([(a, b, 256), (b, c, 257), (c, d, 258)]),
        {},
    )
    assert (leftward_vocab.lookahead, rightward_vocab.lookahead) == (3, 1)
    assert leftward_vocab.encode_pieces(["abc", "abcd"])[0].tolist() == [
        a,
        257,
        258,
        256,
    ]


def test_unicode_pretokenization_matches_reference(vocabulary, library):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        encode_in_chunks(vocabulary, text, 100_000)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_reference_including_invalid_utf8(
    vocabulary, library, ids
):
    decoder = StreamDecoder(vocabulary)
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.feed(
        np.array([], int), last=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a<|endoftext|>b",
        random_text(random.Random(1), 280_000),
        "z" * 40_000,
    ]
    encoded_df = encode(documents(spark, enumerate(texts), "token_ids"), vocabulary)
    for row in decode(encoded_df, vocabulary, output="decoded").toArrow().to_pylist():
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (texts[row["doc_id"]] or "")
    invalid_ids_df = create_small_df(
        spark, [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert [row.text for row in decode(invalid_ids_df, vocabulary).collect()] == [
        "",
        "ab",
    ]
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_round_trip_query_hashes_match_reference(spark, sample_dir, library):
    expected = set()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
            )
        )
    assert set(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == expected
