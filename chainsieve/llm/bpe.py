"""Byte-level BPE encoding and decoding of text columns, using streaming transducers with bounded state."""

import codecs
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from chainsieve.llm.arrays import (
    find_consecutive_runs,
    lengths_to_offsets,
    pack,
    find_runs,
    unpack,
)
from chainsieve.llm.frames import (
    apply_in_slices,
    quoted_col,
    utf8_text_col,
    with_struct_fields,
)

# Number of characters or tokens per chunk fed to a streaming encoder or decoder.
CHUNK_SIZE = 1 << 14
# Finalized pieces are buffered and encoded as one vectorized batch once the buffer exceeds this size.
POOLED_PIECES = 1 << 18
_OUTDATED = -1

# Code points of letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_THAN_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF
    18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479
"""
_NEWER = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_THAN_UNICODE_16
)
# Excluding Latin-1 first lets most characters skip the lookup in that list.
_LETTER, _DIGIT = (
    rf"[\p{{{category}}}--[[^\x00-\xff]&&[{_NEWER}]]]" for category in "LN"
)
# Splits text into pieces for byte-level pre-tokenization. Merges never cross piece boundaries.
_PRETOKENIZER_PATTERN = regex.compile(
    rf" ?{_LETTER}+|'(?:s|t|re|ve|m|ll|d)| ?{_DIGIT}+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    tokens: list[bytes]
    # One (left id, right id, merged id) row per merge, ordered by rank.
    merges: np.ndarray
    special_tokens: dict[str, int]

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a Hugging Face tokenizers JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8")
        )
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        # The file stores printable bytes as themselves and maps the rest to consecutive code points from 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in ids.items()
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        return cls(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            merges.reshape(-1, 3),
            special,
        )

    @cached_property
    def lookahead(self) -> int:
        """Number of bytes that must follow a token before further input can no longer change it.

        Consider the merges in rank order. Future input can change the last stable token only through a merge with
        that token on the left, which extends the unstable suffix by the token's length. The next merge to extend it
        must have a higher rank and a right operand built from that token. The longest such chain bounds the unstable
        suffix (based on Berglund and van der Merwe, 2023).
        """
        left_part: dict[int, int | None] = dict.fromkeys(self._byte_ids.tolist())
        chain_lengths: dict[int, int] = {}
        for left, right, merged in self.merges.tolist():
            if left not in left_part or right not in left_part or merged in left_part:
                raise ValueError(
                    "Each token must come from one merge, which ranks before those that use it"
                )
            longest, prefix = 0, right
            while prefix is not None:
                longest = max(longest, chain_lengths.get(prefix, 0))
                prefix = left_part[prefix]
            chain_lengths[left] = max(
                chain_lengths.get(left, 0), longest + len(self.tokens[left])
            )
            left_part[merged] = left
        return max(chain_lengths.values(), default=0)

    def encode_pieces(self, pieces: list[str | bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode finalized pieces and return their concatenated token ids and the token count of each piece."""
        dict_array = pa.array(pieces, pa.binary()).dictionary_encode()
        data, offsets = unpack(dict_array.dictionary)
        ids = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        piece_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        for token, token_id in self.special_tokens.items():
            if (idx := dict_array.dictionary.index(token.encode()).as_py()) >= 0:
                ids[offsets[idx]], keep_mask[offsets[idx] + 1 : offsets[idx + 1]] = (
                    token_id,
                    False,
                )
        ids, piece_ids = self._merge(ids[keep_mask], piece_ids[keep_mask])
        ids, offsets = unpack(
            pack(ids, lengths_to_offsets(np.bincount(piece_ids))).take(
                dict_array.indices
            ),
            np.int32,
        )
        return ids, np.diff(offsets)

    def _merge(
        self, ids: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly apply each piece's lowest-ranked merge from left to right, vectorized across all pieces."""
        no_merge_rank = len(self.merges)
        finished = [(ids[:0], piece_ids[:0])]
        ranks = np.empty(len(ids), np.int32)
        changed = np.arange(len(ids))
        while len(ids):
            ranks[changed] = no_merge_rank
            pair_idx = changed[
                np.append(piece_ids[1:] == piece_ids[:-1], False)[changed]
            ]
            pair_ranks = self._pairs.get_indexer(
                ids[pair_idx].astype(np.int64) * len(self.tokens) + ids[pair_idx + 1]
            )
            ranks[pair_idx] = np.where(pair_ranks < 0, no_merge_rank, pair_ranks)

            starts, lengths = find_runs(piece_ids)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(lengths)
            active = min_ranks < no_merge_rank
            finished.append((ids[~active], piece_ids[~active]))
            left_idx = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run of identical tokens, so merge only every other occurrence.
            starts, lengths = find_consecutive_runs(left_idx)
            left_idx = left_idx[(left_idx - left_idx[starts].repeat(lengths)) % 2 == 0]
            ids[left_idx], active[left_idx + 1] = self.merges[ranks[left_idx], 2], False
            ranks[left_idx] = ranks[left_idx - 1] = _OUTDATED
            remaining = np.flatnonzero(active)
            ids = ids.take(remaining)
            piece_ids = piece_ids.take(remaining)
            ranks = ranks.take(remaining)
            changed = np.flatnonzero(ranks == _OUTDATED)
        ids, piece_ids = map(np.concatenate, zip(*finished, strict=True))
        order = piece_ids.argsort(kind="stable")
        return ids[order], piece_ids[order]

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")

    @cached_property
    def contents(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(
            self.merges[:, 0].astype(np.int64) * len(self.tokens) + self.merges[:, 1]
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self.tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )


class StreamEncoder:
    """Incrementally encodes an arbitrarily chunked text, emitting each token id once it is final.

    Between chunks it buffers a possible special-token prefix and the trailing incomplete piece (only the lookahead
    if that piece is long). After the ``last`` chunk, the encoder can be reused for another text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._special_length = max(map(len, vocabulary.special_tokens), default=1)
        self._unscanned = ""
        self._unsplit = ""
        self._in_doubt = b""

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes not yet emitted."""
        return len(self._unscanned) + len(self._unsplit) + len(self._in_doubt)

    def feed(self, chunk: str, last: bool = False) -> np.ndarray:
        """Consume a chunk and return the token ids that it finalizes."""
        return self._vocabulary.encode_pieces(self.settle(chunk, last))[0]

    def settle(self, chunk: str, last: bool = False) -> list[str | bytes]:
        """Consume a chunk and return finalized, independent pieces, which can be batched for ``encode_pieces``."""
        pieces = []
        text = self._unscanned + chunk
        start = 0
        scan_end = len(text) if last else len(text) - self._special_length + 1
        for match in self._vocabulary.special_pattern.finditer(text):
            if match.start() < scan_end:
                pieces += [
                    *self._split(text[start : match.start()], closed=True),
                    match[0],
                ]
                start = match.end()
        scan_end = max(scan_end, start)
        self._unscanned = text[scan_end:]
        return pieces + self._split(text[start:scan_end], closed=last)

    def _split(self, text: str, closed: bool) -> list[str | bytes]:
        pieces = _PRETOKENIZER_PATTERN.findall(self._unsplit + text, concurrent=False)
        self._unsplit = "" if closed or not pieces else pieces.pop()
        if len(self._unsplit) == 1 and pieces[-1:] == ["'"]:
            # Buffer the apostrophe too, since the next letter may complete a contraction.
            self._unsplit = pieces.pop() + self._unsplit
        if self._in_doubt and pieces:
            pieces[0], self._in_doubt = self._in_doubt + pieces[0].encode(), b""
        if len(self._unsplit) > self._vocabulary.lookahead + 2:
            # Two characters of context are enough for the pre-tokenizer to continue the piece.
            prefix, self._unsplit = (
                self._in_doubt + self._unsplit[:-2].encode(),
                self._unsplit[-2:],
            )
            boundaries = unpack(
                self._vocabulary.contents.take(
                    self._vocabulary.encode_pieces([prefix])[0]
                )
            )[1]
            stable_end = boundaries[
                boundaries <= len(prefix) - self._vocabulary.lookahead
            ][-1]
            self._in_doubt = prefix[stable_end:]
            if stable_end:
                pieces.append(prefix[:stable_end])
        return pieces


class StreamDecoder:
    """Incrementally decodes chunks of token ids, buffering up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._contents = vocabulary.contents
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Return the characters completed by this chunk. After the ``last`` chunk, the decoder can be reused."""
        tokens = self._contents.take(ids[(ids >= 0) & (ids < len(self._contents))])
        return self._characters.decode(
            tokens.buffers()[2].to_pybytes()[: tokens.total_values_length], last
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Encode each full text into token ids in column ``output``, replacing any existing column of that name.

    A null text yields no tokens. Special tokens in the text map to their own ids, but none are inserted. Duplicate
    rows are preserved, and empty input yields empty output.
    """
    return docs.withColumn(
        output,
        _apply_tokenizer(
            docs, vocabulary, _encode_texts, "array<int>", utf8_text_col(text_column)
        ),
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode each list of token ids into text in column ``output``, replacing any existing column of that name.

    A null list yields an empty string, null and unknown ids are skipped, special tokens are preserved, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    return df.withColumn(
        output,
        _apply_tokenizer(
            df, vocabulary, _decode_lists, "string", quoted_col(ids_column)
        ),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in ``encode`` and the round-trip ``decoded`` text, in one Python worker instead of two."""
    return_type = "struct<token_ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs,
        _apply_tokenizer(
            docs,
            vocabulary,
            _encode_and_decode,
            return_type,
            utf8_text_col(text_column),
        ),
    )


def _apply_tokenizer(
    df: DataFrame,
    vocabulary: Vocabulary,
    func: Callable,
    return_type: str,
    column: Column,
) -> Column:
    # Workers cache broadcast values across tasks, so the vocabulary's derived lookup tables are reused too.
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return apply_in_slices(
        df.sparkSession,
        lambda batch: func(broadcast_vocab.value, batch),
        return_type,
        column,
    )


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    encoder = StreamEncoder(vocabulary)
    buffer = []
    encoded = []
    piece_counts = [0] * len(texts)
    for row_idx, text in enumerate(texts.to_pylist()):
        for chunk, last in _iter_chunks(text):
            pieces = encoder.settle(chunk, last)
            piece_counts[row_idx] += len(pieces)
            buffer += pieces
            if len(buffer) > POOLED_PIECES:
                encoded.append(vocabulary.encode_pieces(buffer))
                buffer = []
    ids, id_counts = map(
        np.concatenate, zip(*encoded, vocabulary.encode_pieces(buffer), strict=True)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(id_counts)[lengths_to_offsets(piece_counts)].astype(
            np.int32
        ),
        ids,
    )


def _decode_lists(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    decoder = StreamDecoder(vocabulary)
    ids = lists.flatten().fill_null(-1).to_numpy()
    bounds = pairwise(lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()))
    texts = [
        "".join(decoder.feed(*chunk) for chunk in _iter_chunks(ids[start:end]))
        for start, end in bounds
    ]
    return pa.array(texts, pa.string())


def _encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = _encode_texts(vocabulary, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_lists(vocabulary, ids)], ["token_ids", "decoded"]
    )


def _iter_chunks(sequence: str | np.ndarray) -> Iterator[tuple[str | np.ndarray, bool]]:
    for start in range(0, len(sequence), CHUNK_SIZE):
        yield sequence[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(sequence)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("ignore_merges")
        or any(options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
