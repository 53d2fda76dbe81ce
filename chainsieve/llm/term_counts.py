"""Exact term counts per language and source, computed by sorting packed terms instead of hashing strings.

Each task processes one batch of texts at a time and buckets the terms by length. Terms of up to 8 or 16 bytes are
packed into one or two 64-bit integers and radix-sorted. Longer terms are sorted as byte strings. Bucket widths double,
so their padding never takes more space than the terms. Sorting makes equal terms adjacent, and the task emits only one
row per run.
"""

from collections.abc import Iterator
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chainsieve.llm.arrays import lengths_to_offsets, pack, find_runs, split_batches
from chainsieve.llm.frames import ship_library, utf8_text_col
from chainsieve.llm.words import Words
from chainsieve.sources.tables import write_parquet

GROUP_COLUMNS = ["lang", "source"]

_BATCH_BYTES = 1 << 23
_MAX_RADIX_KEY_WIDTH = 2
_COUNT_COLUMNS = ["occurrences", "documents"]


class Tally(NamedTuple):
    """Corpus statistics for an audit: the output of ``count_terms`` and the number of ``documents`` per source.

    Rare terms are retained because a later crawl may make them frequent. Merging therefore gives exact counts for the
    combined corpora without rereading any text.
    """

    terms: DataFrame
    sources: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        lang_column: str = "lang",
        source_column: str = "source",
        text_column: str = "text",
    ) -> "Tally":
        """Count terms and documents, treating a null language, source or text as an empty string.

        Sources with no terms still appear in ``sources``.
        """
        columns = {"lang": lang_column, "source": source_column, "text": text_column}
        texts = docs.select(
            *(utf8_text_col(column).alias(name) for name, column in columns.items())
        )
        return cls(
            count_terms(texts),
            texts.groupBy(GROUP_COLUMNS).agg(count("*").alias("documents")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tally":
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def save(self, path: str) -> "Tally":
        """Write the counts to two new Parquet tables and return a tally backed by them."""
        return Tally(
            *(
                write_parquet(df, f"{path}/{name}")
                for name, df in self._asdict().items()
            )
        )

    def merged(self, other: "Tally") -> "Tally":
        """Return the sum of both tallies. A document in both corpora is counted twice, like any duplicate row."""
        terms = self.terms.unionByName(other.terms)
        sources = self.sources.unionByName(other.sources)
        return Tally(
            _sum_counts(terms, [*GROUP_COLUMNS, "term"]),
            _sum_counts(sources, GROUP_COLUMNS),
        )


def count_terms(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` and ``documents`` of each term per language and source.

    The input must have non-null ``lang``, ``source`` and ``text`` columns. A term is a run of ASCII letters, which are
    lowercased, and non-ASCII characters.
    """
    ship_library(texts.sparkSession)
    schema = "lang string, source string, term string, occurrences long, documents long"
    return _sum_counts(
        texts.select(*GROUP_COLUMNS, "text").mapInArrow(
            _count_terms_in_batches, schema
        ),
        [*GROUP_COLUMNS, "term"],
    )


def _sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for unsorted_batch in split_batches(batches, "text", _BATCH_BYTES):
        # The term sort is stable, so equal terms stay ordered by group, then by document.
        batch = unsorted_batch.sort_by([(name, "ascending") for name in GROUP_COLUMNS])
        group_ids = np.repeat(
            *find_runs(
                *(
                    batch[name].dictionary_encode().indices.to_numpy()
                    for name in GROUP_COLUMNS
                )
            )
        )
        words = Words.of(batch["text"], ascii_lowercase)
        for width, word_idx in _length_buckets(words.lengths):
            keys = words.packed(width, word_idx)
            order, terms = _sort_terms(keys)
            doc_idx = words.texts[word_idx[order]]
            run_starts, occurrences = find_runs(*terms, group_ids[doc_idx])
            doc_run_starts, _ = find_runs(*terms, doc_idx)
            doc_counts = np.diff(
                doc_run_starts.searchsorted(run_starts), append=len(doc_run_starts)
            )

            padded = keys[order[run_starts]].view(np.uint8)
            decoded = pack(
                padded[padded != 0],
                lengths_to_offsets(words.lengths[word_idx[order[run_starts]]]),
            ).cast(pa.string())
            groups = batch.select(GROUP_COLUMNS).take(doc_idx[run_starts]).columns
            yield pa.record_batch(
                [*groups, decoded, occurrences, doc_counts],
                [*GROUP_COLUMNS, "term", *_COUNT_COLUMNS],
            )


def _length_buckets(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, term indices)``, bucketing terms by the smallest power-of-two number of int64s they fit in."""
    _, exponents = np.frexp((lengths - 1) >> 3)
    for exponent in np.flatnonzero(np.bincount(exponents)):
        yield 1 << exponent, np.flatnonzero(exponents == exponent)


def _sort_terms(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return stable sort indices that make equal keys adjacent, and the sorted keys as columns for comparison."""
    if keys.shape[1] <= _MAX_RADIX_KEY_WIDTH:
        # One pass per 16-bit digit, least significant first. NumPy uses radix sort for keys of that size.
        order = np.lexsort(keys.view(np.uint16).T)
        return order, [column[order] for column in keys.T]
    byte_strings = keys.view(f"S{8 * keys.shape[1]}").ravel()
    order = byte_strings.argsort(kind="stable")
    return order, [byte_strings[order]]
