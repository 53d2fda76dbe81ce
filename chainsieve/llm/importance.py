"""Select documents similar to a target dataset by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

The corpus and the target are each modelled as a distribution over hash buckets of words and, optionally, bigrams. A
document's weight is its log likelihood under the target distribution minus that under the corpus distribution. Taking
the top weights after adding Gumbel noise then samples without replacement, in proportion to the likelihood ratio.

Logarithms are fixed-point integers in units of ``1 / FIXED_POINT_SCALE``, so weights are exact sums that do not depend
on summation order.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from chainsieve.llm.arrays import split_batches
from chainsieve.llm.frames import (
    apply_in_slices,
    quoted_col,
    ship_library,
    unique_column_name,
    utf8_text_col,
    with_struct_fields,
)
from chainsieve.llm.hashed_features import ALPHABET, FeatureHasher
from chainsieve.llm.words import Words
from chainsieve.session import run_concurrently, create_small_df
from chainsieve.sources import files
from chainsieve.sources.workspace import materialize

FIXED_POINT_SCALE = 1_000

_BATCH_BYTES = 1 << 19
# Number of low bits that monotonically_increasing_id uses for the row position, below the partition id.
_POSITION_BITS = 33


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log likelihood ratios (``gains``) and feature counts for the corpus and the target."""

    hasher: Broadcast[FeatureHasher]
    gains: np.ndarray
    in_corpus: np.ndarray
    in_target: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a saved model. It reproduces the original weights, so they are comparable across crawls."""
        saved = json.loads(files.read_text(spark, path))
        hasher = spark.sparkContext.broadcast(FeatureHasher(**saved.pop("hasher")))
        return cls(
            hasher,
            **{name: np.array(values, np.int64) for name, values in saved.items()},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, bounded in size by the bucket count and head size, not the corpus."""
        tables = {
            name: getattr(self, name).tolist()
            for name in ("gains", "in_corpus", "in_target")
        }
        files.write_text(
            spark, path, json.dumps({"hasher": asdict(self.hasher.value)} | tables)
        )

    def distance(
        self, docs: DataFrame | None = None, text_column: str = "text"
    ) -> float:
        """Return the divergence KL(target || docs) in nats, using the fitted corpus if ``docs`` is None.

        A good sample has a lower divergence than the corpus, unless it has so few features that sampling noise
        dominates. Bucket counts use add-one smoothing, so input with no features is treated as uniform.
        """
        totals = (
            self.in_corpus
            if docs is None
            else bucket_totals(_texts(docs, text_column), self.hasher)
        )
        target_probs, observed_probs = (
            (counts + 1) / (counts + 1).sum() for counts in (self.in_target, totals)
        )
        return float(target_probs @ np.log(target_probs / observed_probs))

    def weigh(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``n_words``, ``n_features`` and ``weight`` columns, computed over each full text.

        All three are 0 for a text that is null or has no words. Requires no shuffle.
        """
        compute = partial(_compute_importance_weights, self)
        schema = "struct<n_words: long, n_features: long, weight: long>"
        return with_struct_fields(
            docs,
            apply_in_slices(
                docs.sparkSession, compute, schema, utf8_text_col(text_column)
            ),
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    *,
    with_pairs: bool = True,
    buckets: int = 10_000,
    head_sample: int = 2_000,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log likelihood ratios from exact feature counts of both DataFrames, with add-one smoothing.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. A bigram is two consecutive words of
    a text, joined by a space. Duplicate features and rows are counted each time, a null text has no features, and a
    DataFrame with no features is treated as uniform. ``head_sample`` texts are sampled to find the frequent features
    to cache, which does not affect the results.
    """
    spark = docs.sparkSession
    corpus_df = _texts(docs, text_column)
    target_df = _texts(target, text_column)
    hasher = spark.sparkContext.broadcast(
        FeatureHasher.fit(corpus_df, buckets, with_pairs, head_sample)
    )
    totals = run_concurrently(
        spark,
        *(partial(bucket_totals, texts, hasher) for texts in (corpus_df, target_df)),
    )
    corpus_counts, target_counts = (counts + 1.0 for counts in totals)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        hasher, np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64), *totals
    )


def bucket_totals(texts: DataFrame, hasher: Broadcast[FeatureHasher]) -> np.ndarray:
    """Count the features of the ``text`` column per bucket. Each task pre-aggregates to at most one row per bucket."""
    ship_library(texts.sparkSession)
    partial_counts_df = texts.mapInArrow(
        partial(_count_buckets, hasher), "bucket long, features long"
    )
    counts = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    totals = np.zeros(hasher.value.buckets, np.int64)
    totals[counts["bucket"].to_numpy()] = counts["features"].to_numpy()
    return totals


def resample(
    weighted_df: DataFrame,
    share: float,
    *,
    min_words: int = 20,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace ``score`` (weight plus Gumbel noise) and ``rank`` (1-based, null for unsampled rows).

    Samples the top-scoring fraction ``share`` of the rows with at least ``min_words`` words, rounded down. Ties are
    broken by ascending id, nulls last. The noise depends only on the seed and the id, so duplicate rows tie and get
    consecutive ranks. Empty input gives empty output. All columns are shuffled by the sort, so drop the text column
    first if it is not needed.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share to draw must lie between 0 and 1, got {share}")
    pos_col, part_col, offset_col = (
        unique_column_name(weighted_df, name) for name in ("place", "part", "before")
    )
    is_eligible = col("n_words") >= min_words
    row_id = quoted_col(id_column)
    columns = {
        "score": col("weight") + _gumbel_noise(row_id, seed),
        pos_col: monotonically_increasing_id(),
    }
    scored_df = materialize(weighted_df.withColumns(columns))

    # The position breaks ties between duplicate rows, which keeps the sort's range partitions balanced.
    # Global ranks are then derived from the cumulative partition sizes.
    sorted_df = scored_df.orderBy(
        is_eligible.desc(), desc("score"), row_id.asc_nulls_last(), pos_col
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {pos_col: monotonically_increasing_id(), part_col: spark_partition_id()}
        )
    )
    sizes = dict(
        sorted(indexed_df.filter(is_eligible).groupBy(part_col).count().collect())
    )
    *starts, total = accumulate(sizes.values(), initial=0)
    offsets_df = create_small_df(
        weighted_df.sparkSession,
        zip(sizes, starts, strict=True),
        f"{part_col} int, {offset_col} long",
    )

    rank = col(offset_col) + col(pos_col) % (1 << _POSITION_BITS) + 1
    is_sampled = rank <= math.floor(Fraction(str(share)) * total)
    ranked_df = indexed_df.join(broadcast(offsets_df), part_col, "left").withColumn(
        "rank", when(is_sampled, rank)
    )
    return ranked_df.drop(pos_col, part_col, offset_col)


def _texts(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.select(utf8_text_col(text_column).alias("text"))


def _gumbel_noise(row_id: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), row_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


def _count_buckets(
    hasher: Broadcast[FeatureHasher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(hasher.value.buckets, np.int64)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        for _, buckets in hasher.value.features(Words.of(batch["text"], ALPHABET)):
            totals += np.bincount(buckets, minlength=len(totals))
    nonempty_buckets = np.flatnonzero(totals)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "features": totals[nonempty_buckets]}
    )


def _compute_importance_weights(model: ImportanceModel, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, ALPHABET)
    feature_counts, weights = np.zeros((2, len(texts)), np.int64)
    for text_indices, buckets in model.hasher.value.features(words):
        feature_counts += np.bincount(text_indices, minlength=len(texts))
        np.add.at(weights, text_indices, model.gains[buckets])
    arrays = [np.bincount(words.texts, minlength=len(texts)), feature_counts, weights]
    return pa.StructArray.from_arrays(arrays, ["n_words", "n_features", "weight"])
