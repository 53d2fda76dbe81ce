"""Queries that run each operator with its production settings on a full table from a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label), ``pages`` (page_id, url, html) and ``benchmark`` (text).
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    broadcast,
    btrim,
    coalesce,
    concat,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from chainsieve.llm import bpe, warc
from chainsieve.llm.divergence import source_divergence
from chainsieve.llm.embedding_dedup import find_embedding_duplicates
from chainsieve.llm.frames import all_finite
from chainsieve.llm.importance import fit_importance, resample
from chainsieve.llm.jaccard_join import jaccard_join
from chainsieve.llm.language_id import train_language_id
from chainsieve.llm.mixing import Mixture, fit_mixture, train_domain_classifier
from chainsieve.llm.quality_rules import (
    fit_thresholds,
    apply_thresholds,
    sketch_signals,
)
from chainsieve.llm.repeated_spans import remove_repeated_spans
from chainsieve.llm.sharding import assign_shards, rendezvous_shard
from chainsieve.llm.text_measures import add_text_metrics
from chainsieve.llm.top_k import top_k_products
from chainsieve.llm.toxicity import train_toxicity
from chainsieve.operators.lookups import salted_left_join
from chainsieve.sources.tables import table_path
from chainsieve.sources.workspace import (
    materialize,
    new_scratch_folder,
    stored,
    transient_results,
)

SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
LOW_QUALITY = "low_quality"
# Training mixture settings: per-domain weights, and the token budget as a fraction of the corpus.
DOMAIN_WEIGHTS = {"en": 0.53, "de": 0.16, "fr": 0.16, "es": 0.10, LOW_QUALITY: 0.05}
TOKEN_BUDGET = 0.7
MAX_BROADCAST_LABELS = 1_000_000


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using word 5-grams and a 0.8 Jaccard threshold."""
    return (
        jaccard_join(read(spark, data_dir, "documents"))
        .annotated()
        .select("doc_id", "class_id", "n_links", "kept")
    )


def rendezvous_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17.

    Assignment is based only on the document ID. Null text is treated as empty, giving size 1 and CRC 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    # Slot assignment shuffles every column, so compute the size and checksum first and drop the text.
    doc_stats = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats, "doc_id", SHARDS).select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def soft_membership_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the training mixture."""
    docs = read(spark, data_dir, "documents")
    annotated_docs = fit_training_mixture(docs, data_dir).annotate(docs)
    return annotated_docs.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, of=3))
    predictions = train_language_id(docs.filter(~F.col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches.

    Components are quantised in steps of 1/1024. If two vectors differ in length, the shorter is treated as zero-padded.
    """
    vector = F.col("embedding")
    is_query = F.col("vec_id") % 100 == 0
    valid = read(spark, data_dir, "embeddings").filter(all_finite(vector))
    dimension = valid.filter(is_query).agg(F.max(size(vector))).first()[0] or 0
    quantised = transform(
        F.slice(vector, 1, dimension), lambda x: floor(1024 * x.cast("double"))
    )
    vectors = valid.withColumn(
        "embedding", concat(quantised, array_repeat(lit(0), dimension - size(vector)))
    )
    return top_k_products(vectors.filter(is_query), vectors, k=10)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token IDs and decoded text."""
    decoded = bpe.encode_and_decode(
        read(spark, data_dir, "documents"), bpe.Vocabulary.load(TOKENIZER_FILE)
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    with labelled_documents(spark, data_dir, ~held_out) as labelled:
        scored = train_toxicity(labelled).score(read(spark, data_dir, "documents"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record with its payload size and digest."""
    warc_dir = new_scratch_folder(spark, "archives")
    warc.write_warc(
        warc.pages_to_warc_records(read(spark, data_dir, "pages")), warc_dir
    )

    def records(record_type: str, **options) -> DataFrame:
        df = warc.read_warc(
            spark, warc_dir, F.col("record_type") == record_type, **options
        )
        return df.withColumn("page_id", warc.page_id().cast("long"))

    fields = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": warc.base32_sha1(F.col("payload")),
    }
    enriched = records("response").withColumns(fields)
    responses = materialize(
        enriched.select("page_id", *fields, "record_type", "record_id")
    )
    revisits = materialize(
        records("revisit", payloads=False).select("page_id", "record_type", "refers_to")
    )
    resolved = warc.resolve_revisits(revisits, responses, ["page_id", *fields]).select(
        "page_id",
        *(f"original.{col}" for col in fields),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )
    return responses.drop("record_id").unionByName(resolved, allowMissingColumns=True)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in earlier documents, returning removal counts and a digest of each remaining text."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component within its label, at a 0.98 cosine threshold."""
    clusters = find_embedding_duplicates(
        read(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return clusters.annotated("component_id").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term divergence from each other source in its language and its top 200 distinctive terms."""
    return source_divergence(read(spark, data_dir, "documents"))


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source thresholds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    metrics = stored(add_text_metrics(docs).drop("text"))
    evaluated = apply_thresholds(metrics, fit_thresholds(sketch_signals(metrics)))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_signals = array_join("failed_signals", ",").alias("failed_signals")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_signals
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    weighted = fit_importance(
        docs, read(spark, data_dir, "benchmark"), with_pairs=False
    ).weigh(docs)
    resampled = resample(weighted.drop("text"), share=0.1, seed=2024)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def labelled_documents(
    spark: SparkSession, data_dir: str, among: Column | None = None
) -> Iterator[DataFrame]:
    """Yield the labelled documents, optionally filtered by ``among``, materialised for reuse across training passes.

    Conflicting labels for a document resolve to the highest toxicity and the lowest quality.
    """
    label_aggs = F.max("toxic").alias("toxic"), F.min("quality").alias("quality")
    labels = read(spark, data_dir, "labels")
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs if among is None else docs.filter(among)
    has_label = coalesce("toxic", "quality").isNotNull()
    resolved_labels = labels.filter(has_label).groupBy("doc_id").agg(*label_aggs)
    if labels.count() <= MAX_BROADCAST_LABELS:
        labelled = docs.join(broadcast(resolved_labels), "doc_id")
    else:
        labelled = salted_left_join(docs, resolved_labels, ["doc_id"]).filter(has_label)
    with transient_results(spark):
        yield stored(labelled)


def fit_training_mixture(
    docs: DataFrame, data_dir: str, max_rate: float = 4.0
) -> Mixture:
    """Fit sampling rates for ``docs`` to match ``DOMAIN_WEIGHTS``.

    A labelled document's domain is its language if its quality is 1, or ``LOW_QUALITY`` if its quality is 0.
    """
    domain = when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    with labelled_documents(docs.sparkSession, data_dir) as labelled:
        classifier = train_domain_classifier(
            labelled.withColumn("domain", domain), "domain"
        )
    return fit_mixture(
        docs, classifier, DOMAIN_WEIGHTS, budget=TOKEN_BUDGET, max_rate=max_rate
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
