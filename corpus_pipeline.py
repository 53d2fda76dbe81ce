"""Build a tokenized training set from raw documents: filter, deduplicate documents and passages, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory, from which the
classifiers read their labelled examples. Every stage except the last returns the columns of ``documents``.

All stages process text of any length without truncation, accept extra columns with any name, and return empty output
for empty input. Duplicate rows are treated identically, except that ``drop_near_duplicates`` keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from chainsieve.llm import bpe, queries
from chainsieve.llm.frames import quoted_col
from chainsieve.llm.jaccard_join import jaccard_join
from chainsieve.llm.repeated_spans import remove_repeated_spans
from chainsieve.llm.toxicity import train_toxicity
from chainsieve.sources.tables import write_parquet
from chainsieve.sources.workspace import new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on all labelled documents. Null text is treated as empty."""
    with queries.labelled_documents(spark, sf_dir) as labelled_df:
        return train_toxicity(labelled_df).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster of exact and near duplicates. Texts with no words are all kept."""
    return jaccard_join(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte span that occurs in an earlier document, and drop documents left blank as a result.

    Requires an ``n_chars`` column, which is recomputed for modified documents. Rows with null text are kept.
    """
    metadata = struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    deduplicated_df = remove_repeated_spans(
        docs.select("doc_id", "text", metadata.alias("others"))
    )
    is_unchanged = size("removed_spans") == 0
    columns = {name: col("others")[name] for name in docs.columns}
    columns |= {
        "text": col("text"),
        "n_chars": when(is_unchanged, columns["n_chars"]).otherwise(length("text")),
    }
    filtered_df = deduplicated_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the target domain weights. Documents with no tokens are dropped."""
    return queries.fit_training_mixture(docs, sf_dir, max_rate=1.0).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, language, source, ``token_ids``, token count and whether its text round-trips.

    Null text is treated as empty. All other columns are dropped.
    """
    decoded_df = bpe.encode_and_decode(
        docs, bpe.Vocabulary.load(queries.TOKENIZER_FILE)
    )
    round_trips = (col("decoded") == coalesce("text", lit(""))).alias("round_trips")
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return decoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, round_trips
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
