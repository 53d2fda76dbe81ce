"""Helpers for generating synthetic text and small document DataFrames."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chainsieve.session import create_small_df

SYLLABLES = ("ka", "lo", "mi", "tré", "sun", "ve", "ñor", "pa", "dü", "rix", "on", "e")


def random_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs. Each extra column is filled with its own name."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_df(
        spark, [(*row, *extra_columns) for row in rows], schema
    ).coalesce(2)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()
