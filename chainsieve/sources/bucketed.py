"""Bucketed Spark tables, stored in a plain directory so that any session can read them without a metastore.

Each bucket is one file, sorted by the key. Filters on the key benefit from bucket pruning, and joins on the key
avoid shuffling the table.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chainsieve.sources import files
from chainsieve.sources.workspace import stored, transient_results

MIN_ROWS_PER_BUCKET = 1_000
ROWS_PER_BUCKET = 100_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int | None = None
) -> None:
    """Write rows with unique keys to a new bucketed table. By default, the row count determines ``num_buckets``."""
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"A table cannot be written over {path}")
    with transient_results(spark), _temporary_table_name(spark) as table_name:
        if num_buckets is None:
            df = stored(df)
            num_buckets = _choose_bucket_count(
                df.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key,
        "buckets": num_buckets,
    }
    files.write_text(spark, f"{path}/_layout.json", json.dumps(layout))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the table, exposing its bucket spec to the optimizer. Any other Parquet reader returns the same rows."""
    layout = json.loads(files.read_text(spark, f"{path}/_layout.json"))
    ddl_template = "({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    location = json.dumps(files.qualify_path(spark, path), ensure_ascii=False)
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {ddl_template.format(**layout)} LOCATION {location}"
        )
        return spark.table(table_name)


def _choose_bucket_count(row_count: int, shuffle_partitions: int) -> int:
    """Choose at least ``shuffle_partitions`` buckets for all but tiny tables, since joins run one task per bucket."""
    num_buckets = max(
        math.ceil(row_count / ROWS_PER_BUCKET),
        min(shuffle_partitions, row_count // MIN_ROWS_PER_BUCKET),
        1,
    )
    return min(num_buckets, MAX_BUCKETS)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table leaves its files in place.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
