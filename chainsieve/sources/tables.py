"""Batch and streaming readers for Parquet input tables with explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainsieve import schemas
from chainsieve.session import create_small_df
from chainsieve.sources import files

TABLES = {
    "chain_transactions": schemas.TRANSACTION,
    "chain_blocks": schemas.BLOCK,
    "tx_receipts": schemas.RECEIPT,
    "balance_snapshots": schemas.BALANCE_SNAPSHOT,
    "tx_messages": schemas.MESSAGE,
    "scoring_requests": schemas.SCORING_REQUEST,
    "feature_exports": schemas.FEATURES,
    "prediction_log": schemas.PREDICTION_LOG,
    "service_log": schemas.SERVICE_LOG,
    "model_registry": schemas.MODEL_REGISTRY,
}

FILES_PER_BATCH = 1_000
# Spark's file source always applies maxFileAge, so use a value large enough to effectively disable it.
_TEN_THOUSAND_YEARS_IN_DAYS = 3_650_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from the file or folder ``<name>.parquet`` in ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` as a stream of its existing and newly arriving files."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in ``schema``, dropping any others added by partition discovery."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's table, or return an empty DataFrame if it has not been written yet."""
    return (
        read_parquet(spark, path, schema)
        if files.exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current contents of a landing folder, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    *,
    archive: str | None = None,
    max_age_days: int | None = None,
) -> DataFrame:
    """Stream a landing folder or a single file, processing any backlog in bounded micro-batches.

    By default, files are read regardless of age, because moved or restored files keep their modification time. Set
    ``max_age_days`` to ignore files that much older than the newest, which bounds the number of names Spark tracks.

    Each trigger lists the whole folder. A stream that is the folder's only reader can keep that listing short with an
    ``archive`` folder on the same file system. Spark moves a batch's files there, under their full paths, when the
    next batch begins. With or without archiving, each file name is read only once, so every delivery needs a new name.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": f"{_TEN_THOUSAND_YEARS_IN_DAYS if max_age_days is None else max_age_days}d",
        "recursiveFileLookup": True,
    }
    if archive:
        archive = files.qualify_path(spark, archive)
        if f"{archive}/".startswith(f"{files.qualify_path(spark, path)}/"):
            raise ValueError(
                f"The archive {archive} lies in the landing folder, so its files would be read again"
            )
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    # The file source treats a plain path as a folder. Convert it to a glob so that it can also match a single file.
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(re.sub(r"(\w)/*$", r"[\1]", path))
    )
