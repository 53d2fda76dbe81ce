"""Plain partitioned Parquet tables that let jobs be rerun safely. Writes never overwrite or delete data."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from chainsieve.schemas import LONG, build_schema
from chainsieve.session import create_small_df
from chainsieve.sources import files
from chainsieve.sources.tables import read_or_empty

# An append that spans more buckets than this is treated as a backlog rather than a micro-batch.
MAX_BUCKETS_PER_APPEND = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by a date or integer column.

    ``rebalance`` shuffles an append so that a small partition becomes one file and a large one is
    still written by many tasks. It has no benefit when each append targets a single partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    rebalance: bool = field(default=True, kw_only=True)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def partitions(self) -> list[str]:
        """List the existing partition values as strings."""
        prefix = f"{self.partition}="
        return [
            name.removeprefix(prefix)
            for name in files.children(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing the files in the others."""
        return self._read_folders(
            f"{self.partition}={_folder_value(value)}" for value in values
        )

    def append(self, df: DataFrame) -> None:
        self._write(df)

    def _read_folders(self, names: Iterable[str]) -> DataFrame:
        folders = [
            path
            for name in set(names)
            if files.exists(self.spark, path := f"{self.path}/{name}")
        ]
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _write(self, df: DataFrame, *subpartitions: str) -> None:
        projected = df.select(*self.schema.names, *subpartitions)
        partition_cols = [self.partition, *subpartitions]
        output_df = (
            projected.hint("rebalance", *partition_cols)
            if self.rebalance
            else projected
        )
        output_df.write.mode("append").partitionBy(*partition_cols).parquet(self.path)


@dataclass(frozen=True, eq=False)
class AppendOnlyTable(PartitionedTable):
    """A partitioned table that deduplicates appends by key, using an anti-join against existing rows.

    Partitions are subpartitioned by ``bucket``, an integer such as the hour. Rows with equal keys must have the same
    partition and bucket, so a micro-batch is compared only with its own buckets, however large the table grows. To
    avoid a small file per bucket, a backlog is written to the null bucket, which is read along with every other bucket
    in its partition.
    """

    keys: Sequence[str]
    bucket: Column

    def append(
        self, df: DataFrame, on_new: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Append rows with new keys, passing them to ``on_new`` just before writing. Keys in ``df`` must be unique."""
        buckets_df = df.select(
            col(self.partition).cast("string"), self.bucket.alias("bucket")
        )
        affected_buckets = (
            buckets_df.distinct()
            .limit(MAX_BUCKETS_PER_APPEND + 1)
            .toArrow()
            .to_pylist()
        )
        if not affected_buckets:
            return
        is_backlog = len(affected_buckets) > MAX_BUCKETS_PER_APPEND
        existing_df = (
            self._partitions_spanned_by(df)
            if is_backlog
            else self._buckets(affected_buckets)
        )
        join_condition = [
            col(f"offered.{key}").eqNullSafe(col(f"stored.{key}")) for key in self.keys
        ]
        new_df = df.alias("offered").join(
            existing_df.alias("stored"), join_condition, "left_anti"
        )
        if on_new:
            on_new(new_df)
        self._write(
            new_df.withColumn(
                "bucket", lit(None).cast(LONG) if is_backlog else self.bucket
            ),
            "bucket",
        )

    def _buckets(self, partition_specs: Iterable[dict]) -> DataFrame:
        return self._read_folders(
            f"{self.partition}={_folder_value(spec[self.partition])}/bucket={_folder_value(bucket)}"
            for spec in partition_specs
            for bucket in (spec["bucket"], None)
        )

    def _partitions_spanned_by(self, df: DataFrame) -> DataFrame:
        existing_df = self.read()
        partition_col = col(self.partition)
        if not self.partitions():
            return existing_df
        min_value, max_value = df.agg(
            F.min(partition_col).cast("string"), F.max(partition_col).cast("string")
        ).first()
        return existing_df.filter(
            partition_col.between(min_value, max_value) | partition_col.isNull()
        )


@dataclass(frozen=True)
class RebuildableTable(PartitionedTable):
    """A partitioned table whose partitions can be rebuilt. Any Parquet reader sees a single build of each partition."""

    def replace(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Replace the partitions present in ``df``, and clear any others listed in ``partitions``.

        The table is unchanged until all rows are staged. Partition folders are then swapped one at a time, and the old
        ones are kept under ``_earlier`` for recovery. If interrupted, repeat the call.
        """
        build_id = uuid.uuid4().hex
        staging = PartitionedTable(
            self.spark, f"{self.path}/_builds/{build_id}", self.schema, self.partition
        )
        staging.append(df)
        staged_partitions = set(staging.partitions())
        existing_partitions = set(self.partitions())
        for value in sorted(staged_partitions | set(map(_folder_value, partitions))):
            name = f"{self.partition}={value}"
            if value in existing_partitions:
                files.move(
                    self.spark,
                    f"{self.path}/{name}",
                    f"{self.path}/_earlier/{build_id}/{name}",
                )
            if value in staged_partitions:
                files.move(self.spark, f"{staging.path}/{name}", f"{self.path}/{name}")


@dataclass(frozen=True)
class UpsertedTable:
    """A merge-on-read table of changed rows, partitioned by ``batch_id``. Reads return the latest row for each key."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    @property
    def changes(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, build_schema(self.schema, batch_id=LONG), "batch_id"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, whose keys must be unique. A replayed batch adds duplicates that leave the result the same."""
        if files.exists(self.spark, f"{self.path}/batch_id={batch_id + 1}"):
            raise ValueError(
                f"{self.path} is already past batch {batch_id}; it belongs to another checkpoint"
            )
        df.select(*self.schema.names).write.mode("append").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def read(self, *extra_aggs: Column) -> DataFrame:
        """Return the latest row for each key, with any ``extra_aggs`` computed over its change history."""
        latest = [
            max_by(name, "batch_id").alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return self.changes.read().groupBy(*self.keys).agg(*latest, *extra_aggs)


def _folder_value(value) -> str:
    return _NULL_PARTITION if value is None else str(value)
