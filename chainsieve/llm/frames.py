"""Helpers for running Python UDFs and working safely with DataFrames that have arbitrary columns."""

import tempfile
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from chainsieve.llm.arrays import find_runs

# Limits for each slice passed to a function: maximum rows, and approximate size in bytes or list elements.
_SLICE_ROWS, _SLICE_SIZE = 256, 1 << 20

_ship_lock = threading.Lock()
_archives: weakref.WeakKeyDictionary[SparkContext, tempfile.TemporaryDirectory] = (
    weakref.WeakKeyDictionary()
)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers, once per SparkContext, so it need not be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _archives:
            return
        package_dir = Path(__file__).parents[1]
        if not package_dir.is_dir():
            # The package was imported from an archive that spark-submit already distributes.
            return
        temp_dir = _archives[spark.sparkContext] = tempfile.TemporaryDirectory(
            prefix=f"{package_dir.name}-"
        )
        zip_path = Path(temp_dir.name, f"{Path(temp_dir.name).name}.zip")
        with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(zip_path.resolve()))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def utf8_text_col(name: str) -> Column:
    """Sanitize a text column for Python, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name)), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_in_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to a string or list column in slices of bounded size, regardless of Spark's batch size."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            is_list = pa.types.is_list(batch.type)
            sizes = (pc.list_value_length if is_list else pc.binary_length)(
                batch
            ).fill_null(0)
            starts, lengths = find_runs(
                np.cumsum(sizes, dtype=np.int64) // _SLICE_SIZE,
                np.arange(len(batch)) // _SLICE_ROWS,
            )
            for start, length in zip(starts, lengths, strict=True):
                yield func(batch.slice(start, length))

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that looks random, yet depends on the values alone."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def all_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )
