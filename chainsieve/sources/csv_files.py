"""Lossless reading and writing of CSV files with a header.

The dialect is RFC 4180. Null is an empty field and the empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from chainsieve.functions.numeric import column
from chainsieve.schemas import STRING, build_schema
from chainsieve.sources.csv_records import has_quoted_break, assemble_records
from chainsieve.sources.large_files import is_from_files, find_large_files

_DIALECT = {
    "escape": '"',
    # Empty fields are always null. A sentinel that appears in no file prevents "" from being read as null too.
    "nullValue": uuid.uuid4().hex,
    # Accept the pandas notation in addition to Infinity and -Infinity.
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
_CORRUPT_RECORD_COLUMN = "_unreadable"


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    rows.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression="gzip" if compress else "none",
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain or gzipped CSV. Large uncompressed files are split across tasks, even with multiline values.

    A header or value that does not match the schema fails the job with an error naming the file.
    """
    columns = [column(name) for name in schema.names]
    large_uris = find_large_files(spark, path)
    whole_file_df = _build_reader(spark).csv(path, schema, multiLine=True)
    if not large_uris:
        return whole_file_df.select(columns)
    is_large = is_from_files(large_uris)
    lines = spark.read.text(path, lineSep="\n").where(is_large)
    if lines.where(has_quoted_break(col("value"))).isEmpty():
        split_df = _build_reader(spark).csv(path, schema).where(is_large)
    else:
        split_df = _parse_records(assemble_records(lines), schema)
    return (
        whole_file_df.where(~is_large).select(columns).union(split_df.select(columns))
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    return _build_reader(spark).csv(path, multiLine=True).columns


def _build_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", **_DIALECT
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV records into rows. Like Spark's reader, skip blank lines and match the header case-insensitively."""
    text = rtrim("text", lit("\r"))
    is_header = col("line") == 0
    expected_names = [lit(name.lower()) for name in schema.names]
    header = from_csv(
        lower(text),
        build_schema(**dict.fromkeys(schema.names, STRING)).toDDL(),
        _DIALECT,
    )
    header_matches = array(*(header[name] for name in schema.names)) == array(
        *expected_names
    )
    header_error = raise_error(
        format_string("The CSV header does not conform to the schema in %s", "file")
    )
    data_df = records.where(
        when(~is_header, text != "").when(header_matches, False).otherwise(header_error)
    )

    options = _DIALECT | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed_df = data_df.withColumn(
        "row",
        from_csv(
            text,
            build_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING}).toDDL(),
            options,
        ),
    )
    error_message = format_string(
        "The record in line %d of %s does not fit the schema", col("line") + 1, "file"
    )
    validated_row = when(
        col("row")[_CORRUPT_RECORD_COLUMN].isNull(), array("row")
    ).otherwise(raise_error(error_message))
    return parsed_df.select(inline(validated_row))
