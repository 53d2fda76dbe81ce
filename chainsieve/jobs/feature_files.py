"""Read and write feature CSV files with data quality checks. Findings log warnings and never modify the data."""

import logging
from collections import Counter
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, MapType, StructType

from chainsieve.functions.fields import ERROR_SEPARATOR
from chainsieve.functions.numeric import column
from chainsieve.operators.summaries import (
    FINDING_SCHEMA,
    NUMERIC_SUMMARY_SCHEMA,
    categorical_summary,
    numeric_summary,
    table_findings,
)
from chainsieve.operators.validation import check_features
from chainsieve.schemas import DOUBLE, FEATURES, LONG, STRING, build_schema
from chainsieve.session import run_concurrently
from chainsieve.sources.csv_files import read_csv, read_header, write_csv
from chainsieve.sources.workspace import stored

log = logging.getLogger(__name__)

TABLE_REPORT = build_schema(
    row_count=LONG,
    columns=ArrayType(
        build_schema(column_name=STRING, data_type=STRING, missing_count=LONG)
    ),
    findings=ArrayType(FINDING_SCHEMA),
    feature_warnings=MapType(STRING, LONG),
    summary=ArrayType(NUMERIC_SUMMARY_SCHEMA),
    text_summary=ArrayType(
        build_schema(
            column_name=STRING,
            unique_count=LONG,
            most_common=STRING,
            most_common_count=LONG,
        )
    ),
)

_INFERRED_TYPES = ("int", "bigint", "double", "boolean")


def build_table_report(features: DataFrame, table_name: str) -> dict:
    """Run table-level and row-level quality checks, log any findings, and return a ``TABLE_REPORT`` record."""
    findings, summary, (error_counts, text_summary) = run_concurrently(
        features.sparkSession,
        lambda: log_findings(features, table_name),
        lambda: numeric_summary(features).collect(),
        lambda: _summarize_errors_and_categories(features),
    )
    warnings = Counter()
    for errors, row_count in error_counts:
        warnings.update(
            {message: row_count for message in errors.split(ERROR_SEPARATOR) if message}
        )
    if warnings:
        log.warning("Rows with feature findings in %s: %s", table_name, dict(warnings))
    null_counts = {
        finding["column_name"]: finding["occurrences"]
        for finding in findings
        if finding["finding"] == "null_values"
    }
    return {
        "row_count": sum(row_count for _, row_count in error_counts),
        "columns": [
            {
                "column_name": name,
                "data_type": dtype,
                "missing_count": null_counts.get(name, 0),
            }
            for name, dtype in features.dtypes
        ],
        "findings": findings,
        "feature_warnings": dict(warnings),
        "summary": [row.asDict() for row in summary],
        "text_summary": [row.asDict() for row in text_summary],
    }


def log_findings(
    df: DataFrame, table_name: str, expected_columns: Sequence[str] = ()
) -> list[dict]:
    """Log and return the table's data quality findings (at most two per column)."""
    findings = [row.asDict() for row in table_findings(df, expected_columns).collect()]
    if findings:
        details = ", ".join(
            "{finding} in {column_name}: {occurrences}".format(**finding)
            for finding in findings
        )
        log.warning("Quality findings for %s: %s", table_name, details)
    return findings


def save_features(
    features: DataFrame,
    path: str,
    compress: bool = True,
    expected_columns: Sequence[str] = (),
) -> None:
    log_findings(features, path, expected_columns)
    write_csv(features, path, compress)


def load_features(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    expected_columns: Sequence[str] = (),
) -> DataFrame:
    """Load plain or gzipped feature CSV files, using the given schema or deriving one from the header.

    The files are parsed once and staged as Parquet in the shared directory. Known features keep their types, except
    that counts are read as doubles because imputed values can be fractional. Other columns get the first candidate
    type that all their values can be cast to.
    """
    known_types = {
        field.name: DOUBLE if field.dataType == LONG else field.dataType
        for field in FEATURES
    }
    unknown_columns = []
    if schema is None:
        column_names = read_header(spark, path)
        schema = build_schema(
            **{name: known_types.get(name, STRING) for name in column_names}
        )
        unknown_columns = [name for name in column_names if name not in known_types]
    features = _with_inferred_types(
        stored(read_csv(spark, path, schema)), unknown_columns
    )
    log_findings(features, path, expected_columns)
    return features


def _summarize_errors_and_categories(
    features: DataFrame,
) -> tuple[list[tuple[str, int]], list[Row]]:
    """Return the row count for each distinct ``errors`` value and the table's ``categorical_summary``.

    ``errors`` is summarised with the other string columns, and needs a separate pass only if it varies between rows.
    """
    validated_df = check_features(features)
    # The result is small: one row per combination of the few possible error messages.
    error_counts_df = validated_df.groupBy("errors").count()
    if "string" not in dict(features.dtypes).values():
        return error_counts_df.collect(), []
    # Validation overwrites columns with these names, so summarise the original input instead.
    if {"is_valid", "errors"} & {name.lower() for name in features.columns}:
        return error_counts_df.collect(), categorical_summary(features).collect()
    stats_by_column = {
        row.column_name: row for row in categorical_summary(validated_df).collect()
    }
    error_stats = stats_by_column.pop("errors")
    error_counts = (
        [(error_stats.most_common, error_stats.most_common_count)]
        if error_stats.unique_count == 1
        else error_counts_df.collect()
    )
    return error_counts, list(stats_by_column.values())


def _with_inferred_types(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    if not column_names:
        return df
    candidates = list(product(column_names, _INFERRED_TYPES))
    cast_results = df.agg(
        *(
            count(column(name).try_cast(dtype)) == count(column(name))
            for name, dtype in candidates
        )
    ).first()
    inferred_types = dict(
        reversed(
            [
                candidate
                for candidate, can_cast in zip(candidates, cast_results, strict=True)
                if can_cast
            ]
        )
    )
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in inferred_types.items()}
    )
