"""Arithmetic that is safe for nulls, NaN, infinities and zero denominators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    nanvl,
    raise_error,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding booleans."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity. Nulls propagate."""
    return F.abs(number.cast("double")) < math.inf


def is_infinite(number: Column) -> Column:
    return F.abs(number.cast("double")) == math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    return nanvl(number, lit(None))


def null_if_nan(field: StructField) -> Column:
    """Return the field's column, replacing NaN with null if it is floating-point."""
    value = column(field.name)
    return (
        nan_to_null(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def ratio(numerator: Column, denominator: Column, default: float | None) -> Column:
    """Return the quotient if the denominator is positive, otherwise ``default``."""
    return when(denominator > 0, numerator / denominator).otherwise(default)


def share(count: Column, total: Column) -> Column:
    """Return ``count`` as a fraction of ``total``, or 0 if both are 0."""
    return count / greatest(total, lit(1))


def checked_sum(integer_col: Column, name: str) -> Column:
    """Sum integers into a bigint column aliased ``name``. On overflow, fail the job and report the actual total."""
    total = F.sum(integer_col.cast("decimal(38, 0)"))
    overflow = raise_error(
        format_string(f"{name} is %s, which exceeds 64 bits", total.cast("string"))
    )
    return when(total.isNotNull(), coalesce(total.try_cast("bigint"), overflow)).alias(
        name
    )
