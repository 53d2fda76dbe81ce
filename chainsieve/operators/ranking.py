"""Top-N ranking for large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def get_top_n(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by ``sort_keys``, with a 1-based ``position`` column.

    Each task keeps only its local top N, which avoids a global sort and passes at most ``n`` rows to
    the window.
    """
    top_df = df.orderBy(*sort_keys).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )
