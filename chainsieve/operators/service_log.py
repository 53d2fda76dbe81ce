"""Parse the scoring service's raw log and report on data access and API latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    regexp_extract,
    zeroifnull,
)

from chainsieve.functions.json_values import (
    as_long,
    as_number,
    as_text,
    with_parsed_object,
)
from chainsieve.functions.numeric import checked_sum
from chainsieve.functions.times import parse_utc_time

SLOW_SECONDS = 1.0
MIN_SERVER_ERROR_STATUS = 500

_ACCESS_FIELDS = {
    "event_type": as_text,
    "user_id": as_text,
    "data_type": as_text,
    "access_reason": as_text,
    "data_size": as_long,
    "severity": as_text,
    "description": as_text,
}
_REQUEST_FIELDS = {
    "event": as_text,
    "url": as_text,
    "process_time": as_number,
    "status_code": as_number,
}

_URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def parse_log(log_df: DataFrame) -> DataFrame:
    """Parse each line into ``is_readable``, ``event_time`` and typed fields. Missing or mistyped fields are null."""
    field_parsers = _ACCESS_FIELDS | _REQUEST_FIELDS
    entry = col("entry")
    return with_parsed_object(
        log_df, "entry", col("line"), ["timestamp", *field_parsers]
    ).select(
        "line_id",
        "line",
        entry.isNotNull().alias("is_readable"),
        parse_utc_time(as_text(entry["timestamp"])).alias("event_time"),
        *(parse(entry[name]).alias(name) for name, parse in field_parsers.items()),
    )


def is_access_event() -> Column:
    """Check whether a parsed log entry belongs in the audit trail."""
    return col("event_type").isin("data_access", "security")


def data_access_report(entries_df: DataFrame) -> DataFrame:
    """Aggregate parsed log entries into access count, total size and first and last access per user and data type.

    The report fails if a total size overflows 64 bits, since a null total could hide the largest access.
    """
    group_keys = [
        coalesce(name, lit("unknown")).alias(name) for name in ("user_id", "data_type")
    ]
    return (
        entries_df.filter(col("event_type") == "data_access")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("access_count"),
            checked_sum(zeroifnull("data_size"), "total_data_size"),
            F.min("event_time").alias("first_access"),
            F.max("event_time").alias("last_access"),
        )
    )


def api_latency(
    entries_df: DataFrame, slow_seconds: float = SLOW_SECONDS, accuracy: int = 1_000
) -> DataFrame:
    """Aggregate parsed log entries into request counts, error counts and latency per day and route.

    The two percentiles have a relative rank error of at most ``1 / accuracy``; all other metrics are exact.
    """
    latency_seconds = col("process_time")
    is_failed = col("event") == "Request failed"
    finished_df = entries_df.filter(
        col("event").isin("Request completed", "Request failed")
    )
    percentiles = percentile_approx(latency_seconds * 1000, [0.5, 0.95], accuracy)
    return (
        finished_df.dropna(subset=["url", "process_time", "event_time"])
        .groupBy(
            col("event_time").cast("date").alias("day"),
            regexp_extract("url", _URL_PATH_PATTERN, 1).alias("route"),
        )
        .agg(
            count("*").alias("request_count"),
            count_if(is_failed | (col("status_code") >= MIN_SERVER_ERROR_STATUS)).alias(
                "error_count"
            ),
            count_if(latency_seconds > slow_seconds).alias("slow_count"),
            avg(latency_seconds * 1000).alias("mean_ms"),
            F.max(latency_seconds * 1000).alias("max_ms"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
        )
    )
