"""UTC date and time helpers, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    hour,
    lit,
    make_dt_interval,
    pmod,
    replace,
    timestamp_add,
    unix_micros,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ISO_UTC_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Return null if out of range."""
    return date_from_unix_date(floor(epoch_seconds / DAY_SECONDS).try_cast("int"))


def hour_start(time: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which is affected by DST gaps in the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(time)
    )


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z``. Return null for any other string."""
    return when(
        text.rlike(_ISO_UTC_PATTERN), replace(text, lit("Z")).try_cast("timestamp_ntz")
    )


def processing_time() -> Column:
    """Return the query timestamp. In a stream, this is the micro-batch timestamp and is stable across replays."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(current_timestamp()), epoch)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, to match ``timestamp_ntz`` columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_time_label(time: datetime) -> str:
    """Format a timestamp for use in run, archive and model version names."""
    return f"{time:%Y%m%d_%H%M%S_%f}"
