"""Date, week and fixed-width time bucket expressions, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, trunc, unix_micros

MICROS_PER_SECOND = 1_000_000


def to_utc_ntz(moment: str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros({moment})"
    )


def utc_day(moment: str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(moment).cast("date")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week")


def time_bucket_start(moment: str, bucket_seconds: int) -> Column:
    """Floor a timestamp to the start of its ``bucket_seconds``-wide bucket. Buckets are aligned to the Unix epoch."""
    micros_sql = f"unix_micros({moment})"
    return expr(
        f"timestamp_micros({micros_sql} - pmod({micros_sql}, {bucket_seconds * MICROS_PER_SECOND}))"
    )


def add_seconds(moment: Column | str, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(moment) + seconds * MICROS_PER_SECOND)
