"""Parse and format the ISO-8601 timestamp strings used by the video service.

A string is *valid* if it matches ``YYYY-MM-DDTHH:MM:SS``, with up to six optional fractional digits, followed by ``Z``
or a UTC offset, and represents a real date and time. Anything else is *malformed* and returns null instead of
raising. Spark's casts are more lenient (they accept ``2025``), so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, struct, to_csv, when

from viewmart.functions.dates import MICROS_PER_SECOND, to_utc_ntz

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET_PATTERN = rf"Z|[+-]{_HOUR_MINUTE_PATTERN}"
_TIMESTAMP_PATTERN = rf"\A\d\d\d\d-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:{_UTC_OFFSET_PATTERN}|\.\d{{1,6}}(?:{_UTC_OFFSET_PATTERN}))\z"


def _when_valid_format(text: str, value_sql: str) -> Column:
    return expr(
        f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' AND NOT startswith({text}, '0000') THEN {value_sql} END"
    )


def written_day(text: str) -> Column:
    """Extract the date part of a timestamp string, ignoring its UTC offset."""
    return _when_valid_format(text, f"try_cast({text} AS DATE)")


def instant(text: str) -> Column:
    """Parse a timestamp with microsecond precision. Offsets are applied manually, as casts limit them to 18 hours."""
    local_time_sql = f"try_cast(left({text}, length({text}) - 6) || 'Z' AS TIMESTAMP)"
    offset_minutes_sql = f"try_cast(substr({text}, -5, 2) AS BIGINT) * 60 + try_cast(substr({text}, -2) AS BIGINT)"
    offset_micros_sql = f"if(substr({text}, -6, 1) = '-', -1, 1) * ({offset_minutes_sql}) * 60 * {MICROS_PER_SECOND}"
    utc_time_sql = (
        f"timestamp_micros(unix_micros({local_time_sql}) - {offset_micros_sql})"
    )
    return _when_valid_format(
        text,
        f"if(endswith({text}, 'Z'), try_cast({text} AS TIMESTAMP), {utc_time_sql})",
    )


def as_time_text(moment: str) -> Column:
    """Format a timestamp as a UTC string that round-trips exactly through :func:`instant`. Nulls are preserved."""
    # Unlike date_format, to_csv formats a TIMESTAMP_NTZ without converting it through the session time zone.
    formatted = to_csv(
        struct(to_utc_ntz(moment)),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"},
    )
    return when(isnotnull(moment), formatted)
