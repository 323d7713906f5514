"""Parse and format date and timestamp strings. Arguments are column names or SQL expressions.

Spark's casts also accept `2026`, `10:30` and time zone names, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601 = (
    rf"^{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_DATE_TIME = rf"^{_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 date or date-time as a timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    with_seconds = (
        f"if(substr({text}, 17, 1) IN (':', ''), {text}, overlay({text}, ':00', 17, 0))"
    )
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_ISO_8601}' THEN try_cast({with_seconds} AS timestamp) END"
    )


def parse_date_prefix(text: str) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date. Invalid dates yield null."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'^{_DATE}' THEN try_cast(substr({text}, 1, 10) AS date) END"
    )


def is_date_time(text: str) -> str:
    """Return SQL that checks for a full date-time with a `T` separator and seconds. The offset is optional."""
    return f"({text} RLIKE r'{_DATE_TIME}' AND try_cast(substr({text}, 1, 10) AS date) IS NOT NULL)"


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as an ISO 8601 string with microseconds and an offset, which sorts chronologically."""
    return F.date_format(F.expr(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}")


def month_key(timestamp: str) -> Column:
    """Return the month of a date or timestamp as a YYYYMM integer, such as 202603."""
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")
