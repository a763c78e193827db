"""SQL expressions for timestamps without a time zone (TIMESTAMP_NTZ).

Spark's built-in `date_format`, `date_trunc` and `unix_seconds` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from datetime import date, datetime

# Sentinel end timestamp for an open-ended validity period.
END_OF_TIME = "TIMESTAMP_NTZ '2099-12-31 00:00:00'"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) DIV {_MICROSECOND})"


def from_micros(micros: str | int) -> str:
    return f"({_EPOCH} + {_MICROSECOND} * {micros})"


def to_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    micros = to_micros(timestamp)
    return f"(({micros} - pmod({micros}, 1000000)) DIV 1000000)"


def from_seconds(seconds: str) -> str:
    return f"({_EPOCH} + INTERVAL '1' SECOND * {seconds})"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return f"left(CAST({timestamp} AS string), 19)"


def day_of(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc({day_of(timestamp)}, 'week')"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def in_month(timestamp: str, month: date) -> str:
    return f"{month_start(timestamp)} = DATE '{month.replace(day=1)}'"
