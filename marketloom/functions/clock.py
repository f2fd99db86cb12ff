"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_or_now(timestamp: Column | None) -> Column:
    """Return ``timestamp``, or the current timestamp if ``None``. Operators accept one to make output reproducible."""
    return F.current_timestamp() if timestamp is None else timestamp


def from_epoch_micros(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_micros(F.lit(micros))


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def floor_timestamp(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def ceil_timestamp(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, both whole-second timestamps."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1000)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional seconds since the epoch."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, with microseconds and no zone suffix."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    return F.to_csv(
        F.struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string with no zone suffix as UTC, returning null if it is invalid."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")
