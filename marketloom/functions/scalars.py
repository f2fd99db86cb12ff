"""Scalar column expressions for strings, numbers and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
INFINITY = float("inf")


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.when(column(text) != "", column(text))


def normalize_case(text: ColumnOrName) -> Column:
    """Lowercase a string, without trimming, to compare preferences and filters. Empty strings become null."""
    return F.lower(non_empty(text))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < INFINITY, column(number))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a string such as ``2500`` or ``-99.5`` as a double. Words, exponents and whitespace yield null."""
    return finite_or_null(
        F.when(
            column(text).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
            column(text).try_cast("double"),
        )
    )


def size_or_null(collection: ColumnOrName) -> Column:
    """Return the size of an array or map. Null input yields null regardless of the session's ANSI setting."""
    return F.when(column(collection).isNotNull(), F.size(collection))


def deterministic_uuid(namespace: str, key: ColumnOrName) -> Column:
    """Hash ``namespace`` and ``key`` into a UUID-formatted id. Unlike ``uuid()``, it is stable across task retries."""
    digest = F.md5(F.concat(F.lit(f"{namespace}/"), column(key).cast("string")))
    return F.regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
