"""Strict parsers for the fields of raw text records. Malformed values become null.

Spark's casts are lenient (``inf`` is a double, ``2019`` a timestamp), so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_FLOAT_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
HEX_FLOAT_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]+(?:\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
)
NUMBER_PATTERN = rf"[\x00-\x20]*[+-]?(?:(?:{DECIMAL_FLOAT_PATTERN}|{HEX_FLOAT_PATTERN})[dDfF]?|NaN|Infinity)[\x00-\x20]*"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"


def _cast_if_matches(field: Column, pattern: str, sql_type: str) -> Column:
    return when(field.rlike(rf"\A{pattern}\z"), field.try_cast(sql_type))


def as_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(field != "", field)


def as_int(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return _cast_if_matches(field, INTEGER_PATTERN, "int")


def as_bigint(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(field, INTEGER_PATTERN, "bigint")


def as_double(field: Column) -> Column:
    """Parse an optionally padded float such as ``1.``, ``1e1``, ``1.5d``, ``0x1p3``, ``NaN`` or ``-Infinity``."""
    return _cast_if_matches(field, NUMBER_PATTERN, "double")


def as_clock_time(field: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` value as a timestamp without time zone."""
    return _cast_if_matches(field, TIMESTAMP_PATTERN, "timestamp_ntz")


def as_epoch_time(field: Column) -> Column:
    """Parse Unix epoch seconds as a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    seconds = _cast_if_matches(field, EPOCH_SECONDS_PATTERN, "bigint")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )
