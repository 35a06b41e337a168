"""Canonical text of trip-key parts and the 32-hex surrogate trip id built from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_SENTINEL = "_null_"
KEY_SEPARATOR = "-"


def integer_text(c: Column) -> Column:
    """Plain digits with a leading '-' when negative."""
    return c.cast("bigint").cast("string")


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' of a wall-clock timestamp, independent of the session zone."""
    # A wall-clock timestamp prints as 'YYYY-MM-DD HH:MM:SS' plus '.f' to '.ffffff' when
    # it has a fraction (trailing zeros dropped): pad the fraction back to six digits.
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def amount_text(c: Column) -> Column:
    """Fixed point with exactly six decimals, rounded half away from zero."""
    as_decimal = c.try_cast("decimal(38,6)").cast("string")
    return F.when(c.isNotNull(), F.coalesce(as_decimal, F.format_string("%.6f", c)))


def key_text(parts: list[tuple[Column, str]]) -> Column:
    """Join the rendered parts with '-'; a NULL part is written as the sentinel.

    Each part is (column, kind) with kind one of 'integer', 'timestamp', 'amount'.
    """
    render = {"integer": integer_text, "timestamp": timestamp_text, "amount": amount_text}
    texts = [F.coalesce(render[kind](c), F.lit(NULL_SENTINEL)) for c, kind in parts]
    return F.concat_ws(KEY_SEPARATOR, *texts)


TRIP_KEY_KINDS = [
    ("vendor_id", "integer"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("pickup_location_id", "integer"),
    ("dropoff_location_id", "integer"),
    ("total_amount", "amount"),
]


def trip_key_text() -> Column:
    """Key text of a staged trip row."""
    return key_text([(F.col(name), kind) for name, kind in TRIP_KEY_KINDS])


def surrogate_key(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the key text."""
    return F.md5(text)


def trip_id() -> Column:
    """The stable trip id of a staged, enriched or fact row."""
    return surrogate_key(trip_key_text())
