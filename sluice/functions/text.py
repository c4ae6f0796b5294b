"""Strict token parsers built from native Column expressions.

Spark's casts are lenient (they trim, accept ``1.5f`` or non-ASCII digits in places),
so every cast here sits behind a regular expression that states the accepted text.
Patterns end with ``\\z`` because ``$`` also matches before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits only.
INTEGER = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional fraction, optional exponent.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Plain decimal without exponent, as written in CSV exports ('3.', '.5' and '-2.0').
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Decimal number, or NaN / Infinity with an optional sign.
FLOAT_TEXT = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
# RFC 3339 instant: date, time, optional fraction, then Z or a numeric offset.
RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
# ISO instant in UTC only, with the final Z.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def _guarded(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_long(text: Column) -> Column:
    """64-bit integer token, or null (out of range included)."""
    return _guarded(text, INTEGER, "bigint")


def parse_int(text: Column) -> Column:
    """32-bit integer token, or null."""
    return _guarded(text, INTEGER, "int")


def parse_finite_double(text: Column) -> Column:
    """Finite decimal number with optional exponent, or null (overflow to infinity is null)."""
    value = _guarded(text, DECIMAL, "double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_plain_double(text: Column) -> Column:
    """Decimal number without exponent, or null."""
    return _guarded(text, PLAIN_DECIMAL, "double")


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 instant converted to a UTC timestamp; impossible dates give null.

    Offsets up to 23:59 either way are taken off here, as casts stop at 18:00.
    """
    local = F.concat(F.left(text, F.length(text) - F.lit(6)), F.lit("Z")).try_cast("timestamp")
    sign = F.when(F.substr(text, F.lit(-6), F.lit(1)) == "-", -1).otherwise(1)
    minutes = F.substr(text, F.lit(-5), F.lit(2)).try_cast("int") * 60 + F.right(text, F.lit(2)).try_cast("int")
    shifted = F.timestamp_micros(F.unix_micros(local) - sign * minutes * F.lit(60_000_000).cast("bigint"))
    return F.when(text.rlike(ISO_UTC), text.try_cast("timestamp")).when(text.rlike(RFC3339), shifted)


def parse_iso_utc(text: Column) -> Column:
    """ISO instant with a final Z; impossible dates give null."""
    return _guarded(text, ISO_UTC, "timestamp")


def token_count(tokens: Column) -> Column:
    """Number of tokens of a split, 0 for a null line."""
    return F.coalesce(F.size(tokens), F.lit(0))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("bigint") * micros)


def time_chunk(ts: Column, seconds: int) -> Column:
    """Number of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def int_chunk(value: Column, width: int) -> Column:
    """Number of the block of ``width`` consecutive integers that holds ``value``."""
    return F.floor(value / F.lit(width)).cast("bigint")


def select_once(df, columns: list) -> "DataFrame":
    """Select ``columns`` so that each is computed once per row.

    A filter on a derived column is normally pushed below the projection and inlines
    the column's whole expression, so parsers full of regular expressions are
    evaluated twice and generate oversized code. Emitting the row through a
    one-element ``inline`` keeps later filters above the projection.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


# Stands for a missing time in a column of microseconds; no timestamp is that early.
NO_TIME = -(1 << 63)


def time_to_micros(ts: Column) -> Column:
    """A time as whole microseconds for Python code, which cannot hold every timestamp."""
    return F.coalesce(F.unix_micros(ts), F.lit(NO_TIME))


def micros_to_time(micros: Column) -> Column:
    """The time that ``time_to_micros`` turned into a number."""
    return F.timestamp_micros(F.nullif(micros, F.lit(NO_TIME)))
