"""Typed values from page text and clean-up of stored numbers.

All parsers are total: text that does not parse gives a typed zero (or NULL where the
caller asks for it) instead of raising, because ANSI mode would otherwise fail a whole
job on one malformed cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)$"
INTEGER = r"^[+-]?\d+$"
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def to_double(text: Column, default: float | None = 0.0) -> Column:
    """'.512' -> 0.512, '30.6' -> 30.6; anything else (empty, 'NaN', words) -> default."""
    v = F.when(text.rlike(DECIMAL), text.try_cast(T.DoubleType()))
    return v if default is None else F.coalesce(v, F.lit(float(default)))


def to_long(text: Column, default: int | None = 0) -> Column:
    v = F.when(text.rlike(INTEGER), text.try_cast(T.LongType()))
    return v if default is None else F.coalesce(v, F.lit(int(default)).cast("long"))


def height_feet_inches(text: Column) -> Column:
    """'6-7' -> 6.7 and '6-10' -> 6.1: feet and inches read as one decimal number."""
    t = F.trim(text)
    ok = t.rlike(r"^\d+-\d+$")
    return F.coalesce(F.when(ok, F.replace(t, F.lit("-"), F.lit(".")).try_cast("double")),
                      F.lit(0.0))


def height_inches(text: Column) -> Column:
    """'6-7' -> 79: the same height as a length in inches."""
    t = F.trim(text)
    ok = t.rlike(r"^\d+-\d+$")
    feet = F.split_part(t, F.lit("-"), F.lit(1)).try_cast("int")
    inch = F.split_part(t, F.lit("-"), F.lit(2)).try_cast("int")
    return F.coalesce(F.when(ok, feet * 12 + inch), F.lit(0))


def experience(text: Column) -> Column:
    """'R' (rookie) -> 0.5, otherwise the number of seasons; unparseable -> 0."""
    t = F.trim(text)
    return F.when(t == "R", F.lit(0.5)).otherwise(to_double(t))


def digits(text: Column) -> Column:
    """The number that a text's digits form; NULL without digits."""
    return F.nullif(F.regexp_replace(text, r"[^0-9]", ""), F.lit("")).try_cast("long")


def money(text: Column) -> Column:
    """'$1,234,567' -> 1234567; empty or absent -> 0."""
    return F.coalesce(digits(text), F.lit(0).cast("long"))


def birth_year(csk: Column) -> Column:
    """First four digits of a `YYYYMMDD` sort key; 0 when it has none."""
    return to_long(F.regexp_extract(csk, r"^\s*(\d{4})", 1))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def zero_if_not_finite(c: Column, data_type: T.DataType) -> Column:
    """NULL, NaN and +/-Infinity -> 0 of the column's type; other values unchanged."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(is_finite(c), c).otherwise(F.lit(0.0).cast(data_type))
    return F.coalesce(c, F.lit(0).cast(data_type))


def int32_or_null(c: Column) -> Column:
    """A 64-bit value as a 32-bit integer, or NULL when it does not fit."""
    return F.when(c.between(INT32_MIN, INT32_MAX), c.cast("int"))


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Stored value as text: 'NULL', 'NaN', 'Infinity', '-Infinity' or the number."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (F.when(c.isNull(), F.lit("NULL"))
                .when(F.isnan(c), F.lit("NaN"))
                .when(c == float("inf"), F.lit("Infinity"))
                .when(c == float("-inf"), F.lit("-Infinity"))
                .otherwise(c.cast("string")))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(c.cast("string"))
