"""Column expressions: sentinel nulling, numeric parsing, dates, text forms.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space trimmed before numeric parsing.
_ASCII_SPACE = "[ \\t\\n\\r\\f\\u000B]"
# Optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Optional '-' and digits: the only text read as a whole number.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal: optional sign, digits, optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Dates in the release: dd/mm/yyyy, or yyyy-mm-dd in a few rows.
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Clock times HH:MM, 00-23 and 00-59.
HHMM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"

INTEGRAL_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType))


def null_if_code(c: Column, codes: Sequence[int]) -> Column:
    """``c`` with the given codes replaced by null (null stays null)."""
    return F.when(~c.isin(list(codes)), c)


def finite_or_null(c: Column) -> Column:
    """A double with NaN and +/-infinity turned into null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def trim_ascii(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def numeric_text(c: Column) -> Column:
    """Parse text as a double where it looks like a number, else null.

    The text is trimmed of ASCII white space and must be an optional sign,
    digits with an optional fraction and an optional exponent.  Text such as
    ``09:00``, ``30d`` or ``NaN`` and values that overflow give null.
    """
    t = trim_ascii(c)
    return finite_or_null(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def as_number(c: Column, dtype: T.DataType) -> Column:
    """A column of any type as a double, null when not numeric.

    Text is parsed by ``numeric_text``; NaN is null; an infinite double stays
    infinite, so range and domain checks count it as a violation.
    """
    if isinstance(dtype, T.StringType):
        return numeric_text(c)
    if is_integral(dtype):
        return c.cast("double")
    if is_fractional(dtype):
        x = c.cast("double")
        return F.when(~F.isnan(x), x)
    return F.lit(None).cast("double")


def whole_part(x: Column) -> Column:
    """Truncate a double toward zero; null for values beyond the long range."""
    return F.when(F.abs(x) < F.lit(9.2e18), x.cast("long"))


def parse_release_date(c: Column) -> Column:
    """A calendar date from ``dd/mm/yyyy`` or ``yyyy-mm-dd``; null otherwise."""
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "dd/MM/yyyy")).when(
        c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")
    )


def is_iso_date(c: Column) -> Column:
    return c.rlike(ISO_DATE_PATTERN)


def clock_hour(c: Column) -> Column:
    """Hour 0-23 of an ``HH:MM`` time, null when the text is not a valid time."""
    return F.when(c.rlike(HHMM_PATTERN), F.substring(c, 1, 2).cast("long"))


def sunday_first_weekday(d: Column) -> Column:
    """Weekday of a date, 1 Sunday to 7 Saturday."""
    return F.dayofweek(d).cast("long")


def key_text(c: Column, dtype: T.DataType) -> Column:
    """A key value as text: integers in plain digits, whole doubles without '.0'."""
    if isinstance(dtype, T.StringType):
        return c
    if is_fractional(dtype):
        return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(
            c.cast("string")
        )
    return c.cast("string")


def display_text(c: Column, dtype: T.DataType) -> Column:
    """Text form for reports: strings as stored, integers in plain digits and
    doubles in round-trip decimal with a fractional digit, written without
    exponent (1.0E7 becomes 10000000.0).  ``-0.0`` shows as ``0.0``.  The
    digits are Java's ``Double.toString``: shortest on JDK 19 and later, and
    on older JDKs occasionally one digit longer for values of 16+ digits."""
    if isinstance(dtype, T.StringType):
        return c
    if is_fractional(dtype):
        shortest = (c.cast("double") + F.lit(0.0)).cast("string")
        return F.when(shortest.contains("E"), plain_decimal(shortest)).otherwise(shortest)
    return c.cast("string")


def plain_decimal(scientific: Column) -> Column:
    """Rewrite ``d.dddE±n`` text (as Spark prints large and small doubles)
    without exponent, keeping every digit: 1.0E7 -> 10000000.0,
    5.9604644775390625E-8 -> 0.000000059604644775390625."""
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(scientific, pattern, 1)
    digits = F.concat(F.regexp_extract(scientific, pattern, 2), F.regexp_extract(scientific, pattern, 3))
    point = F.regexp_extract(scientific, pattern, 4).cast("int") + F.lit(1)
    n = F.length(digits)
    body = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                F.substring(digits, point + 1, n))))
    trimmed = F.regexp_replace(F.regexp_replace(body, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    return F.concat(sign, trimmed)


def ratio_half_up(num: Column, den: Column, scale: int = 100, places: int = 2) -> Column:
    """``scale * num / den`` rounded half up to ``places`` decimals, computed in
    whole numbers so that ties round exactly; null when ``den`` is 0."""
    unit = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    a = F.lit(2 * scale * unit) * n + d
    b = F.lit(2) * d
    whole = F.call_function("div", a - F.pmod(a, b), b)
    return F.when(d != 0, whole.cast("double") / F.lit(float(unit)))
