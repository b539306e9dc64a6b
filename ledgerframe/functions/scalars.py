"""Scalar column helpers.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation.  They exist only where a plain ``pyspark.sql.functions``
call would give a different answer from the ledger's conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
#: A code point that Unicode reserves for internal use, so texts do not hold it.
_NUMBER_MARK = "\ufdd0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str, precision: int = 18, scale: int = 2) -> Column:
    """A typed decimal literal, so arithmetic keeps exact decimal scale."""
    return F.lit(value).cast(T.DecimalType(precision, scale))


def round_half_up(c: str | Column, scale: int, precision: int = 18) -> Column:
    """Round half away from zero and cast to ``decimal(precision, scale)``.

    Spark's ``round`` on decimals already rounds half away from zero; the
    cast fixes the result type (ANSI mode raises on overflow).
    """
    return F.round(col(c), scale).cast(T.DecimalType(precision, scale))


def exact_mean(c: str | Column, scale: int = 6, precision: int = 28) -> Column:
    """Mean of non-NULL values rounded half away from zero to ``scale``.

    ``avg`` on a decimal keeps only four more digits than its input, which
    is too few to round correctly to six; sum over count keeps them all.
    NULL when there are no values.
    """
    n = F.count(col(c))
    return F.when(n > 0, round_half_up(F.sum(col(c)) / n, scale, precision))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    m = F.unix_micros(col(ts))
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    m = F.unix_micros(col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_day_start(ts: str | Column) -> Column:
    """Start of the UTC day holding a timestamp."""
    m = F.unix_micros(col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``'2025-03-31 12:00:00'``."""
    return F.lit(text + "Z").cast("timestamp")


def strict_concat(*parts: str | Column) -> Column:
    """SQL ``a || b``: NULL as soon as any part is NULL."""
    return F.concat(*[col(p) for p in parts])


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return strict_concat(first, F.lit(" "), last)


def completed_years(start: str | Column, as_of: str | Column) -> Column:
    """Whole years from ``start`` to ``as_of`` (dates).

    The year difference, minus one when as_of's month and day fall before
    start's; a 29 February start completes its year on 1 March.
    """
    s, a = col(start), col(as_of)
    before = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(s) * 100 + F.dayofmonth(s))
    return (F.year(a) - F.year(s) - F.when(before, 1).otherwise(0)).cast("int")


def text_or_empty(c: str | Column) -> Column:
    """Value as text with NULL written as the empty string (SQL ``format('%s')``)."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def is_twelve_digits(c: str | Column) -> Column:
    """True when the whole value is exactly 12 ASCII digits (no trailing newline)."""
    return col(c).rlike(r"\A[0-9]{12}\z")


def quoted_numbers(text: str | Column) -> Column:
    """Valid JSON text with every number as a marked string.

    Spark's JSON reader rewrites numbers that it returns as text (5000.00
    becomes 5000.0) but leaves strings alone; ``plain_numbers`` takes the marks off what it returns.
    """
    before = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return F.regexp_replace(col(text), before + "(-?[0-9][-+.0-9eE]*+)", f'$1"{_NUMBER_MARK}$2"')


def plain_numbers(text: str | Column) -> Column:
    """Text read from ``quoted_numbers`` with its numbers as they were written."""
    return F.regexp_replace(col(text), f'"?{_NUMBER_MARK}([-+.0-9eE]++)"?', "$1")


def percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two decimals; NULL where ``whole`` is 0.

    Both are amounts with two decimals.  The division is done on whole
    cents, because a decimal quotient keeps too few digits to round once.
    """
    cents = lambda c: (col(c) * 100).cast(T.DecimalType(33, 0))
    p, w = cents(part), cents(whole)
    quotient = F.call_function("div", F.abs(p) * F.lit(20_000).cast(T.DecimalType(5, 0)) + F.abs(w), F.abs(w) * 2)
    size = (quotient.cast(T.DecimalType(20, 0)) * dec("0.01", 2, 2)).cast(T.DecimalType(28, 2))
    return F.when(w != 0, F.when((p < 0) != (w < 0), -size).otherwise(size))


def exact_product(amount: str | Column, rate: str | Column, precision: int = 18) -> Column:
    """``amount * rate`` rounded once to cents, half away from zero, for a rate of 0 or more.

    The plain product of two wide decimals loses digits before rounding, so
    the whole and the fractional part of the rate are multiplied apart.
    """
    one = F.lit(1).cast(T.DecimalType(1, 0))
    whole = F.floor(col(rate)).cast(T.DecimalType(18, 0))
    return (col(amount) * whole + F.round(col(amount) * (col(rate) % one), 2)).cast(T.DecimalType(precision, 2))


def is_json(text: str | Column) -> Column:
    """True when the whole text is one JSON value; NULL for NULL.

    The parser alone ignores what follows a value, so the text must also
    parse as the only element of an array and as a field of an object.
    """
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), col(text), F.lit(after))).isNotNull()
    return F.when(col(text).isNotNull(), inside("[", "]") & inside('{"w":', "}"))
