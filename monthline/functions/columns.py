"""Column expressions: number and date parsing, safe ratios and correlation.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "PLAIN_NUMBER", "FOUR_DIGIT_YEAR", "MONTH_PERIOD", "HEADLINE_SERIES",
    "usable", "plain_number", "period_to_date", "month_start", "month_index",
    "finite_or_null", "growth", "pearson", "utc_year", "utc_date", "utc_month_start",
    "struct_max_by", "number_text", "rounded_text",
]

# Patterns end in \z, as $ would also match before a final line break.
# Text accepted as a number: optional minus, digits, optional decimal part.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# Any decimal number as programs print it, with an exponent or blanks around it, such as 4.5E-4.
PRINTED_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# A calendar year written with four digits.
FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"
# Monthly period codes M01 to M12; M13 (annual average) and Q01-Q04 are not months.
MONTH_PERIOD = r"^M(0[1-9]|1[0-2])\z"
# Series id of the headline unemployment rate in the landed responses.
HEADLINE_SERIES = "LFR00000001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c) -> Column:
    """A price is usable when it is neither NULL nor NaN (zero is usable)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def plain_number(c) -> Column:
    """Text to double, only for plain decimal text; anything else is NULL.

    ``try_cast`` alone would accept NaN, inf and suffixed forms such as 1d.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def number_text(c) -> Column:
    """Printed decimal text to a finite double; other text, such as 12d or NaN, is NULL."""
    c = _col(c)
    return F.when(c.rlike(PRINTED_NUMBER), finite_or_null(c.try_cast("double")))


def rounded_text(c, digits: int, signed: bool = False) -> Column:
    """A double as text with ``digits`` decimals (up to 3), rounded by its exact binary value.

    Exact ties go to the even digit, and a negative number that rounds to zero
    keeps its minus: 0.25 gives 0.2 and -0.04 gives -0.0. ``signed`` puts a plus
    before the others.
    """
    c, scale = _col(c), 10 ** digits
    size = F.abs(c)
    # Two halves of the mantissa, whose products with the scale are exact.
    high = size * F.lit(134217729.0) - (size * F.lit(134217729.0) - size)
    below = F.floor(size * F.lit(float(scale)))
    past_tie = (high * F.lit(float(scale)) - (below + F.lit(0.5))) + (size - high) * F.lit(float(scale))
    units = below + F.when((past_tie > 0) | ((past_tie == 0) & (below % 2 == 1)), 1).otherwise(0)
    minus = c.cast("string").startswith("-")
    sign = F.when(minus, F.lit("-")).otherwise(F.lit("+" if signed else ""))
    return F.concat(sign, F.floor(units / scale).cast("string"), F.lit("."),
                    F.lpad((units % scale).cast("string"), digits, "0"))


def period_to_date(year, period) -> Column:
    """Year text and a period code M01..M12 to the first day of that month."""
    year, period = _col(year), _col(period)
    ok = year.rlike(FOUR_DIGIT_YEAR) & period.rlike(MONTH_PERIOD)
    return F.when(ok, F.make_date(year.try_cast("int"), F.substring(period, 2, 2).try_cast("int"), F.lit(1)))


def month_start(c) -> Column:
    """First day of the month of a date (a DATE, unlike date_trunc)."""
    return F.trunc(_col(c), "month")


def month_index(c) -> Column:
    """Months since year 0, so calendar offsets become integer range frames."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def finite_or_null(c) -> Column:
    """NULL instead of NaN or infinity."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def growth(current, previous) -> Column:
    """current / previous - 1; NULL when previous is NULL or zero."""
    return finite_or_null(F.try_divide(_col(current), _col(previous)) - F.lit(1.0))


def pearson(x, y, min_pairs: int = 2) -> Column:
    """Pearson correlation over pairs where both sides are non-null.

    NULL with fewer than ``min_pairs`` pairs or when either side has zero
    variance, instead of the NaN or division error of ``corr``.
    """
    x, y = _col(x), _col(y)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    value = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Merged sums of a constant side can leave a tiny rest, its extremes can't.
    both = x.isNotNull() & y.isNotNull()
    varies = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (x, y)]
    return F.when((F.regr_count(y, x) >= min_pairs) & varies[0] & varies[1], finite_or_null(value))


def utc_date(ts) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of an instant, whatever the session zone."""
    return month_start(utc_date(ts))


def utc_year(ts) -> Column:
    """UTC calendar year of an instant, whatever the session zone."""
    return F.year(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def struct_max_by(values: list[str], order: list[str]) -> Column:
    """``max_by`` of several columns at once, ordered by several columns.

    Ties in ``order`` are broken by the values themselves, so the pick is
    deterministic however rows are split across partitions.
    """
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    return F.max_by(F.struct(*[F.col(c) for c in values]), ordering)
