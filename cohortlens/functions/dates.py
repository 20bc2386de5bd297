"""Date arithmetic used by the cohort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anniversary(start: Column | str, k: Column) -> Column:
    """The ``k``-th calendar anniversary of ``start``; 29 February rolls to 1 March."""
    s = _col(start)
    first_of_month = F.make_date(F.year(s) + k, F.month(s), F.lit(1))
    return F.date_add(first_of_month, F.dayofmonth(s) - 1)


def calendar_years(start: Column | str, end: Column | str) -> Column:
    """Length from ``start`` to ``end`` in calendar years.

    Whole anniversaries are counted, and the part-year is the days since the last
    anniversary over the days of that anniversary year (365 or 366). NULL when
    either date is NULL.
    """
    s, e = _col(start), _col(end)
    guess = F.year(e) - F.year(s)
    n = F.when(anniversary(s, guess) > e, guess - 1).otherwise(guess)
    last = anniversary(s, n)
    nxt = anniversary(s, n + 1)
    return n + F.datediff(e, last) / F.datediff(nxt, last)


def followup_years(start: Column | str, end: Column | str, digits: int = 1) -> Column:
    """Calendar years from ``start`` to ``end`` rounded to ``digits`` decimals."""
    return F.round(calendar_years(start, end), digits)


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed fractional weeks from ``earlier`` to ``later`` (whole days / 7)."""
    return F.datediff(_col(later), _col(earlier)) / F.lit(7.0)
