"""Date expressions: calendar parsing, months and day distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date field must be exactly eight ASCII digits (yyyyMMdd).
EIGHT_DIGITS = r"\A[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: str | Column) -> Column:
    """The date named by eight ASCII digits yyyyMMdd, else null.

    The text must name a real Gregorian day: month 13, April 31, February 29
    of a common year and year 0000 (there is no year zero) give null. The
    parsed date is formatted back and compared with the text, so no lenient
    parsing can let a malformed value through.
    """
    text = _col(c)
    parsed = F.try_to_date(text, "yyyyMMdd")
    ok = (
        text.rlike(EIGHT_DIGITS)
        & (F.substring(text, 1, 4) != F.lit("0000"))
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyyMMdd") == text)
    )
    return F.when(ok, parsed)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def months_apart(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months between two month starts."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def days_since_utc_midnight(ts: str | Column, day: str | Column) -> Column:
    """Days (double) from 00:00 UTC of ``day`` to the instant ``ts``.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    return (F.unix_micros(_col(ts)) - F.unix_date(_col(day)).cast("long") * 86_400_000_000) / F.lit(
        86_400_000_000.0
    )
