"""Display text for scores, as a report shows them.

``format_number`` renders the double's exact binary value with two decimals,
comma thousands separators and half-even rounding, and keeps the minus sign
of a negative value that rounds to zero: ``$-2.00``, ``$1,234.50``,
``20.00%``, and 0.125 gives ``0.12``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: str | Column) -> Column:
    """'$' then the amount with two decimals and thousands separators."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def percent_text(c: str | Column) -> Column:
    """The probability times 100 with two decimals, then '%'."""
    return F.concat(F.format_number(_col(c) * F.lit(100.0), 2), F.lit("%"))
