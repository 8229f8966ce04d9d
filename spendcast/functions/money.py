"""Money expressions.

Amounts arrive as doubles with at most two decimals (or as ``decimal(18,2)``
parsed from text). Summing doubles would make totals depend on partitioning,
so every amount is turned into whole cents (a ``long``) and summed exactly;
only a final total becomes a double again, as the nearest double to the
exact decimal total. Long sums also stay inside generated code, where
wide-decimal sums would fall back to big-number arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(18, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """The amount in whole cents, as ``long``.

    ``x * 100`` of a two-decimal amount lies within a tiny fraction of an
    integer, and ``rint`` returns that integer.
    """
    return F.rint(_col(c).cast("double") * F.lit(100.0)).cast("long")


def exact_sum(c: str | Column) -> Column:
    """Exact sum in cents (null when there are no rows)."""
    return F.sum(cents(c))


def to_amount(total_cents: str | Column) -> Column:
    """A cent total as the nearest double amount."""
    return _col(total_cents).cast("double") / F.lit(100.0)


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")
