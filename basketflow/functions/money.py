"""Exact money arithmetic.

Summing doubles gives a result that depends on row order, so totals differ
between runs and partitionings.  Prices carry at most two decimals, so each is
turned into a whole number of cents (BIGINT), summed exactly in 64-bit integer
arithmetic (the fast path of Spark's aggregate), and divided back.  IEEE
division is correctly rounded, so the result equals the nearest double of the
exact decimal total.  Under ANSI mode an overflowing total fails the job rather
than wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_cents(col: Column | str, scale: int = 2) -> Column:
    """A price as a whole number of 10^-scale units (half-up rounding)."""
    return F.round(_col(col) * F.lit(10**scale)).cast("bigint")


def from_cents(col: Column | str, scale: int = 2) -> Column:
    """DOUBLE of a whole number of 10^-scale units."""
    return _col(col).cast("double") / F.lit(float(10**scale))


def exact_sum(col: Column | str, scale: int = 2) -> Column:
    """Order-independent SUM of a price column, returned as DOUBLE; NULL when
    every input is NULL."""
    return from_cents(F.sum(to_cents(col, scale)), scale)
