"""Shared column expressions: keys, money, means and percentages.

All are native Spark expressions, so they stay inside whole-stage codegen.
Spark's ``round`` rounds half away from zero (the ledger's rule for money);
``bround`` rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_key(c="market_location") -> Column:
    """Series key of a market: trimmed and lower-cased, so case or spacing never splits it."""
    return F.lower(F.trim(col(c)))


def revenue(q="quantity_kg", p="price_per_kg") -> Column:
    """Revenue of one sale, rounded to cents per row before any sum."""
    return F.round(col(q) * col(p), 2)


def mean_of(total: Column, count: Column) -> Column:
    """Double mean from a decimal sum and a count; null when the count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """100 x (current - previous) / previous; null when previous is null or 0."""
    return F.when(previous != 0, (current - previous).cast("double") * 100.0
                  / previous.cast("double"))


def thousands(c: Column, digits: int = 0) -> Column:
    """Round half away from zero, then group thousands with ','."""
    return F.format_number(F.round(c, digits), digits)


def month_start(c="sale_date") -> Column:
    return F.trunc(col(c), "month")
