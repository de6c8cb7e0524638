"""Money and percentage expressions.

Money arrives as doubles holding at most two decimals.  Sums are taken over
``DECIMAL(18,2)`` so they are exact and do not depend on how rows are
partitioned or in which order partial sums are merged; results are returned
as doubles.  Means of money divide the exact sum by the count once, because
Spark's decimal ``avg`` keeps only a few extra places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money amount as an exact two-decimal number."""
    return _col(c).cast(MONEY)


def money_total(c: Column | str) -> Column:
    """Exact sum of money as a decimal; NULL when every value is NULL."""
    return F.sum(money(c))


def money_sum(c: Column | str) -> Column:
    """Exact sum of money returned as a double; NULL when every value is NULL."""
    return money_total(c).cast("double")


def money_mean(c: Column | str) -> Column:
    """Mean of the non-NULL money values: exact sum / count, as a double."""
    v = money(c)
    return F.sum(v).cast("double") / F.count(v)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero divisor."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def pct_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` unrounded; NULL for a NULL or zero ``whole``."""
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def rounded_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``places`` decimals."""
    return F.round(pct_of(part, whole), places)
