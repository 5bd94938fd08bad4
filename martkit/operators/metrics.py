"""Aggregate expressions for grouped summaries.

All of them are Spark built-in aggregates, so they split into a partial (map-side) and a
final aggregation: a hot key is combined inside each task before the shuffle, and the
shuffle carries one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.exact import round_ratio_double


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_distinct(col: Column | str) -> Column:
    """Exact distinct non-NULL values."""
    return F.count_distinct(_c(col))


def exact_avg(col: Column | str, scale: int, unit_scale: int = 0) -> Column:
    """Mean of non-NULL values rounded half away from zero on the exact value.

    ``unit_scale`` is the number of decimals of the inputs (0 for integers, 2 for values
    such as hours with 2 decimals).  The units are summed as 64-bit integers, which is much
    faster than summing decimals.  NULL when there are no values.
    """
    c = _c(col)
    scaled = c.cast(f"decimal(20,{unit_scale})") * F.lit(10 ** unit_scale) if unit_scale else c
    units = F.sum(scaled.cast("bigint"))
    return round_ratio_double(units, F.count(c) * F.lit(10 ** unit_scale), scale)


def share_pct(predicate: Column, scale: int = 1) -> Column:
    """Matching rows / all rows x 100, with the quotient in double precision."""
    return F.round(F.try_divide(F.count_if(predicate).cast("double"),
                                F.count(F.lit(1)).cast("double")) * F.lit(100.0), scale)


def net_score(positive: Column, negative: Column, scale: int = 1) -> Column:
    """(positive rows - negative rows) / all rows x 100, rounded once."""
    diff = (F.count_if(positive) - F.count_if(negative)).cast("double")
    return F.round(F.try_divide(diff, F.count(F.lit(1)).cast("double")) * F.lit(100.0), scale)


def ratio_of_sums(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """Sum(num) / Sum(den) x 100 rounded exactly; NULL when the denominator sums to 0.

    Both sides are money with 2 decimals, so the sums are scaled to cents first.
    """
    n = F.sum(_c(num)) * F.lit(100)
    d = F.sum(_c(den)) * F.lit(100)
    return round_ratio_double(n * F.lit(100), d, scale)
