"""Exact decimal rounding of ratios.

Reporting figures are rounded half away from zero *on the exact value*.  Spark's decimal
division keeps only a limited number of digits and its ``avg`` keeps four extra ones, so a
quotient that lies just below a rounding boundary can be rounded up by the intermediate
step.  These helpers compute ``round(num / den, scale)`` with integer arithmetic only:
``floor((2 * |num| * 10^scale + |den|) / (2 * |den|))``, with the floor taken as
``(a - pmod(a, b)) / b`` so that the division is exact.  All of it stays inside built-in
expressions and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(30,0)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as ``decimal(38, scale)``.

    ``num`` and ``den`` must hold whole numbers (counts, sums of integers, or money scaled to
    cents).  Returns NULL when either side is NULL or the denominator is 0.
    """
    n = _as_col(num).cast(_WIDE)
    d = _as_col(den).cast(_WIDE)
    two_d = F.abs(d) * F.lit(2)
    a = F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d)
    floor_q = (a - F.pmod(a, two_d)) / two_d
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -floor_q).otherwise(floor_q)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def round_ratio_double(num: Column | str, den: Column | str, scale: int) -> Column:
    """:func:`round_ratio` as a double, the type the reporting tables publish."""
    return round_ratio(num, den, scale).cast("double")
