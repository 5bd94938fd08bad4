"""Ordered comparisons: previous row, growth and running totals; output sorts.

The reporting order is "date ascending, NULL dates last", with a tie-break column so that
the previous row is always determined.  A window with no partition would pull every row
into one task; :func:`global_lag_and_running` instead keeps the row-level work partitioned
by date and only orders the per-date rollup, whose size is bounded by the number of
calendar days, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.exact import round_ratio_double


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def growth_pct(current: Column | str, previous: Column | str, scale: int = 2,
               money_scale: int = 2) -> Column:
    """(current - previous) / previous x 100, rounded exactly; NULL if previous is 0 or NULL.

    A negative base flips the sign, as plain division does.  Money is scaled to whole
    cents so that the ratio is rounded on its exact value.
    """
    unit = F.lit(10 ** money_scale)
    cur, prev = _c(current) * unit, _c(previous) * unit
    return round_ratio_double((cur - prev) * F.lit(100), prev, scale)


def sort_ascending(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def sort_descending(df: DataFrame, col: str, *tiebreak: str) -> DataFrame:
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])


def global_lag_and_running(df: DataFrame, date_col: str, tie_col: str,
                           lag_cols: Sequence[str], running_cols: Sequence[str],
                           lag_prefix: str = "prev_", running_prefix: str = "cumulative_") -> DataFrame:
    """Previous-row values and date-level running totals over the global order
    (``date_col`` ascending, NULLs last; then ``tie_col`` ascending, NULLs last).

    ``df`` must hold one row per (date, tie) pair.  Per row it adds ``<lag_prefix><col>``,
    the value on the previous row of that order (NULL on the very first row), and
    ``<running_prefix><col>``, the sum over every row whose date is at or before the row's
    date; rows of one date share a total and NULL-date rows carry the grand total.

    Plan: the row-level lag, the date's last values and the date's sums are one window
    partitioned by date; its first row per date forms a rollup with one row per distinct
    date, the only part put in date order as a whole, which is joined back on the date.
    """
    date, tie = F.col(date_col), F.col(tie_col)
    within = Window.partitionBy(date_col).orderBy(tie.asc_nulls_last())
    whole_date = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = df.select(
        "*",
        F.row_number().over(within).alias("_pos"),
        *[F.lag(F.col(c)).over(within).alias(f"_lag_{c}") for c in lag_cols],
        # Values of the date's last row (NULL ties sort last) and the date's sums.
        *[F.last(F.col(c)).over(whole_date).alias(f"_last_{c}") for c in lag_cols],
        *[F.sum(F.col(c)).over(whole_date).alias(f"_sum_{c}") for c in running_cols],
    )

    # Per-date rollup (one row per distinct date), taken from the same windowed rows so that
    # both branches share one exchange; only this rollup is put in global date order.
    order = Window.orderBy(date.asc_nulls_last())
    cumulative = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_date = rows.where(F.col("_pos") == 1).select(
        F.col(date_col).alias("_d"),
        *[F.lag(f"_last_{c}").over(order).alias(f"_prev_{c}") for c in lag_cols],
        *[F.sum(f"_sum_{c}").over(cumulative).alias(f"_cum_{c}") for c in running_cols],
    )

    joined = rows.join(per_date, date.eqNullSafe(F.col("_d")), "left")
    first_of_date = F.col("_pos") == 1
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first_of_date, F.col(f"_prev_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{lag_prefix}{c}")
          for c in lag_cols],
        *[F.col(f"_cum_{c}").alias(f"{running_prefix}{c}") for c in running_cols],
    )
    return out
