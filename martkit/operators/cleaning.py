"""Row-wise cleaning: typed NULLs and delete filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def typed_null(dtype: T.DataType | str) -> Column:
    return F.lit(None).cast(dtype)


def not_flagged(flag: Column | str) -> Column:
    """True unless the flag is true; NULL keeps the row.

    Written null-safe (``NOT (flag <=> true)``) so that the filter is pushed to the scan,
    which a ``coalesce(flag, false)`` test would not be.
    """
    return ~_c(flag).eqNullSafe(True)


def drop_soft_deleted(df: DataFrame, flag: str = "_loader_deleted") -> DataFrame:
    return df.where(not_flagged(flag))


def drop_deleted(df: DataFrame, *flags: str) -> DataFrame:
    """Drop rows where any of the given hard or soft delete flags is true."""
    cond = None
    for flag in flags:
        cond = not_flagged(flag) if cond is None else cond & not_flagged(flag)
    return df if cond is None else df.where(cond)
