"""Join operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows whose ``col`` is NOT IN ``other.other_col``, with SQL's NULL semantics.

    A single NULL on the right makes NOT IN unknown for every row, so nothing is returned;
    a NULL on the left is never returned.  Written as a left anti join, which the planner
    can run as a shuffled or broadcast hash join depending on size, plus an uncorrelated
    EXISTS over the right side's NULLs.
    """
    values = other.select(F.col(other_col).alias("_v"))
    has_null = values.where(F.col("_v").isNull()).exists()
    kept = df.where(F.col(col).isNotNull()).join(
        values.where(F.col("_v").isNotNull()), F.col(col) == F.col("_v"), "left_anti")
    return kept.where(~has_null)
