"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

* Distinct counts use Spark's DataSketches HLL aggregate.  With ``lg_k = 14`` a sketch is
  exact while a group holds fewer than about a thousand values (it keeps the hashed values
  themselves until then) and has a relative standard error near 0.8% beyond.  Sketches
  are mergeable: day sketches are unioned into month sketches without re-reading rows.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary, combined per task).
* Heavy hitters use mergeable Misra-Gries summaries: each Arrow batch is counted exactly,
  then folded into a summary of at most ``k`` counters per task, and the summaries of all
  tasks are added up.  A user's estimate is below its true count by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HLL_LG_K = 14


def distinct_sketch(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_agg(F.col(col) if isinstance(col, str) else col, lg_k)


def sketch_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.col(sketch) if isinstance(sketch, str) else sketch)


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate count of distinct non-NULL values (exact for small groups)."""
    return sketch_estimate(distinct_sketch(col, lg_k))


def union_sketches(sketch: Column | str) -> Column:
    return F.hll_union_agg(F.col(sketch) if isinstance(sketch, str) else sketch, True)


def approx_quantiles(col: Column | str, quantiles: Sequence[float], accuracy: int = 10000) -> Column:
    """An array of approximate quantiles, each an actual value of the column, with rank
    error at most 1/accuracy of the group size."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(quantiles), accuracy)


_MG_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("est", T.LongType())])


def misra_gries(df: DataFrame, col: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``col`` (NULLs ignored): at most ``k`` rows per task
    of (item, est).  Summing ``est`` per item over tasks gives a mergeable estimate that is
    low by at most N / (k + 1).

    The per-task function is self-contained so that it ships to Python workers by value.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        for batch in batches:
            values = batch[col].dropna()
            if not len(values):
                continue
            # Exact counts of the batch, folded into the summary.
            for item, n in values.value_counts(sort=False).items():
                summary[item] = summary.get(item, 0) + int(n)
            if len(summary) > k:
                cut = sorted(summary.values(), reverse=True)[k]
                summary = {item: n - cut for item, n in summary.items() if n - cut > 0}
        yield pd.DataFrame({"item": pd.Series(list(summary.keys()), dtype="object"),
                            "est": pd.Series(list(summary.values()), dtype="int64")})

    return df.select(F.col(col).cast("string").alias(col)).mapInPandas(summarise, _MG_SCHEMA)


def heavy_hitters(df: DataFrame, col: str, report_share: float, error_share: float) -> DataFrame:
    """Items whose share of all rows may reach ``report_share``.

    Returns (item, approx_rows, total_rows).  Every item with a true share of at least
    ``report_share`` is returned; none with a share below ``report_share - 2 * error_share``
    is.  ``approx_rows`` is within ``error_share`` of the total row count of the truth.
    """
    k = int(1.0 / error_share)
    total = df.agg(F.count(F.lit(1)).alias("n"))
    merged = misra_gries(df, col, k).groupBy("item").agg(F.sum("est").alias("low"))
    n = total.select("n").scalar()
    # The summed estimate is low by at most n / (k + 1); adding half of that centres it.
    slack = n / F.lit(k + 1)
    centred = (F.col("low") + F.floor(slack / F.lit(2))).cast("bigint")
    threshold = n * F.lit(report_share - error_share)
    return (merged.where(F.col("low") + slack >= threshold)
            .select("item", centred.alias("approx_rows"), n.alias("total_rows")))
