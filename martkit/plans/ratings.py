"""Patterns in product ratings over time: when they shift, and in which order customers rate products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.config import ensure_checkpoint_dir


def best_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> list[int]:
    """The first day of each period in the best cut of a series of days, given the number, sum and sum of squares
    of each day's ratings.

    The best cut has the least sum of squared distances from the period means, plus ``2 * variance * ln(days)`` for
    each period; of equal cuts, the one with fewer periods.  For each day, the best cut that ends there is built
    from those of all earlier days."""
    days, n = len(counts), counts.sum()
    # Ratings are taken from a whole number near their mean, which keeps the sums small and exact.
    middle = math.floor(sums.sum() / n + 0.5)
    squares, sums = squares - 2 * middle * sums + middle * middle * counts, sums - middle * counts
    n, s, q = (np.append(0, np.cumsum(v)).astype(float) for v in (counts, sums, squares))
    variance = max(q[-1] / n[-1] - (s[-1] / n[-1]) ** 2, 0.0)
    penalty, slack = 2 * variance * math.log(days), 1e-10 * (1 + q[-1])
    total, periods, first = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        part = s[end] - s[:end]
        costs = total[:end] + q[end] - q[:end] - part * part / (n[end] - n[:end]) + penalty
        least = np.flatnonzero(costs <= costs.min() + slack)
        start = least[np.argmin(periods[least])]
        total[end], periods[end], first[end] = costs[start], periods[start] + 1, start
    starts, end = [], days
    while end:
        end = int(first[end])
        starts.append(end)
    return starts[::-1]


def rating_change_points(feedback: DataFrame) -> DataFrame:
    """Per product, the periods between shifts of its ratings, with their mean; each start but the first is the date of a shift.

    Ratings are summed up per product and date first, so that what a task holds of a product grows with its days
    and not with its ratings."""
    rating = F.col("rating").cast("long")
    days = (feedback.where("product_id is not null and rating is not null and feedback_date is not null")
            .groupBy("product_id", "feedback_date")
            .agg(F.count("*").alias("n"), F.sum(rating).alias("sum"), F.sum(rating * rating).alias("squares")))

    def cut(table):
        table = table.sort_by("feedback_date")
        n, total, squares = (table.column(c).to_numpy() for c in ("n", "sum", "squares"))
        starts = np.array(best_periods(n, total, squares))
        ends = np.append(starts[1:], len(n)) - 1
        ratings, dates = np.add.reduceat(n, starts), table.column("feedback_date")
        return pa.table([table.column("product_id").take(pa.array(starts)), dates.take(pa.array(starts)), dates.take(pa.array(ends)),
                         pa.array(ratings), pa.array(np.add.reduceat(total, starts) / ratings)],
                        names=["product_id", "period_start", "period_end", "ratings", "avg_rating"])

    return days.groupBy("product_id").applyInArrow(
        cut, "product_id string, period_start date, period_end date, ratings long, avg_rating double")


def product_rating_sequences(feedback: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of all customers, and at least two, rated in this
    order on rising dates, with any other ratings in between.

    Sequences grow by one product at a time.  For each customer who follows one, only the earliest date on which
    they complete it is kept, as what comes after it is all that can extend it.  A sequence that too few follow is not
    extended, since no longer one can have more followers.
    """
    ensure_checkpoint_dir(feedback.sparkSession)
    rated = (feedback.where("customer_id is not null and product_id is not null and feedback_date is not null")
             .select("customer_id", "product_id", "feedback_date").distinct().checkpoint())
    everyone = rated.select("customer_id").distinct().count()

    def frequent(followed: DataFrame) -> DataFrame:
        # A customer has one row for each sequence.
        counts = followed.groupBy("sequence").agg(F.count("*").alias("customers"))
        return counts.where((F.col("customers") >= 2) & (F.col("customers") / F.lit(max(everyone, 1)) >= min_share))

    followed = (rated.groupBy("customer_id", F.array("product_id").alias("sequence"))
                .agg(F.min("feedback_date").alias("done")))
    singles = frequent(followed).checkpoint()
    rated = rated.join(singles.select(F.col("sequence")[0].alias("product_id")), "product_id", "left_semi").checkpoint()
    followed, found = followed.join(singles, "sequence", "left_semi").checkpoint(), singles.where("false")
    while not followed.isEmpty():
        longer = (followed.join(rated, "customer_id").where("feedback_date > done")
                  .groupBy("customer_id", F.concat("sequence", F.array("product_id")).alias("sequence"))
                  .agg(F.min("feedback_date").alias("done"))).checkpoint()
        counts = frequent(longer).checkpoint()
        found = found.unionAll(counts)
        followed = longer.join(counts, "sequence", "left_semi").checkpoint()
    return found.select(F.array_join("sequence", " > ").alias("products"), F.size("sequence").alias("steps"), "customers",
                        (F.col("customers") / F.lit(max(everyone, 1))).alias("share"))
