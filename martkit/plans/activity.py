"""Sign-in activity reports from the session documents: active users per period, cohorts,
the heaviest users and load delays.

The creation second of a session sits in the first 8 hex digits of its object id, so the
event day is known even though the documents carry no sign-in time column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.scalars import format_date_yyyymm, object_id_time, safe_pct
from martkit.operators.sketches import distinct_sketch, heavy_hitters, sketch_estimate, union_sketches
from martkit.sources.schemas import SYNCED_AT


def session_days(sessions: DataFrame) -> DataFrame:
    """(day, session id, user id) for every session document, deleted ones included."""
    return sessions.select(
        F.to_date(object_id_time("_id")).alias("day"), F.col("_id").alias("session_id"), "user_id",
    ).where(F.col("day").isNotNull())


def trailing_distinct_users(pairs: DataFrame, days: DataFrame, width: int, name: str) -> DataFrame:
    """Exact distinct users over each day and the ``width - 1`` days before it.

    A user active on day ``a`` is counted on days ``a .. a + width - 1``.  Taking the user's
    previous active day ``p`` (a window over that user's active days, at most one row per
    calendar day), the days newly covered by ``a`` are ``max(a, p + width) .. a + width - 1``;
    those intervals never overlap for one user, so the count on a day is the number of
    intervals covering it: +1 where an interval starts, -1 after it ends, summed in day
    order over one row per day (every day of ``days`` gets a row).  Nothing is multiplied
    by ``width``.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    prev = F.lag("day").over(w)
    start = F.when(prev.isNull(), F.col("day")).otherwise(F.greatest(F.col("day"), F.date_add(prev, width)))
    spans = pairs.select(start.alias("s"), F.date_add(F.col("day"), width).alias("e"))
    events = (spans.select(F.col("s").alias("day"), F.lit(1).alias("d"))
              .unionByName(spans.select(F.col("e").alias("day"), F.lit(-1).alias("d")))
              .unionByName(days.select("day", F.lit(0).alias("d")))
              .groupBy("day").agg(F.sum("d").alias("d")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select("day", F.sum("d").over(running).cast("bigint").alias(name))


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Exact distinct sessions and users per day, and distinct users over the trailing 7 and
    30 days (see :func:`trailing_distinct_users`)."""
    rows = session_days(sessions)
    daily = rows.groupBy("day").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("dau"),
    )
    pairs = rows.where(F.col("user_id").isNotNull()).select("day", "user_id").distinct()
    days = daily.select("day")
    out = (daily.join(trailing_distinct_users(pairs, days, 7, "wau"), "day", "left")
           .join(trailing_distinct_users(pairs, days, 30, "mau"), "day", "left"))
    return out.select("day", "sessions", "dau",
                      F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau"),
                      F.coalesce("mau", F.lit(0)).cast("bigint").alias("mau"))


def approx_daily_active_users(sessions: DataFrame) -> DataFrame:
    """Approximate distinct users per day and per month from mergeable HLL sketches: one
    sketch per day, unioned into month sketches."""
    rows = session_days(sessions)
    days = rows.groupBy("day").agg(distinct_sketch("user_id").alias("sk"))
    months = days.groupBy(F.trunc("day", "month").alias("day")).agg(union_sketches("sk").alias("sk"))
    return (days.select(F.lit("day").alias("period_type"), F.col("day").alias("period_start"),
                        sketch_estimate("sk").alias("approx_users"))
            .unionByName(months.select(F.lit("month").alias("period_type"), F.col("day").alias("period_start"),
                                       sketch_estimate("sk").alias("approx_users"))))


def approx_heavy_users(sessions: DataFrame, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Users holding at least ``share`` of all session rows, found with mergeable
    Misra-Gries summaries instead of an exact count of every user."""
    hits = heavy_hitters(sessions.select("user_id"), "user_id", share, error)
    return hits.select(
        F.col("item").alias("user_id"), "approx_rows",
        (F.col("approx_rows").cast("double") / F.col("total_rows").cast("double") * F.lit(100.0)).alias("share_pct"),
    )


def session_cohort_retention(stg_sessions: DataFrame) -> DataFrame:
    """Monthly sign-in cohorts (month of a user's first staged row) and how many of each
    cohort are seen in every later month."""
    user_months = (stg_sessions.where(F.col("user_id").isNotNull())
                   .select("user_id", format_date_yyyymm("synced_at").alias("month")).distinct())
    first = user_months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_months.join(first, "user_id")
              .groupBy("cohort_month", F.col("month").alias("activity_month"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    joined = active.join(sizes, "cohort_month")
    start = F.to_date(F.concat(F.col("cohort_month"), F.lit("-01")))
    end = F.to_date(F.concat(F.col("activity_month"), F.lit("-01")))
    return joined.select(
        "cohort_month", "activity_month",
        F.months_between(end, start).cast("int").alias("months_since"),
        "cohort_size", "active_users",
        safe_pct("active_users", "cohort_size", 1).alias("retention_pct"),
    )


def top_session_users(stg_sessions: DataFrame, user_summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most live session rows and their share of all live rows.

    The top-n is a per-task partial top-n merged once (no global sort of all users); the
    total is a scalar subquery over the staged rows.
    """
    total = stg_sessions.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    top = (user_summary.where(F.col("user_id").isNotNull())
           .orderBy(F.col("active_session_count").desc(), F.col("user_id").asc())
           .limit(n))
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("active_session_count").desc(), F.col("user_id").asc()))
        .cast("int").alias("rank"),
        "user_id", "active_session_count",
        safe_pct("active_session_count", total, 2).alias("share_pct"),
    )
    return ranked


def late_arrivals(feedback: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows loaded long after the event they record, per source and event month.

    Feedback events are their day at 00:00 UTC and count as late after 7 days; session
    events are the creation second of the object id and count as late after 72 hours.
    """
    def profile(df: DataFrame, name: str, event, late_hours: int) -> DataFrame:
        lag = F.unix_micros(F.col(SYNCED_AT)) - F.unix_micros(event)
        rows = df.select(format_date_yyyymm(event).alias("event_month"), lag.alias("lag")) \
            .where(F.col("lag").isNotNull())
        return rows.groupBy("event_month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > F.lit(late_hours * 3_600_000_000)).alias("late_rows"),
            F.floor(F.max("lag") / F.lit(3_600_000_000)).cast("bigint").alias("max_lag_hours"),
        ).select(F.lit(name).alias("source_name"), "*")

    fb = profile(feedback, "feedback", F.col("feedback_date").cast("timestamp"), 7 * 24)
    ss = profile(sessions, "sessions", object_id_time("_id"), 72)
    return fb.unionByName(ss)

