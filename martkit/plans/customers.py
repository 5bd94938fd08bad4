"""Customer reports over the current accounts: repaired feedback references and the monthly
history of the health score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.config import as_of_literal
from martkit.functions import scoring as L
from martkit.functions.exact import round_ratio_double
from martkit.functions.scalars import as_of_column, safe_pct

SHORT_ID = 15


def repair_feedback_customers(stg_accounts: DataFrame, stg_feedback: DataFrame) -> DataFrame:
    """Staged feedback with ``account_id``, the account that its customer id stands for, and
    ``match``, how it was found: as it is (``exact``), without surrounding spaces (``trimmed``),
    as the first 15 characters of one account's id only (``short``), or not at all (``none``).

    Ids are resolved once per distinct value and then joined to the rows, so a customer with a
    large share of the feedback costs no more than any other.
    """
    ids = stg_accounts.select("account_id").where("account_id is not null").distinct()
    short = (ids.groupBy(F.substring("account_id", 1, SHORT_ID).alias("value"))
             .agg(F.min("account_id").alias("short_id"), F.count("*").alias("n")).where("n = 1").drop("n"))
    refs = (stg_feedback.select(F.col("customer_id").alias("ref")).where("ref is not null").distinct()
            .withColumn("value", F.trim("ref")))
    found = (
        refs.join(ids.withColumnRenamed("account_id", "exact_id"), F.col("ref") == F.col("exact_id"), "left")
        .join(ids.withColumnRenamed("account_id", "trimmed_id"), F.col("value") == F.col("trimmed_id"), "left")
        .join(short.where(F.length("value") == SHORT_ID), "value", "left")
        .select("ref", F.coalesce("exact_id", "trimmed_id", "short_id").alias("account_id"),
                F.when(F.col("exact_id").isNotNull(), "exact").when(F.col("trimmed_id").isNotNull(), "trimmed")
                .when(F.col("short_id").isNotNull(), "short").alias("match"))
    )
    return (stg_feedback.join(found, F.col("customer_id") == F.col("ref"), "left").drop("ref")
            .withColumn("match", F.coalesce("match", F.lit("none"))))


def _month_number(date: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def customer_health_history(current_accounts: DataFrame, stg_feedback: DataFrame, stg_sessions: DataFrame,
                            first_month: str = "2023-01", as_of=None) -> DataFrame:
    """Health score and tier of every current account at the end of each month, and the tier of
    the month before.

    Feedback and sessions are first reduced to one row per customer and month.  Running totals
    over these and the months to report give every month's figures, without a join.  Months run
    from ``first_month``, or the account's creation if later, to the last that ended by ``as_of``.
    """
    first = _month_number(F.lit(f"{first_month}-01").cast("date"))
    last = _month_number(as_of_column(as_of_literal(as_of))) - 1
    months = (current_accounts.select("account_id", F.greatest(first, _month_number("created_at")).alias("start"))
              .where(F.col("start") <= last)
              .select("account_id", F.explode(F.sequence("start", last)).alias("month_no"), F.lit(True).alias("reported")))
    rated = (stg_feedback.where("customer_id is not null and feedback_date is not null")
             .groupBy(F.col("customer_id").alias("account_id"), _month_number("feedback_date").alias("month_no"))
             .agg(F.count("*").alias("feedback"), F.count("rating").alias("ratings"), F.sum("rating").alias("stars"),
                  F.count_if(F.col("rating") >= 4).alias("positive")))
    seen = (stg_sessions.where("user_id is not null and synced_at is not null")
            .groupBy(F.col("user_id").alias("account_id"), _month_number("synced_at").alias("month_no"))
            .agg(F.count("*").alias("sessions")))
    by_month = Window.partitionBy("account_id").orderBy("month_no")
    totals = {c: F.sum(c).over(by_month) for c in ("feedback", "ratings", "stars", "positive", "sessions")}
    score = L.health_score(round_ratio_double("stars", "ratings", 2), safe_pct("positive", "feedback", 1), "sessions")
    return (
        months.unionByName(rated, allowMissingColumns=True).unionByName(seen, allowMissingColumns=True)
        .withColumns(totals).where("reported")
        .withColumn("customer_health_score", score)
        .withColumn("health_tier", L.health_tier("customer_health_score"))
        .withColumn("previous_tier", F.lag("health_tier").over(by_month))
        .select("account_id", F.format_string("%04d-%02d", F.expr("month_no div 12"), F.expr("month_no % 12 + 1")).alias("month"),
                "customer_health_score", "health_tier", "previous_tier")
    )
