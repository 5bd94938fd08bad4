"""The five reporting marts.

* :func:`customer_360` -- one row per staged account with a 0-100 health score and tier
* :func:`product_feedback` -- one row per product with its rating profile and label
* :func:`financial_overview` -- totals per report date and file with trends
* :func:`revenue_vs_sentiment` -- monthly finance beside monthly sentiment
* :func:`engineering_health` -- per named assignee against the team mean
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import scalars as S
from martkit.functions import scoring as L
from martkit.functions.exact import round_ratio_double
from martkit.operators.metrics import exact_avg, ratio_of_sums, share_pct
from martkit.operators.windows import global_lag_and_running, growth_pct, sort_ascending
from martkit.plans.summaries import (
    assignee_issue_summary,
    customer_feedback_summary,
    user_session_summary,
)


def customer_360(stg_accounts: DataFrame, feedback_summary: DataFrame | None = None,
                 session_summary: DataFrame | None = None, stg_feedback: DataFrame | None = None,
                 stg_sessions: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged account row, joined to its feedback and session summaries.

    ``carry`` names further account columns to append (e.g. ``owner_id`` for portfolio
    reports).

    Summaries are matched on exact account id; unmatched summaries vanish, and missing
    counts become 0.  The summaries are aggregated before the joins, so the joins never
    fan out; both grow with the customer count, so the planner decides at run time
    whether a side is small enough to broadcast.
    """
    if feedback_summary is None:
        feedback_summary = customer_feedback_summary(stg_feedback)
    if session_summary is None:
        session_summary = user_session_summary(stg_sessions)
    a = stg_accounts.alias("a")
    f = feedback_summary.alias("f")
    s = session_summary.select("user_id", "active_session_count", "has_multiple_sessions").alias("s")
    joined = (a.join(f, F.col("a.account_id") == F.col("f.customer_id"), "left")
              .join(s, F.col("a.account_id") == F.col("s.user_id"), "left"))
    pct = F.coalesce(F.col("f.positive_feedback_pct"), F.lit(0.0))
    sessions = F.coalesce(F.col("s.active_session_count"), F.lit(0).cast("bigint"))
    score = L.health_score(F.col("f.avg_rating"), pct, sessions)
    return joined.select(
        *[F.col(f"a.{c}") for c in (
            "account_id", "account_name", "account_type", "industry", "billing_country",
            "billing_city", "billing_state", "annual_revenue", "number_of_employees",
            "customer_priority", "sla_tier")],
        F.col("a.rating").alias("crm_rating"),
        F.col("a.account_source"), F.col("a.is_active"), F.col("a.account_age_days"),
        F.col("a.created_at").alias("account_created_at"),
        F.col("a.last_activity_date"),
        F.coalesce(F.col("f.total_feedback_count"), F.lit(0).cast("bigint")).alias("total_feedback_count"),
        F.col("f.avg_rating").alias("avg_rating"),
        F.coalesce(F.col("f.positive_feedback_count"), F.lit(0).cast("bigint")).alias("positive_feedback_count"),
        F.coalesce(F.col("f.negative_feedback_count"), F.lit(0).cast("bigint")).alias("negative_feedback_count"),
        pct.alias("positive_feedback_pct"),
        F.col("f.nps_proxy").alias("nps_proxy"),
        F.coalesce(F.col("f.distinct_products_rated"), F.lit(0).cast("bigint")).alias("distinct_products_rated"),
        F.col("f.first_feedback_date").alias("first_feedback_date"),
        F.col("f.last_feedback_date").alias("last_feedback_date"),
        sessions.alias("active_session_count"),
        F.coalesce(F.col("s.has_multiple_sessions"), F.lit(False)).alias("has_multiple_sessions"),
        score.alias("customer_health_score"),
        L.health_tier(score).alias("health_tier"),
        *[F.col(f"a.{c}").alias(c) for c in carry],
    )


def product_feedback(stg_feedback: DataFrame) -> DataFrame:
    """One row per product id as stored (NULL is a group): volume, reviewers, star
    histogram, sentiment shares, comment rate, dates and a sentiment label."""
    r = F.col("rating")
    agg = stg_feedback.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("customer_id").alias("unique_reviewers"),
        exact_avg(r, 2).alias("avg_rating"),
        F.count_if(r == 5).alias("five_star_count"),
        F.count_if(r == 4).alias("four_star_count"),
        F.count_if(r == 3).alias("three_star_count"),
        F.count_if(r == 2).alias("two_star_count"),
        F.count_if(r == 1).alias("one_star_count"),
        F.count_if(r >= 4).alias("positive_count"),
        F.count_if(r == 3).alias("neutral_count"),
        F.count_if(r <= 2).alias("negative_count"),
        share_pct(r >= 4, 1).alias("positive_pct"),
        share_pct(r <= 2, 1).alias("negative_pct"),
        F.count_if(F.col("has_comment")).alias("commented_count"),
        share_pct(F.col("has_comment"), 1).alias("comment_rate_pct"),
        F.min("feedback_date").alias("first_review_date"),
        F.max("feedback_date").alias("last_review_date"),
    )
    return agg.select("*", L.product_sentiment("avg_rating").alias("product_sentiment"))


def overview_periods(stg_financials: DataFrame) -> DataFrame:
    """Totals per (report date, fiscal month, file): the aggregate the overview is built on."""
    return stg_financials.groupBy("report_date", "fiscal_month", "source_file").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("expenses").alias("total_expenses"),
        F.sum("profit").alias("total_profit"),
        ratio_of_sums("profit", "revenue", 2).alias("profit_margin_pct"),
        F.count(F.lit(1)).alias("line_count"),
        F.bool_or("is_profitable").alias("any_profitable_lines"),
    )


def overview_trends(by_period: DataFrame) -> DataFrame:
    """Previous-row comparison, growth and running totals over the per-period totals, taken
    in date order (NULL dates last, then file).  The rows themselves come in no order."""
    trended = global_lag_and_running(
        by_period, "report_date", "source_file",
        lag_cols=["total_revenue", "total_profit"], running_cols=["total_revenue", "total_profit"],
        lag_prefix="_prev_", running_prefix="_cum_")
    prev_rev, prev_profit = F.col("_prev_total_revenue"), F.col("_prev_total_profit")
    return trended.select(
        "report_date", "fiscal_month", "source_file", "total_revenue", "total_expenses",
        "total_profit", "profit_margin_pct", "line_count", "any_profitable_lines",
        prev_rev.alias("prev_period_revenue"),
        prev_profit.alias("prev_period_profit"),
        (F.col("total_revenue") - prev_rev).alias("revenue_delta"),
        growth_pct("total_revenue", prev_rev, 2).alias("revenue_growth_pct"),
        (F.col("total_profit") - prev_profit).alias("profit_delta"),
        F.col("_cum_total_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        F.col("_cum_total_profit").cast("decimal(38,2)").alias("cumulative_profit"),
    )


def financial_overview(stg_financials: DataFrame) -> DataFrame:
    """Totals per (report date, fiscal month, file) with previous-row comparison, growth
    and never-resetting running totals, in date order (NULL dates last, then file).

    The per-period totals feed two branches (the rows and the per-date rollup).  Spark does
    not share their computation, so a caller that runs the plan once may persist
    :func:`overview_periods` and pass it to :func:`overview_trends` instead.
    """
    return sort_ascending(overview_trends(overview_periods(stg_financials)), "report_date", "source_file")


def monthly_finance(overview: DataFrame) -> DataFrame:
    """Overview rows re-aggregated to calendar months (dated rows only).

    The margin is the plain mean of the overview's rounded margins, summed exactly.
    """
    margin = F.col("profit_margin_pct").cast("decimal(20,2)")
    return (overview.where(F.col("fiscal_month").isNotNull())
            .groupBy("fiscal_month").agg(
                F.sum("total_revenue").cast("decimal(38,2)").alias("monthly_revenue"),
                F.sum("total_expenses").cast("decimal(38,2)").alias("monthly_expenses"),
                F.sum("total_profit").cast("decimal(38,2)").alias("monthly_profit"),
                (F.sum(margin).cast("double") / F.count(margin).cast("double")).alias("avg_profit_margin_pct"),
            ))


def monthly_sentiment(stg_feedback: DataFrame) -> DataFrame:
    r = F.col("rating")
    return (stg_feedback.where(F.col("feedback_date").isNotNull())
            .groupBy(S.format_date_yyyymm("feedback_date").alias("fiscal_month")).agg(
                F.count(F.lit(1)).alias("monthly_feedback_count"),
                exact_avg(r, 2).alias("monthly_avg_rating"),
                F.count_if(r >= 4).alias("monthly_positive_count"),
                F.count_if(r <= 2).alias("monthly_negative_count"),
                share_pct(r >= 4, 1).alias("monthly_positive_pct"),
            ))


def revenue_vs_sentiment(overview: DataFrame, stg_feedback: DataFrame) -> DataFrame:
    """Monthly finance beside monthly sentiment, one row per month seen on either side;
    a missing side stays NULL.  Both sides are aggregated to months before the join.
    ``overview`` may also be the result of :func:`overview_periods`, as no trend is read."""
    joined = monthly_finance(overview).join(monthly_sentiment(stg_feedback), "fiscal_month", "full")
    out = joined.select(
        "fiscal_month", "monthly_revenue", "monthly_expenses", "monthly_profit",
        "avg_profit_margin_pct", "monthly_feedback_count", "monthly_avg_rating",
        "monthly_positive_count", "monthly_negative_count", "monthly_positive_pct",
        L.month_signal("monthly_profit", "monthly_avg_rating").alias("month_signal"),
    )
    return sort_ascending(out, "fiscal_month")


def team_comparison(summary: DataFrame, key: str, mean_name: str) -> DataFrame:
    """Add the unrounded mean over all rows of their rounded ``avg_days_to_resolve`` and the
    exact difference to it.

    The input holds one row per team member (or project), which bounds the size of the one
    window that sees every row; the summary is computed once and not re-read.
    Adds ``mean_name`` (double), ``_diff_num``/``_diff_den`` (own minus mean as an exact
    fraction in tenths of days) and ``days_vs_team_avg`` (1 decimal).
    """
    everyone = Window.partitionBy()
    tenths = (F.col("avg_days_to_resolve").cast("decimal(20,1)") * F.lit(10)).cast("decimal(30,0)")
    team_sum = F.sum(tenths).over(everyone)
    team_n = F.count(tenths).over(everyone)
    with_team = summary.select("*", team_sum.alias("_team_tenths"), team_n.alias("_team_n"))
    diff_num = tenths * F.col("_team_n") - F.col("_team_tenths")
    diff_den = F.col("_team_n") * F.lit(10)
    return with_team.select(
        "*",
        F.try_divide(F.col("_team_tenths").cast("double"),
                     (F.col("_team_n") * F.lit(10)).cast("double")).alias(mean_name),
        diff_num.alias("_diff_num"),
        diff_den.alias("_diff_den"),
        round_ratio_double(diff_num, diff_den, 1).alias("days_vs_team_avg"),
    )


def engineering_health(assignee_summary: DataFrame | None = None,
                       stg_issues: DataFrame | None = None) -> DataFrame:
    """Per named assignee: issue metrics against the team mean, speed and performance
    labels, sorted by resolution rate (descending, then assignee).

    The NULL assignee is left out of the output and of the team mean.  Comparisons with
    the team mean are exact.
    """
    if assignee_summary is None:
        assignee_summary = assignee_issue_summary(stg_issues)
    named = assignee_summary.where(F.col("assignee").isNotNull())
    compared = team_comparison(named, "assignee", "team_avg_days_to_resolve")
    sign = F.col("_diff_num")
    out = compared.select(
        "assignee", "total_issues", "open_issues", "resolved_issues", "resolution_rate_pct",
        "highest_priority_count", "high_priority_count", "medium_priority_count",
        "low_priority_count",
        S.safe_pct(F.col("highest_priority_count") + F.col("high_priority_count"),
                   F.col("total_issues"), 1).alias("high_priority_pct"),
        "avg_days_to_resolve", "median_days_to_resolve", "max_days_to_resolve",
        "team_avg_days_to_resolve", "days_vs_team_avg",
        L.speed_vs_team(sign).alias("speed_vs_team"),
        "total_time_spent_hours", "avg_original_estimate_hours",
        "first_issue_created_at", "last_issue_created_at",
        L.performance_tier("resolution_rate_pct", sign).alias("performance_tier"),
    )
    return out.orderBy(F.col("resolution_rate_pct").desc_nulls_last(), F.col("assignee").asc())
