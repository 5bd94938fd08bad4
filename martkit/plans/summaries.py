"""Per-entity summaries of the staged tables: per customer, per user, per assignee.

They are kept lazy (never stored) and fold into the plans of the marts that read them.
Each is one ``groupBy().agg()`` of built-in aggregates, so a key that holds a large share
of the rows is pre-combined inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.exact import round_ratio_double
from martkit.operators.metrics import count_distinct, exact_avg, net_score, share_pct


def customer_feedback_summary(stg_feedback: DataFrame) -> DataFrame:
    """One row per customer id as stored (NULL is a group).

    A NULL rating counts in the total and in the percentage denominators, but not in the
    mean or in any sentiment count.
    """
    r = F.col("rating")
    positive, neutral, negative = r >= 4, r == 3, r <= 2
    return stg_feedback.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_feedback_count"),
        exact_avg(r, 2).alias("avg_rating"),
        F.count_if(positive).alias("positive_feedback_count"),
        F.count_if(neutral).alias("neutral_feedback_count"),
        F.count_if(negative).alias("negative_feedback_count"),
        share_pct(positive, 1).alias("positive_feedback_pct"),
        F.count_if(F.col("has_comment")).alias("commented_feedback_count"),
        F.min("feedback_date").alias("first_feedback_date"),
        F.max("feedback_date").alias("last_feedback_date"),
        count_distinct("product_id").alias("distinct_products_rated"),
        net_score(positive, negative, 1).alias("nps_proxy"),
    )


def user_session_summary(stg_sessions: DataFrame) -> DataFrame:
    """One row per user id as stored (NULL is a group).  First and last seen are load
    times of the session documents, not sign-in times."""
    return (stg_sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_session_count"),
        F.min("synced_at").alias("first_seen_at"),
        F.max("synced_at").alias("last_seen_at"),
    ).select(
        "user_id", "active_session_count",
        (F.col("active_session_count") > 1).alias("has_multiple_sessions"),
        "first_seen_at", "last_seen_at",
    ))


def assignee_issue_summary(stg_issues: DataFrame) -> DataFrame:
    """One row per assignee as stored (NULL is a group).

    Day statistics cover resolved issues only, so the summary does not depend on the clock.
    Hours are the staged 2-decimal values; a missing estimate counts as 0.
    """
    p = F.col("priority_id")
    resolved = F.col("is_resolved")
    days_resolved = F.when(resolved, F.col("days_to_resolve"))
    agg = stg_issues.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(resolved).alias("resolved_issues"),
        F.count_if(~resolved).alias("open_issues"),
        F.count_if(p == 1).alias("highest_priority_count"),
        F.count_if(p == 2).alias("high_priority_count"),
        F.count_if(p == 3).alias("medium_priority_count"),
        F.count_if(p.isin(4, 5)).alias("low_priority_count"),
        exact_avg(days_resolved, 1).alias("avg_days_to_resolve"),
        F.median(days_resolved).alias("_median_days"),
        F.max(days_resolved).alias("max_days_to_resolve"),
        F.sum("time_spent_hours").alias("_hours_spent"),
        exact_avg(F.col("original_estimate_hours"), 1, unit_scale=2).alias("avg_original_estimate_hours"),
        F.min("created_at").alias("first_issue_created_at"),
        F.max("created_at").alias("last_issue_created_at"),
        share_pct(resolved, 1).alias("resolution_rate_pct"),
    )
    return agg.select(
        "assignee", "total_issues", "resolved_issues", "open_issues",
        "highest_priority_count", "high_priority_count", "medium_priority_count",
        "low_priority_count", "avg_days_to_resolve",
        # The median of whole days is a whole or half number: rounding it is exact.
        F.round(F.col("_median_days"), 1).alias("median_days_to_resolve"),
        F.col("max_days_to_resolve").cast("int").alias("max_days_to_resolve"),
        round_ratio_double(F.col("_hours_spent") * F.lit(100), F.lit(100), 1).alias("total_time_spent_hours"),
        "avg_original_estimate_hours", "first_issue_created_at", "last_issue_created_at",
        "resolution_rate_pct",
    )
