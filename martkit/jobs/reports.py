"""Entry points of the version, activity and analytical reports, taking
``(spark, source_dir)`` and returning a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs import core
from martkit.jobs.storage import default_root, publish, table_store
from martkit.plans import activity as ACT
from martkit.plans import current as CUR
from martkit.plans import customers as CUST
from martkit.plans import marts as M
from martkit.plans import reports as R
from martkit.plans import staging as STG
from martkit.plans import summaries as SUM
from martkit.sources.reader import read_source
from martkit.sources.schemas import SYNCED_SOURCES


def _synced(spark, source_dir):
    return {name: read_source(spark, source_dir, name) for name in SYNCED_SOURCES}


# Versions of synced records ----------------------------------------------------------------

def accounts_current(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    """Merge newly synced account versions into the current-accounts table keyed by id and
    return the live current accounts."""
    return CUR.stored_accounts_current(spark, read_source(spark, source_dir, "accounts"),
                                       root or default_root(spark, source_dir), as_of)


def accounts_history(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Append new account versions to the history table and return it with validity
    intervals."""
    return CUR.stored_accounts_history(spark, read_source(spark, source_dir, "accounts"),
                                       root or default_root(spark, source_dir))


def issues_current(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    """Merge newly synced ticket versions into the current-issues table keyed by id and
    return the live current tickets, staged."""
    return CUR.stored_issues_current(spark, read_source(spark, source_dir, "issues"),
                                     root or default_root(spark, source_dir), as_of)


def financial_lines_latest_upload(spark: SparkSession, source_dir: str) -> DataFrame:
    return CUR.financial_lines_latest_upload(read_source(spark, source_dir, "financial_lines"))


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return CUR.duplicate_source_keys(_synced(spark, source_dir))


def dedupe_exact_copies(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Store a deduplicated copy of each synced source and report the copies removed."""
    return CUR.write_deduplicated(table_store(spark, source_dir, root), _synced(spark, source_dir))


# Customers ---------------------------------------------------------------------------------

def _c360(spark, source_dir, as_of=None, carry=()):
    return core.customer_360_plan(spark, source_dir, as_of, carry)


def owner_portfolio_health(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.owner_portfolio_health(_c360(spark, source_dir, as_of, carry=("owner_id",)))


def segment_health(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.segment_health(_c360(spark, source_dir, as_of))


def engagement_vs_rating(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.engagement_vs_rating(_c360(spark, source_dir, as_of))


def customer_health_history(spark: SparkSession, source_dir: str, first_month: str = "2023-01", as_of=None) -> DataFrame:
    """Month-by-month health score and tier of every current account."""
    accounts = CUR.accounts_current(read_source(spark, source_dir, "accounts"), as_of, ["account_id", "created_at"])
    return CUST.customer_health_history(accounts, core.staged_feedback(spark, source_dir),
                                        core.staged_sessions(spark, source_dir), first_month, as_of)


def repair_feedback_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account of every feedback row, with padded and shortened ids repaired; the staged
    feedback is stored with it as stg_feedback_repaired."""
    repaired = CUST.repair_feedback_customers(core.staged_accounts(spark, source_dir),
                                              core.staged_feedback(spark, source_dir))
    stored = publish(spark, source_dir, "stg_feedback_repaired", repaired)
    return stored.select("feedback_row_id", "customer_id", "account_id", "match")


def unmatched_customer_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.unmatched_customer_refs(core.staged_accounts(spark, source_dir),
                                     core.staged_feedback(spark, source_dir),
                                     core.staged_sessions(spark, source_dir))


def account_hierarchy_rollup(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    current = STG.stg_accounts(CUR.latest_accounts(read_source(spark, source_dir, "accounts")), as_of)
    c360 = M.customer_360(current, stg_feedback=core.staged_feedback(spark, source_dir),
                          stg_sessions=core.staged_sessions(spark, source_dir), carry=("parent_account_id",))
    return R.account_hierarchy_rollup(c360)


# Sessions ----------------------------------------------------------------------------------

def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return ACT.daily_active_users(read_source(spark, source_dir, "sessions"))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return ACT.approx_daily_active_users(read_source(spark, source_dir, "sessions"))


def approx_heavy_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return ACT.approx_heavy_users(read_source(spark, source_dir, "sessions"))


def session_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return ACT.session_cohort_retention(core.staged_sessions(spark, source_dir))


def top_session_users(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = core.staged_sessions(spark, source_dir)
    return ACT.top_session_users(staged, SUM.user_session_summary(staged))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ACT.late_arrivals(read_source(spark, source_dir, "feedback"), read_source(spark, source_dir, "sessions"))


# Finance -----------------------------------------------------------------------------------

def financial_trend_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.financial_trend_by_file(core.staged_financials(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_revenue_growth(core.staged_financials(spark, source_dir))


def financial_upload_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.financial_upload_reconciliation(read_source(spark, source_dir, "financial_lines"))


# Product -----------------------------------------------------------------------------------

def product_monthly_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_monthly_rating_trend(core.staged_feedback(spark, source_dir))


def negative_comment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.negative_comment_terms(core.staged_feedback(spark, source_dir))


def approx_distinct_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.approx_distinct_reviewers(core.staged_feedback(spark, source_dir))


def feedback_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.feedback_quality_report(read_source(spark, source_dir, "feedback"))


# Engineering -------------------------------------------------------------------------------

def _issues_current_full(spark, source_dir, as_of=None):
    return CUR.issues_current_full(read_source(spark, source_dir, "issues"), as_of)


def priority_mix_by_project(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.priority_mix_by_project(core.staged_issues(spark, source_dir, as_of))


def project_engineering_health(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.project_engineering_health(core.staged_issues(spark, source_dir, as_of))


def overdue_issues_by_assignee(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.overdue_issues_by_assignee(_issues_current_full(spark, source_dir, as_of), as_of)


def issue_backlog_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.issue_backlog_daily(_issues_current_full(spark, source_dir, as_of), as_of)


def assignee_weekly_throughput(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.assignee_weekly_throughput(_issues_current_full(spark, source_dir, as_of))


def issue_duplicate_candidates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.issue_duplicate_candidates(_issues_current_full(spark, source_dir, as_of))


def issue_tree_rollup(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.issue_tree_rollup(_issues_current_full(spark, source_dir, as_of))


def approx_median_days_to_resolve(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.approx_median_days_to_resolve(core.staged_issues(spark, source_dir, as_of))


def approx_resolution_quantiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.approx_resolution_quantiles(_issues_current_full(spark, source_dir, as_of))
