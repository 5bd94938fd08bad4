"""Entry points for the staging jobs, summaries, marts and declared checks.

Each function takes a Spark session and the folder that holds the landed sources
(``<source_dir>/<name>.parquet``) and returns a lazy DataFrame.  Marts are built from the
staged DataFrames; the summaries fold into the same plan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.jobs.storage import publish, publish_checks
from martkit.operators.windows import sort_ascending, sort_descending
from martkit.plans import builds as B
from martkit.plans import checks as Q
from martkit.plans import marts as M
from martkit.plans import staging as STG
from martkit.plans import summaries as SUM
from martkit.sources.reader import read_source, source_path
from martkit.sources.schemas import SOURCES, SYNCED_SOURCES


# Lazy plans ----------------------------------------------------------------------------
# Building blocks for the other jobs: nothing is stored and nothing runs until an action.

def staged_accounts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return STG.stg_accounts(read_source(spark, source_dir, "accounts"), as_of)


def staged_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return STG.stg_feedback(read_source(spark, source_dir, "feedback"))


def staged_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return STG.stg_sessions(read_source(spark, source_dir, "sessions"))


def staged_issues(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return STG.stg_issues(read_source(spark, source_dir, "issues"), as_of)


def staged_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    return STG.stg_financials(read_source(spark, source_dir, "financial_lines"))


def customer_360_plan(spark: SparkSession, source_dir: str, as_of=None, carry=()) -> DataFrame:
    return M.customer_360(staged_accounts(spark, source_dir, as_of),
                          stg_feedback=staged_feedback(spark, source_dir),
                          stg_sessions=staged_sessions(spark, source_dir), carry=carry)


def product_feedback_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.product_feedback(staged_feedback(spark, source_dir))


def financial_overview_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.financial_overview(staged_financials(spark, source_dir))


def engineering_health_plan(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return M.engineering_health(stg_issues=staged_issues(spark, source_dir, as_of))


# Staging jobs: each replaces its staged table in full and returns the stored table ------

def stage_accounts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Live CRM accounts, renamed, padded and aged at the clock; stored as stg_accounts."""
    return publish(spark, source_dir, "stg_accounts", staged_accounts(spark, source_dir, as_of), as_of)


def stage_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live feedback with rating category and cleaned comment; stored as stg_feedback."""
    return publish(spark, source_dir, "stg_feedback", staged_feedback(spark, source_dir))


def stage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sessions with the token replaced by a constant (the token is never read);
    stored as stg_sessions."""
    return publish(spark, source_dir, "stg_sessions", staged_sessions(spark, source_dir))


def stage_issues(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Live tickets with priority label, resolution age and hours; stored as stg_issues."""
    return publish(spark, source_dir, "stg_issues", staged_issues(spark, source_dir, as_of), as_of)


def stage_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live financial lines with revenue, parsed dates, profit and margin; stored as
    stg_financials."""
    return publish(spark, source_dir, "stg_financials", staged_financials(spark, source_dir))


# Summaries (kept in memory, never stored) ------------------------------------------------

def customer_feedback_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return SUM.customer_feedback_summary(staged_feedback(spark, source_dir))


def user_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return SUM.user_session_summary(staged_sessions(spark, source_dir))


def assignee_issue_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return SUM.assignee_issue_summary(staged_issues(spark, source_dir, as_of))


# Marts: each replaces its table in full and returns the stored table ----------------------

def customer_360(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return publish(spark, source_dir, "customer_360", customer_360_plan(spark, source_dir, as_of), as_of)


def product_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product mart, stored, with its declared product_id tests stored beside it (a
    duplicate or NULL product id is reported as a failed test)."""
    stored = publish(spark, source_dir, "product_feedback", product_feedback_plan(spark, source_dir))
    publish_checks(spark, source_dir, "product_feedback", B.declared_tests(stored, None))
    return stored


def financial_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overview, stored, returned in report order (a stored table keeps no order).

    The per-period totals (one row per date and file) are kept in memory while the table is
    written, so the lines are read and aggregated once for both branches of the plan.
    """
    periods = M.overview_periods(staged_financials(spark, source_dir)).persist()
    try:
        stored = publish(spark, source_dir, "financial_overview", M.overview_trends(periods))
    finally:
        periods.unpersist()
    return sort_ascending(stored, "report_date", "source_file")


def revenue_vs_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly mart, stored, in month order.  It needs the overview's totals, not its trends."""
    periods = M.overview_periods(staged_financials(spark, source_dir))
    plan = M.revenue_vs_sentiment(periods, staged_feedback(spark, source_dir))
    return sort_ascending(publish(spark, source_dir, "revenue_vs_sentiment", plan), "fiscal_month")


def engineering_health(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The engineering mart, stored, with the declared open_issues tests stored beside it."""
    stored = publish(spark, source_dir, "engineering_health", engineering_health_plan(spark, source_dir, as_of), as_of)
    publish_checks(spark, source_dir, "engineering_health", B.declared_tests(None, stored))
    return sort_descending(stored, "resolution_rate_pct", "assignee")


# Declared checks and source reports ----------------------------------------------------

def check_unique_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(product_feedback_plan(spark, source_dir), "product_id")


def check_not_null_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(product_feedback_plan(spark, source_dir), "product_id",
                            ["product_id", "total_reviews"])


def check_unique_open_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(engineering_health_plan(spark, source_dir), "open_issues")


def check_not_null_open_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(engineering_health_plan(spark, source_dir), "open_issues",
                            ["assignee", "open_issues"])


def source_freshness(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    sources = {name: read_source(spark, source_dir, name) for name in SYNCED_SOURCES}
    return Q.source_freshness(sources, as_of)


def staging_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = {name: read_source(spark, source_dir, name) for name in SYNCED_SOURCES}
    return Q.staging_reconciliation(sources)


def orphan_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_relations(read_source(spark, source_dir, "catalog_relations"),
                              read_source(spark, source_dir, "model_manifest"))


def financial_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial lines staging drops or keeps undated, stored as a quarantine table beside
    the staged financial lines."""
    rejects = Q.financial_line_rejects(read_source(spark, source_dir, "financial_lines"))
    return publish(spark, source_dir, "stg_financials_rejects", rejects)


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each landed source against its declared schema before a build: one finding per
    declared column (ok, castable, missing or incompatible).  All columns of a source that has
    not landed are missing.  Reads Parquet metadata only."""
    landed = {}
    for name in SOURCES:
        try:
            landed[name] = spark.read.parquet(source_path(source_dir, name)).schema
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            landed[name] = StructType()
    return spark.createDataFrame(Q.validate_source_schemas(landed), Q.VALIDATION_SCHEMA)
