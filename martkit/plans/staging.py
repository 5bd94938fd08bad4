"""Staging jobs: one ``where`` and one ``select`` per landed source.

Each job keeps the live rows of one source (the soft-delete flag is NULL-safe: NULL keeps
the row), renames columns to the reporting names, derives simple fields and never reads
secret or unsynced columns, so column pruning removes them from the Parquet scan.
Repeated keys and exact copies are kept: staging cleans rows, it does not deduplicate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.config import as_of_literal
from martkit.functions import scalars as S
from martkit.functions.exact import round_ratio_double
from martkit.operators.cleaning import drop_deleted, drop_soft_deleted, typed_null
from martkit.sources.schemas import DELETED, SYNCED_AT

STG_ACCOUNTS_COLUMNS = [
    "account_id", "account_name", "account_type", "owner_id", "parent_account_id", "industry",
    "annual_revenue", "number_of_employees", "year_started", "billing_city", "billing_state",
    "billing_country", "billing_postal_code", "phone", "website", "account_source", "rating",
    "currency_iso_code", "customer_priority", "sla_tier", "sla_serial_number",
    "sla_expiration_date", "upsell_opportunity", "number_of_locations", "is_active",
    "account_age_days", "created_at", "last_modified_at", "last_activity_date",
    "last_viewed_date", "synced_at",
]


def account_columns(as_of) -> list:
    """The staged account columns, computed from one raw account row."""
    clock = as_of_literal(as_of)
    return [
        F.col("id").alias("account_id"),
        F.col("name").alias("account_name"),
        F.col("type").alias("account_type"),
        F.col("owner_id"),
        F.col("parent_id").alias("parent_account_id"),
        F.col("industry"),
        F.col("annual_revenue"),
        F.col("number_of_employees"),
        typed_null("int").alias("year_started"),
        F.col("billing_city"),
        F.col("billing_state"),
        F.col("billing_country"),
        F.col("billing_postal_code"),
        F.col("phone"),
        F.col("website"),
        F.col("account_source"),
        # Fields the loader does not sync; the raw custom fields are never passed on.
        typed_null("string").alias("rating"),
        typed_null("string").alias("currency_iso_code"),
        typed_null("string").alias("customer_priority"),
        typed_null("string").alias("sla_tier"),
        typed_null("string").alias("sla_serial_number"),
        typed_null("date").alias("sla_expiration_date"),
        typed_null("boolean").alias("upsell_opportunity"),
        typed_null("int").alias("number_of_locations"),
        F.lit(False).alias("is_active"),
        S.age_days("created_date", as_of=clock).alias("account_age_days"),
        F.col("created_date").alias("created_at"),
        F.col("last_modified_date").alias("last_modified_at"),
        S.date_to_timestamp("last_activity_date").alias("last_activity_date"),
        F.col("last_viewed_date"),
        F.col(SYNCED_AT).alias("synced_at"),
    ]


def stg_accounts(accounts: DataFrame, as_of=None) -> DataFrame:
    """Live CRM accounts (neither hard- nor soft-deleted) with age and placeholders."""
    return drop_deleted(accounts, "is_deleted", DELETED).select(*account_columns(as_of))


def feedback_columns() -> list:
    comment = S.blank_to_null("comment")
    return [
        F.col("_row").alias("feedback_row_id"),
        F.col("feedback_id"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("rating"),
        S.rating_category("rating").alias("rating_category"),
        comment.alias("comment"),
        comment.isNotNull().alias("has_comment"),
        F.col("feedback_date"),
        F.col(SYNCED_AT).alias("synced_at"),
    ]


def stg_feedback(feedback: DataFrame) -> DataFrame:
    """Live feedback submissions with a rating category and a cleaned comment."""
    return drop_soft_deleted(feedback, DELETED).select(*feedback_columns())


def session_columns() -> list:
    return [
        F.col("_id").alias("session_id"),
        F.col("user_id"),
        S.mask_constant().alias("jwt_masked"),
        F.lit(True).alias("is_active"),
        F.col(SYNCED_AT).alias("synced_at"),
    ]


def stg_sessions(sessions: DataFrame) -> DataFrame:
    """Live sign-in sessions.  The token column is never read: a constant replaces it."""
    return drop_soft_deleted(sessions, DELETED).select(*session_columns())


def issue_columns(as_of) -> list:
    clock = as_of_literal(as_of)
    return [
        F.col("id").alias("issue_id"),
        F.col("key").alias("issue_key"),
        F.col("parent_id").alias("parent_issue_id"),
        F.col("project").alias("project_id"),
        F.col("issue_type").alias("issue_type_id"),
        F.col("status").alias("status_id"),
        F.col("status_category").alias("status_category_id"),
        F.col("priority").alias("priority_id"),
        S.priority_label("priority").alias("priority_label"),
        F.col("assignee"),
        F.col("reporter"),
        F.col("creator"),
        F.col("summary"),
        F.col("description"),
        F.col("environment"),
        F.col("created").alias("created_at"),
        F.col("updated").alias("updated_at"),
        F.col("resolved").alias("resolved_at"),
        F.col("due_date"),
        F.col("status_category_changed").alias("status_category_changed_at"),
        F.col("resolved").isNotNull().alias("is_resolved"),
        S.age_days("created", "resolved", as_of=clock).alias("days_to_resolve"),
        S.seconds_to_hours("time_spent").alias("time_spent_hours"),
        S.seconds_to_hours("original_estimate").alias("original_estimate_hours"),
        S.seconds_to_hours("remaining_estimate").alias("remaining_estimate_hours"),
        F.col(SYNCED_AT).alias("synced_at"),
    ]


def stg_issues(issues: DataFrame, as_of=None) -> DataFrame:
    """Live tickets with priority label, resolution age (age so far while open) and hours."""
    return drop_soft_deleted(issues, DELETED).select(*issue_columns(as_of))


def financial_columns() -> list:
    report_date = S.try_parse_date("report_date")
    expenses = F.coalesce(F.col("expenses"), F.lit(Decimal("0.00"))).cast("decimal(18,2)")
    profit = (F.col("revenue") - expenses).cast("decimal(19,2)")
    return [
        S.composite_key("_file", "_line").alias("report_line_id"),
        F.col("_file").alias("source_file"),
        report_date.alias("report_date"),
        S.format_date_yyyymm(report_date).alias("fiscal_month"),
        F.col("revenue"),
        expenses.alias("expenses"),
        profit.alias("profit"),
        # Money in cents, so the margin is rounded on its exact value.
        round_ratio_double(profit * F.lit(100) * F.lit(100), F.col("revenue") * F.lit(100), 2)
        .alias("profit_margin_pct"),
        (profit > 0).alias("is_profitable"),
        F.col(SYNCED_AT).alias("synced_at"),
    ]


def stg_financials(financial_lines: DataFrame) -> DataFrame:
    """Live spreadsheet lines that carry revenue (header rows have none), with parsed date,
    profit and margin.  Lines whose date does not parse stay, with a NULL date."""
    live = drop_soft_deleted(financial_lines, DELETED).where(F.col("revenue").isNotNull())
    return live.select(*financial_columns())
