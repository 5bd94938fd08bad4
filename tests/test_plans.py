"""Physical plans: delete filters reach the scan, secrets are pruned, no Python UDFs."""

import os

import pytest

from martkit.jobs import core, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_soft_delete_filter_is_pushed_to_the_scan(spark, sf):
    plan = plan_text(core.staged_feedback(spark, sf))
    assert "PushedFilters: [Not(EqualNullSafe(_loader_deleted,true))]" in plan


def test_token_column_is_never_read(spark, sf):
    for df in (core.staged_sessions(spark, sf), core.user_session_summary(spark, sf), core.customer_360_plan(spark, sf)):
        plan = plan_text(df)
        assert "jwt:" not in plan and "jwt#" not in plan


@pytest.mark.parametrize("name", ["customer_360", "product_feedback", "financial_overview",
                                  "revenue_vs_sentiment", "engineering_health"])
def test_marts_have_no_python_udf(spark, sf, name):
    plan = plan_text(getattr(core, f"{name}_plan")(spark, sf) if hasattr(core, f"{name}_plan") else getattr(core, name)(spark, sf))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unsynced_custom_fields_are_pruned(spark, sf):
    plan = plan_text(core.staged_accounts(spark, sf))
    for col in ("sla_c", "customer_priority_c", "active_c"):
        assert f"{col}:" not in plan


def test_published_mart_is_stored_with_its_tests(spark, sf, store_root):
    from martkit.jobs.storage import table_store
    stored = core.product_feedback(spark, sf)
    assert "FileScan parquet" in plan_text(stored)
    assert stored.count() == core.product_feedback_plan(spark, sf).count()
    store = table_store(spark, sf)
    results = {(r.test, r.passed) for r in store.read("product_feedback_tests").collect()}
    assert results == {("unique", True), ("not_null", False)}


@pytest.mark.parametrize("name", ["customer_360_plan", "product_feedback_plan", "customer_feedback_summary",
                                  "user_session_summary", "assignee_issue_summary"])
def test_no_single_task_or_pairing_steps(spark, sf, name):
    plan = plan_text(getattr(core, name)(spark, sf))
    for step in ("SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan, step


@pytest.mark.parametrize("name", ["issue_backlog_daily", "overdue_issues_by_assignee", "assignee_weekly_throughput",
                                  "issue_duplicate_candidates", "approx_resolution_quantiles"])
def test_issue_reports_do_not_read_long_texts(spark, sf, name):
    plan = plan_text(getattr(reports, name)(spark, sf))
    assert "description" not in plan and "environment" not in plan
