"""Approximate reports stay within their stated error against exact answers computed here."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martkit.jobs import core, reports
from martkit.operators.sketches import heavy_hitters


@pytest.fixture(params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_daily_active_users_error(spark, sf):
    exact = {}
    for r in reports.daily_active_users(spark, sf).select("day", "dau").collect():
        exact[("day", r.day)] = r.dau
    sessions = spark.read.parquet(os.path.join(sf, "sessions.parquet"))
    from martkit.plans.activity import session_days
    months = (session_days(sessions).groupBy(F.trunc("day", "month").alias("m"))
              .agg(F.count_distinct("user_id").alias("n")).collect())
    for r in months:
        exact[("month", r.m)] = r.n
    approx = {(r.period_type, r.period_start): r.approx_users
              for r in reports.approx_daily_active_users(spark, sf).collect()}
    assert set(approx) == set(exact)
    errors = []
    for key, truth in exact.items():
        got = approx[key]
        if truth < 100:
            assert got == truth, key
        rel = abs(got - truth) / max(truth, 1)
        assert rel <= 0.15
        errors.append(rel <= 0.05)
    assert sum(errors) >= 0.95 * len(errors)


def test_approx_distinct_reviewers_error(spark, sf):
    staged = core.staged_feedback(spark, sf).where(F.col("feedback_date").isNotNull())
    exact = {(r.product_id, r.month): (r.reviews, r.n) for r in staged.groupBy(
        "product_id", F.date_format("feedback_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r.product_id, r.month): (r.reviews, r.approx_reviewers)
           for r in reports.approx_distinct_reviewers(spark, sf).collect()}
    assert set(got) == set(exact)
    for key, (reviews, n) in exact.items():
        assert got[key][0] == reviews
        if n < 100:
            assert got[key][1] == n
        assert abs(got[key][1] - n) <= 0.15 * max(n, 1)


def test_approx_median_rank_error(spark, sf):
    staged = core.staged_issues(spark, sf).where("is_resolved")
    groups = {}
    for r in staged.select("assignee", "days_to_resolve").collect():
        groups.setdefault(r.assignee, []).append(r.days_to_resolve)
    got = {r.assignee: r for r in reports.approx_median_days_to_resolve(spark, sf).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].resolved_count == n
        middle = math.ceil(n / 2)
        if n <= 100:
            assert got[key].approx_median_days == values[middle - 1]
        else:
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key].approx_median_days]
            assert any(abs(rk - middle) <= slack for rk in ranks)


def test_approx_resolution_quantiles_rank_error(spark, sf):
    from martkit.plans.current import issues_current_full
    cur = issues_current_full(spark.read.parquet(os.path.join(sf, "issues.parquet")))
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")).cast("double") / 3_600_000_000.0
    rows = (cur.where("resolved_at is not null and resolved_at >= created_at")
            .select("project_id", "priority_label", hours.alias("h")).collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.project_id, r.priority_label), []).append(r.h)
    got = {(r.project_id, r.priority_label): r for r in reports.approx_resolution_quantiles(spark, sf).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].issues == n
        for q, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            value = getattr(got[key], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_heavy_users_find_every_heavy_user(spark, sf):
    rows = [r.user_id for r in spark.read.parquet(os.path.join(sf, "sessions.parquet")).select("user_id").collect()]
    n = len(rows)
    counts = Counter(u for u in rows if u is not None)
    got = {r.user_id: r for r in reports.approx_heavy_users(spark, sf).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, r in got.items():
        assert abs(r.approx_rows - counts[user]) <= 0.001 * n
        assert abs(r.share_pct - r.approx_rows / n * 100) < 1e-9


def test_heavy_hitters_on_a_skewed_made_up_column(spark):
    # One value holds a third of the rows, as a hot key would.
    data = [("hot",)] * 3000 + [(f"u{i % 500}",) for i in range(6000)] + [(None,)] * 10
    df = spark.createDataFrame(data, "u string").repartition(7)
    got = {r.item: r.approx_rows for r in heavy_hitters(df, "u", 0.01, 0.001).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= 9
    assert all(k == "hot" for k in got)
