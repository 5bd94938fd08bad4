"""Hand-worked cases of the marts on small tables built here, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.plans import checks as Q
from martkit.plans import marts as M
from martkit.plans import staging as STG
from martkit.plans import summaries as SUM
from martkit.sources import schemas as SC
from tests.support import source_frame

T0 = dt.datetime(2024, 1, 31, 12, 0)


def fin_lines(spark):
    rows = [
        dict(_file="a", _line=1, report_date="2024-01-31", revenue=Decimal("100"), expenses=Decimal("60")),
        dict(_file="a", _line=2, report_date="2024-02-29", revenue=Decimal("150"), expenses=None),
        dict(_file="b", _line=1, report_date="2024-02-29", revenue=Decimal("0"), expenses=Decimal("10")),
        dict(_file="a", _line=3, report_date="n/a", revenue=Decimal("50"), expenses=Decimal("70")),
        dict(_file="a", _line=4, report_date="2024-03-31", revenue=None, expenses=Decimal("5")),
        dict(_file="a", _line=5, report_date="Report Date", revenue=None, expenses=None),
        dict(_file="a", _line=6, report_date="2024-03-01", revenue=Decimal("999"), expenses=None,
             _loader_deleted=True),
    ]
    for r in rows:
        r.setdefault("_modified", "2024-02-01T00:00:00Z")
        r.setdefault("_loader_synced", T0)
    return source_frame(spark, SC.FINANCIAL_LINES, rows)


def test_financial_overview_trends(spark):
    out = M.financial_overview(STG.stg_financials(fin_lines(spark))).collect()
    got = [(r.source_file, str(r.report_date), r.total_revenue, r.profit_margin_pct, r.prev_period_revenue,
            r.revenue_growth_pct, r.cumulative_revenue) for r in out]
    assert got == [
        ("a", "2024-01-31", Decimal("100.00"), 40.0, None, None, Decimal("100.00")),
        ("a", "2024-02-29", Decimal("150.00"), 100.0, Decimal("100.00"), 50.0, Decimal("250.00")),
        ("b", "2024-02-29", Decimal("0.00"), None, Decimal("150.00"), -100.0, Decimal("250.00")),
        ("a", "None", Decimal("50.00"), -40.0, Decimal("0.00"), None, Decimal("300.00")),
    ]


def test_financial_overview_is_stable_under_repartitioning(spark):
    staged = STG.stg_financials(fin_lines(spark))
    a = M.financial_overview(staged).collect()
    b = M.financial_overview(staged.repartition(7, "report_line_id")).collect()
    assert a == b


def test_revenue_vs_sentiment_uses_the_plain_mean_of_rounded_margins(spark):
    overview = M.financial_overview(STG.stg_financials(fin_lines(spark)))
    fb = source_frame(spark, SC.FEEDBACK, [
        dict(_row=1, rating=5, feedback_date=dt.date(2024, 2, 3), _loader_synced=T0),
        dict(_row=2, rating=None, feedback_date=dt.date(2023, 12, 3), _loader_synced=T0),
        dict(_row=3, rating=4, feedback_date=None, _loader_synced=T0),
    ])
    rows = {r.fiscal_month: r for r in M.revenue_vs_sentiment(overview, STG.stg_feedback(fb)).collect()}
    feb = rows["2024-02"]
    assert (feb.monthly_revenue, feb.monthly_profit, feb.avg_profit_margin_pct) == (
        Decimal("150.00"), Decimal("140.00"), 100.0)
    assert feb.month_signal == "Growing & Loved"
    dec = rows["2023-12"]
    assert dec.monthly_revenue is None and dec.monthly_feedback_count == 1 and dec.monthly_avg_rating is None
    assert dec.month_signal == "Needs Focus"
    assert list(rows) == sorted(rows)


def issues(spark):
    created = dt.datetime(2024, 1, 1, 9, 0)
    rows, n = [], 0

    def add(assignee, days, priority=3):
        nonlocal n
        n += 1
        resolved = created + dt.timedelta(days=days) if days is not None else None
        rows.append(dict(id=n, key=f"K-{n}", project=1, issue_type=1, status=1, status_category=1,
                         priority=priority, assignee=assignee, summary="s", created=created,
                         updated=created, resolved=resolved, _loader_synced=T0))
    for d in (1, 2, 3, 10):
        add("a", d, priority=1)
    add("a", None)
    for d in (6, 6, 6):
        add("b", d, priority=2)
    add("b", None)
    add("b", None)
    add("c", None, priority=9)
    add(None, 100, priority=None)
    return source_frame(spark, SC.ISSUES, rows)


def test_engineering_health_against_the_team(spark):
    summary = SUM.assignee_issue_summary(STG.stg_issues(issues(spark), "2024-02-01 00:00:00"))
    out = {r.assignee: r for r in M.engineering_health(summary).collect()}
    assert set(out) == {"a", "b", "c"}
    a, b, c = out["a"], out["b"], out["c"]
    assert (a.resolution_rate_pct, a.avg_days_to_resolve, a.median_days_to_resolve) == (80.0, 4.0, 2.5)
    assert (a.team_avg_days_to_resolve, a.days_vs_team_avg, a.speed_vs_team, a.performance_tier) == (
        5.0, -1.0, "Faster than average", "High Performer")
    assert (b.resolution_rate_pct, b.days_vs_team_avg, b.speed_vs_team, b.performance_tier) == (
        60.0, 1.0, "Slower than average", "On Track")
    assert (c.avg_days_to_resolve, c.days_vs_team_avg, c.speed_vs_team, c.performance_tier) == (
        None, None, "On par", "Needs Attention")
    assert a.high_priority_pct == 80.0 and b.high_priority_pct == 60.0 and c.high_priority_pct == 0.0
    ranked = [r.assignee for r in M.engineering_health(summary).collect()]
    assert ranked[:2] == ["a", "b"]
    dup = Q.check_unique(M.engineering_health(summary), "open_issues").collect()
    assert [(r.open_issues, r.occurrences) for r in dup] == [(1, 2)]


def test_engineering_health_of_no_issues_is_empty(spark):
    empty = source_frame(spark, SC.ISSUES, [])
    assert M.engineering_health(stg_issues=STG.stg_issues(empty)).count() == 0


def test_summary_keeps_the_null_assignee_and_balances(spark):
    summary = SUM.assignee_issue_summary(STG.stg_issues(issues(spark), "2024-02-01 00:00:00"))
    rows = {r.assignee: r for r in summary.collect()}
    assert None in rows and rows[None].max_days_to_resolve == 100
    assert all(r.open_issues + r.resolved_issues == r.total_issues for r in rows.values())


def test_customer_health(spark):
    accts = source_frame(spark, SC.ACCOUNTS, [
        dict(id=i, name=i, owner_id="o", created_date=T0, last_modified_date=T0, _loader_synced=T0,
             is_deleted=d, _loader_deleted=sd)
        for i, d, sd in [("A1", None, None), ("A2", False, None), ("A3", None, False), ("A4", None, None),
                         ("A4", None, None), ("A5", True, None), ("A6", None, True)]
    ])
    fb_rows = [("A1", 5), ("A1", 4), ("A1", 1), ("A1", None), ("A2", 4), ("A2", 5), ("A3", 3),
               ("a1", 5), (None, 5), ("A1 ", 5)]
    fb = source_frame(spark, SC.FEEDBACK, [
        dict(_row=i, customer_id=c, rating=r, _loader_synced=T0) for i, (c, r) in enumerate(fb_rows)])
    sess = [("A1", 3), ("A3", 10), ("A4", 15)]
    # The tokens below are made up for the test.
    ss = source_frame(spark, SC.SESSIONS, [
        dict(_id=f"{u}{k}", user_id=u, jwt="made-up-token-for-the-test", _loader_synced=T0)
        for u, n in sess for k in range(n)])
    out = M.customer_360(STG.stg_accounts(accts), stg_feedback=STG.stg_feedback(fb),
                         stg_sessions=STG.stg_sessions(ss)).collect()
    got = sorted((r.account_id, r.avg_rating, r.positive_feedback_pct, r.nps_proxy, r.customer_health_score,
                  r.health_tier, r.total_feedback_count) for r in out)
    assert got == [
        ("A1", 3.33, 50.0, 25.0, 54.3, "At Risk", 4),
        ("A2", 4.5, 100.0, 100.0, 75.0, "Healthy", 2),
        ("A3", 3.0, 0.0, 0.0, 50.0, "At Risk", 1),
        ("A4", None, 0.0, None, 20.0, "Critical", 0),
        ("A4", None, 0.0, None, 20.0, "Critical", 0),
    ]


def test_product_with_only_null_ratings_is_struggling(spark):
    fb = source_frame(spark, SC.FEEDBACK, [
        dict(_row=1, product_id="P", rating=None, comment=" ", _loader_synced=T0),
        dict(_row=2, product_id="P", rating=None, comment="\t", _loader_synced=T0),
        dict(_row=3, product_id=None, rating=5, comment="ok", _loader_synced=T0),
        dict(_row=3, product_id=None, rating=5, comment="ok", _loader_synced=T0),
    ])
    out = {r.product_id: r for r in M.product_feedback(STG.stg_feedback(fb)).collect()}
    assert out["P"].avg_rating is None and out["P"].product_sentiment == "Struggling"
    assert out["P"].commented_count == 1 and out["P"].comment_rate_pct == 50.0
    assert out[None].total_reviews == 2 and out[None].product_sentiment == "Loved"


def test_orphan_relations_not_in_semantics(spark):
    rel = source_frame(spark, SC.CATALOG_RELATIONS, [
        dict(table_catalog="c", table_schema=s, table_name=n, table_type="VIEW")
        for s, n in [("DBTX", "MODEL_1"), ("Dbt_Staging", "MODEL_2"), ("dbt-old", "M3"), ("RAW_CRM", "M4"),
                     ("dbt_prod", "model_5")]])
    man = source_frame(spark, SC.MODEL_MANIFEST, [
        dict(unique_id="u1", resource_type="model", name="n", alias="model_1", schema_name="s", materialized="t")])
    got = sorted(r.table_name for r in Q.orphan_relations(rel, man).collect())
    assert got == ["M3", "MODEL_2", "model_5"]
    man_null = man.unionByName(man.withColumn("alias", F.lit(None).cast("string")))
    assert Q.orphan_relations(rel, man_null).count() == 0


def test_staged_sessions_never_carry_the_token(spark):
    # The token is made up for the test.
    ss = source_frame(spark, SC.SESSIONS, [
        dict(_id="1", user_id="u", jwt="made-up-secret-token-0123456789", _loader_synced=T0),
        dict(_id="2", user_id="u", jwt=None, _loader_synced=T0, _loader_deleted=False),
        dict(_id="3", user_id="u", jwt="", _loader_synced=T0, _loader_deleted=True),
    ])
    out = STG.stg_sessions(ss).collect()
    assert [r.jwt_masked for r in out] == ["[REDACTED]", "[REDACTED]"]
    assert "jwt" not in STG.stg_sessions(ss).columns


def test_published_marts_come_back_in_report_order(spark, data_root):
    import os
    from martkit.jobs import core
    sf = os.path.join(data_root, "sf0.01")
    overview = core.financial_overview(spark, sf).collect()
    keys = [(r.report_date is None, r.report_date or dt.date.min, r.source_file is None, r.source_file or "")
            for r in overview]
    assert keys == sorted(keys)
    rates = [r.resolution_rate_pct for r in core.engineering_health(spark, sf).collect()]
    assert rates == sorted(rates, reverse=True)
    months = [r.fiscal_month for r in core.revenue_vs_sentiment(spark, sf).collect()]
    assert months == sorted(months)
