"""Analytical reports over the staged tables and marts.

Each report is one plan of joins, aggregations and partitioned windows.  Windows are
partitioned by an entity (file, product, assignee) whose partition holds aggregated rows
(dates, months, weeks, words), never raw rows; the few whole-table windows run over a
calendar (one row per day) whose size does not grow with the data volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.exact import round_ratio_double
from martkit.functions.scalars import as_of_column, format_date_yyyymm, safe_pct
from martkit.config import as_of_literal
from martkit.operators.hierarchy import resolve_roots
from martkit.operators.metrics import exact_avg
from martkit.operators.sketches import approx_distinct, approx_quantiles
from martkit.operators.windows import growth_pct, sort_ascending
from martkit.plans.marts import team_comparison
from martkit.functions import scoring as L


# Customers ------------------------------------------------------------------------------

def owner_portfolio_health(c360_with_owner: DataFrame) -> DataFrame:
    """Per account owner: accounts per health tier, mean score and total revenue."""
    tier = F.col("health_tier")
    return c360_with_owner.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(tier == "Healthy").alias("healthy"),
        F.count_if(tier == "At Risk").alias("at_risk"),
        F.count_if(tier == "Critical").alias("critical"),
        exact_avg(F.col("customer_health_score").cast("decimal(10,1)"), 1, unit_scale=1).alias("avg_health_score"),
        F.sum("annual_revenue").cast("decimal(38,2)").alias("total_annual_revenue"),
    )


def segment_health(c360: DataFrame) -> DataFrame:
    """Customer health per industry and billing country, spelled as stored."""
    return c360.groupBy("industry", "billing_country").agg(
        F.count(F.lit(1)).alias("accounts"),
        exact_avg(F.col("customer_health_score").cast("decimal(10,1)"), 1, unit_scale=1).alias("avg_health_score"),
        safe_pct(F.count_if(F.col("health_tier") == "Critical"), F.count(F.lit(1)), 1).alias("critical_pct"),
        exact_avg(F.col("avg_rating").cast("decimal(10,2)"), 2, unit_scale=2).alias("avg_rating"),
    )


SESSION_BANDS = [("0", 0, 0), ("1", 1, 1), ("2-4", 2, 4), ("5-9", 5, 9), ("10+", 10, None)]


def session_band(col) -> F.Column:
    expr = None
    for label, lo, hi in SESSION_BANDS:
        cond = (col >= lo) if hi is None else col.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def engagement_vs_rating(c360: DataFrame) -> DataFrame:
    """Mean rating and health per band of live session count."""
    return c360.groupBy(session_band(F.col("active_session_count")).alias("session_band")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("total_feedback_count") > 0).alias("accounts_with_feedback"),
        exact_avg(F.col("avg_rating").cast("decimal(10,2)"), 2, unit_scale=2).alias("avg_rating"),
        exact_avg(F.col("customer_health_score").cast("decimal(10,1)"), 1, unit_scale=1).alias("avg_health_score"),
    )


def unmatched_customer_refs(stg_accounts: DataFrame, stg_feedback: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Customer references in feedback and sessions that match no staged account exactly,
    with their frequency and whether trimming or the 15-character id form would match."""
    ids = stg_accounts.select(F.col("account_id").alias("aid")).where(F.col("aid").isNotNull()).distinct()
    short = stg_accounts.select(F.substring("account_id", 1, 15).alias("sid")).where(F.col("sid").isNotNull()).distinct()
    refs = (stg_feedback.where(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("customer_ref")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("feedback").alias("source_name"), "*")
            .unionByName(stg_sessions.where(F.col("user_id").isNotNull())
                         .groupBy(F.col("user_id").alias("customer_ref")).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("sessions").alias("source_name"), "*")))
    unmatched = refs.join(ids, refs["customer_ref"] == ids["aid"], "left_anti")
    trimmed = ids.select(F.col("aid").alias("tid"))
    flagged = (unmatched
               .join(trimmed, F.trim(unmatched["customer_ref"]) == trimmed["tid"], "left")
               .join(short, F.trim(unmatched["customer_ref"]) == short["sid"], "left"))
    return flagged.select(
        "source_name", "customer_ref", "rows",
        (F.col("tid").isNotNull() | F.col("sid").isNotNull()).alias("looks_fixable"),
    )


def account_hierarchy_rollup(current_c360: DataFrame) -> DataFrame:
    """Ultimate parent of each current account and the group's size, depth, revenue and
    lowest health score.  Accounts on a parent loop are left out."""
    nodes = current_c360.select("account_id", "parent_account_id")
    roots = resolve_roots(nodes, "account_id", "parent_account_id")
    joined = current_c360.join(roots, current_c360["account_id"] == roots["node"]).where(F.col("root").isNotNull())
    return joined.groupBy(F.col("root").alias("ultimate_parent_id")).agg(
        F.count(F.lit(1)).alias("group_accounts"),
        F.max("depth").cast("int").alias("group_depth"),
        F.sum("annual_revenue").cast("decimal(38,2)").alias("group_annual_revenue"),
        F.min("customer_health_score").alias("min_health_score"),
    )


# Finance --------------------------------------------------------------------------------

def financial_trend_by_file(stg_financials: DataFrame) -> DataFrame:
    """Per book file: date-ordered totals, previous-row change and running totals that
    restart for each file (window partitioned by file over its dates)."""
    per_date = stg_financials.groupBy("source_file", "report_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    w = Window.partitionBy("source_file").orderBy(F.col("report_date").asc_nulls_last())
    prev = F.lag("revenue").over(w)
    return per_date.select(
        "source_file", "report_date", "revenue", "profit",
        prev.alias("prev_revenue"),
        growth_pct("revenue", prev, 2).alias("revenue_growth_pct"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(38,2)").alias("cumulative_revenue"),
    )


def _month_start(month_col) -> F.Column:
    return F.to_date(F.concat(month_col, F.lit("-01")))


def monthly_revenue_growth(stg_financials: DataFrame) -> DataFrame:
    """Revenue and profit per calendar month against the calendar month just before (a
    month without rows leaves the next month's comparison empty)."""
    monthly = (stg_financials.where(F.col("fiscal_month").isNotNull())
               .groupBy("fiscal_month").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                                            F.sum("profit").cast("decimal(38,2)").alias("profit")))
    shifted = monthly.select(
        format_date_yyyymm(F.add_months(_month_start(F.col("fiscal_month")), 1)).alias("fiscal_month"),
        F.col("revenue").alias("prev_month_revenue"))
    joined = monthly.join(shifted, "fiscal_month", "left")
    out = joined.select("fiscal_month", "revenue", "profit", "prev_month_revenue",
                        growth_pct("revenue", "prev_month_revenue", 2).alias("revenue_growth_pct"))
    return sort_ascending(out, "fiscal_month")


def financial_upload_reconciliation(financial_lines: DataFrame) -> DataFrame:
    """Per file and upload (modification time): lines, revenue, how many uploads the file
    has, whether this is the latest, and the revenue change against the previous upload."""
    from martkit.operators.cleaning import not_flagged
    from martkit.sources.schemas import DELETED
    live = financial_lines.where(not_flagged(DELETED))
    per_upload = live.groupBy(F.col("_file").alias("source_file"), F.col("_modified").alias("modified")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(Decimal("0.00"))).cast("decimal(38,2)").alias("revenue"))
    ts = F.try_to_timestamp(F.col("modified"))
    order = Window.partitionBy("source_file").orderBy(ts.asc_nulls_first(), F.col("modified").asc())
    whole = Window.partitionBy("source_file")
    latest = F.max_by(F.col("modified"), F.struct(ts, F.col("modified"))).over(whole)
    return per_upload.select(
        "source_file", "modified", "lines", "revenue",
        F.count(F.lit(1)).over(whole).alias("versions"),
        (F.col("modified") == latest).alias("is_latest"),
        (F.col("revenue") - F.lag("revenue").over(order)).cast("decimal(38,2)").alias("revenue_change"),
    )


# Product --------------------------------------------------------------------------------

def product_monthly_rating_trend(stg_feedback: DataFrame) -> DataFrame:
    """Per product and month: reviews, mean rating and the change against the product's
    previous month with reviews."""
    monthly = (stg_feedback.where(F.col("feedback_date").isNotNull())
               .groupBy("product_id", format_date_yyyymm("feedback_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"), exact_avg("rating", 2).alias("avg_rating")))
    w = Window.partitionBy("product_id").orderBy("month")
    prev = F.lag("avg_rating").over(w)
    change = (F.col("avg_rating").cast("decimal(10,2)") - prev.cast("decimal(10,2)")).cast("double")
    return monthly.select("product_id", "month", "reviews", "avg_rating",
                          prev.alias("prev_avg_rating"), change.alias("rating_change"))


def comment_words(comment_col) -> F.Column:
    """Distinct words of a comment: lower-cased, split at every character that is not a
    Unicode letter or digit, pieces shorter than 3 characters dropped."""
    pieces = F.split(F.lower(comment_col), r"[^\p{L}\p{Nd}]+")
    return F.array_distinct(F.filter(pieces, lambda w: F.length(w) >= 3))


def negative_comment_terms(stg_feedback: DataFrame, top_n: int = 10) -> DataFrame:
    """The most frequent words of negative comments per product (a word counts once per
    comment), ranked by comments containing it, then by the word."""
    words = (stg_feedback.where((F.col("rating_category") == "Negative") & F.col("has_comment"))
             .select("product_id", F.explode(comment_words(F.col("comment"))).alias("term")))
    counts = words.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("comments"))
    w = Window.partitionBy("product_id").orderBy(F.col("comments").desc(), F.col("term").asc())
    ranked = counts.select("product_id", "term", F.row_number().over(w).cast("int").alias("rank"), "comments")
    return ranked.where(F.col("rank") <= top_n)


def approx_distinct_reviewers(stg_feedback: DataFrame) -> DataFrame:
    """Reviews (exact) and approximate distinct reviewers per product and month."""
    return (stg_feedback.where(F.col("feedback_date").isNotNull())
            .groupBy("product_id", format_date_yyyymm("feedback_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), approx_distinct("customer_id").alias("approx_reviewers")))


def feedback_quality_report(feedback: DataFrame) -> DataFrame:
    """Dirt in live feedback rows per sync month: missing and out-of-range ratings, blank
    comments, missing and malformed customer ids, missing products."""
    from martkit.operators.cleaning import not_flagged
    from martkit.sources.schemas import DELETED, SYNCED_AT
    r, cid = F.col("rating"), F.col("customer_id")
    return (feedback.where(not_flagged(DELETED))
            .groupBy(format_date_yyyymm(SYNCED_AT).alias("month")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(r.isNull()).alias("null_rating"),
                F.count_if(r.isNotNull() & ~r.between(1, 5)).alias("out_of_range_rating"),
                F.count_if(F.col("comment").isNotNull() & (F.trim(F.col("comment")) == "")).alias("blank_comment"),
                F.count_if(cid.isNull()).alias("null_customer"),
                F.count_if(cid.isNotNull() & ~cid.rlike(r"^[A-Za-z0-9]{18}\z")).alias("malformed_customer"),
                F.count_if(F.col("product_id").isNull()).alias("null_product"),
            ))


# Engineering ----------------------------------------------------------------------------

def priority_mix_by_project(stg_issues: DataFrame) -> DataFrame:
    """Issues per project and priority label, with the label's share of the project."""
    mix = stg_issues.groupBy("project_id", "priority_label").agg(
        F.count(F.lit(1)).alias("issues"), F.count_if(~F.col("is_resolved")).alias("open_issues"))
    project_total = F.sum("issues").over(Window.partitionBy("project_id"))
    return mix.select("project_id", "priority_label", "issues", "open_issues",
                      safe_pct("issues", project_total, 1).alias("share_pct"))


def project_engineering_health(stg_issues: DataFrame) -> DataFrame:
    """The engineering comparison per project, against the mean over projects."""
    resolved = F.col("is_resolved")
    summary = stg_issues.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(resolved).alias("resolved_issues"),
        safe_pct(F.count_if(resolved), F.count(F.lit(1)), 1).alias("resolution_rate_pct"),
        exact_avg(F.when(resolved, F.col("days_to_resolve")), 1).alias("avg_days_to_resolve"),
    )
    compared = team_comparison(summary, "project_id", "project_mean")
    return compared.select("project_id", "total_issues", "resolved_issues", "resolution_rate_pct",
                           "avg_days_to_resolve", "project_mean",
                           L.speed_vs_team(F.col("_diff_num")).alias("speed_vs_projects"))


def overdue_issues_by_assignee(current_issues: DataFrame, as_of=None) -> DataFrame:
    """Per assignee, among issues with a due date: resolved late, open past due at the
    clock, and the on-time share."""
    today = F.to_date(as_of_column(as_of_literal(as_of)))
    dated = current_issues.where(F.col("due_date").isNotNull())
    late = F.col("is_resolved") & (F.to_date("resolved_at") > F.col("due_date"))
    overdue = ~F.col("is_resolved") & (F.col("due_date") < today)
    agg = dated.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("with_due_date"),
        F.count_if(late).alias("late_resolved"),
        F.count_if(overdue).alias("overdue_open"))
    return agg.select("*", safe_pct(F.col("with_due_date") - F.col("late_resolved") - F.col("overdue_open"),
                                    F.col("with_due_date"), 1).alias("on_time_pct"))


def issue_backlog_daily(current_issues: DataFrame, as_of=None) -> DataFrame:
    """Created, resolved and open-at-end counts for every UTC day from the first creation
    day to the day before the clock; no rows if the clock lies before the first creation.

    An issue is open at the end of day D when it was created on or before D and is not
    resolved by the next midnight.  An issue that is ever open contributes +1 on its
    creation day and, once resolved, -1 on its resolution day; the open count is the running
    sum of those events over a calendar with one row per day.
    """
    end = F.date_sub(F.to_date(as_of_column(as_of_literal(as_of))), 1)
    created_day = F.to_date("created_at")
    resolved_day = F.to_date("resolved_at")
    issues = current_issues.select(created_day.alias("c"), resolved_day.alias("r"))
    created = issues.groupBy(F.col("c").alias("day")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("r").isNull() | (F.col("r") > F.col("c"))).alias("opened"))
    resolved = (issues.where(F.col("r").isNotNull())
                .groupBy(F.col("r").alias("day")).agg(F.count(F.lit(1)).alias("resolved")))
    closing = (issues.where(F.col("r") > F.col("c"))
               .groupBy(F.col("r").alias("day")).agg(F.count(F.lit(1)).alias("closed")))
    first_day = issues.agg(F.min("c").alias("d")).select("d").scalar()
    calendar = issues.sparkSession.range(1).select(
        F.explode(F.when(first_day <= end, F.sequence(first_day, end))).alias("day"))
    daily = (calendar.join(created, "day", "left").join(resolved, "day", "left").join(closing, "day", "left")
             .select("day", F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
                     F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                     F.coalesce("resolved", F.lit(0)).cast("bigint").alias("resolved"),
                     F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "created", "resolved",
                        (F.sum("opened").over(running) - F.sum("closed").over(running)).cast("bigint")
                        .alias("open_at_end"))


def assignee_weekly_throughput(current_issues: DataFrame) -> DataFrame:
    """Issues resolved per assignee and ISO week (Monday start), every week from the
    assignee's first to last resolution week, with a four-week moving average."""
    resolved = current_issues.where(F.col("resolved_at").isNotNull())
    week = F.to_date(F.date_trunc("week", "resolved_at"))
    counts = resolved.groupBy("assignee", week.alias("week_start")).agg(F.count(F.lit(1)).alias("resolved"))
    spans = counts.groupBy("assignee").agg(F.min("week_start").alias("w0"), F.max("week_start").alias("w1"))
    weeks = spans.select("assignee", F.explode(F.sequence("w0", "w1", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    c = counts.select(F.col("assignee").alias("c_assignee"), F.col("week_start").alias("c_week"), "resolved")
    on = weeks["assignee"].eqNullSafe(c["c_assignee"]) & (weeks["week_start"] == c["c_week"])
    filled = (weeks.join(c, on, "left")
              .select("assignee", "week_start", F.coalesce("resolved", F.lit(0)).cast("bigint").alias("resolved")))
    w = Window.partitionBy("assignee").orderBy("week_start").rowsBetween(-3, 0)
    return filled.select("assignee", "week_start", "resolved",
                         round_ratio_double(F.sum("resolved").over(w), F.count(F.lit(1)).over(w), 2)
                         .alias("moving_avg_4w"))


def normalised_summary(col) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(col), r"\s+", " "))


def issue_duplicate_candidates(current_issues: DataFrame, window_days: int = 7) -> DataFrame:
    """Pairs of issues in one project with the same normalised summary, created at most
    ``window_days`` apart.

    A band join: issues are bucketed by creation time into buckets ``window_days`` wide and
    each issue meets only its own and the two neighbouring buckets, so the join never pairs
    every issue of a large (project, summary) group, only those close in time.
    """
    width = window_days * 86400
    base = current_issues.select(
        "issue_id", "issue_key", "project_id", normalised_summary(F.col("summary")).alias("s"),
        F.unix_micros("created_at").alias("t"),
        F.floor(F.unix_seconds("created_at") / F.lit(width)).alias("b"),
    ).where(F.col("s").isNotNull() & F.col("project_id").isNotNull())
    left = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    right = base.select(*[F.col(c).alias(f"b_{c}") for c in base.columns]).select(
        "*", F.explode(F.array(F.col("b_b") - 1, F.col("b_b"), F.col("b_b") + 1)).alias("probe"))
    cond = ((F.col("a_project_id") == F.col("b_project_id")) & (F.col("a_s") == F.col("b_s"))
            & (F.col("a_b") == F.col("probe")) & (F.col("a_issue_id") < F.col("b_issue_id"))
            & (F.abs(F.col("a_t") - F.col("b_t")) <= F.lit(width * 1_000_000)))
    pairs = left.join(right, cond)
    return pairs.select(
        F.col("a_issue_id").alias("issue_id_a"), F.col("b_issue_id").alias("issue_id_b"),
        F.col("a_issue_key").alias("issue_key_a"), F.col("b_issue_key").alias("issue_key_b"),
        F.floor(F.abs(F.col("a_t") - F.col("b_t")) / F.lit(3_600_000_000)).cast("bigint").alias("hours_apart"),
    )


def issue_tree_rollup(current_issues_full: DataFrame) -> DataFrame:
    """Per top-level issue: size, depth, open count and logged hours of its subtree."""
    nodes = current_issues_full.select("issue_id", "parent_issue_id")
    roots = resolve_roots(nodes, "issue_id", "parent_issue_id")
    members = current_issues_full.join(roots, current_issues_full["issue_id"] == roots["node"]) \
        .where(F.col("root").isNotNull())
    agg = members.groupBy(F.col("root").alias("root_issue_id")).agg(
        F.count(F.lit(1)).alias("subtree_issues"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(~F.col("is_resolved")).alias("open_issues"),
        F.sum("time_spent_hours").cast("decimal(30,2)").alias("time_spent_hours"))
    keys = current_issues_full.select(F.col("issue_id").alias("root_issue_id"), F.col("issue_key").alias("root_issue_key"))
    return agg.join(keys, "root_issue_id").select(
        "root_issue_id", "root_issue_key", "subtree_issues", "max_depth", "open_issues", "time_spent_hours")


def approx_median_days_to_resolve(stg_issues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate (lower) median resolution days per assignee over resolved issues."""
    return (stg_issues.where(F.col("is_resolved"))
            .groupBy("assignee").agg(
                F.count(F.lit(1)).alias("resolved_count"),
                F.percentile_approx("days_to_resolve", 0.5, accuracy).cast("int").alias("approx_median_days")))


def approx_resolution_quantiles(current_issues_full: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of resolution hours per project and
    priority label."""
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")).cast("double") / F.lit(3_600_000_000.0)
    q = (current_issues_full.where(F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("created_at")))
         .groupBy("project_id", "priority_label")
         .agg(F.count(F.lit(1)).alias("issues"), approx_quantiles(hours, [0.5, 0.9, 0.99]).alias("q")))
    return q.select("project_id", "priority_label", "issues",
                    F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
                    F.col("q")[2].alias("p99_hours"))
