"""Builds that store tables: staging, the full build, selected builds and resumption.

A build stages the sources, stores the five staged tables, then builds the marts from the
stored staged tables (which also cuts the lineage between the layers).  Summaries are never
stored.  Every table of one build shares one clock value and one build id; the store's log
records both, so a stopped build can be finished later with the same clock.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import as_of_literal
from martkit.functions.marks import text_marks
from martkit.plans import checks as Q
from martkit.plans import marts as M
from martkit.plans import staging as STG
from martkit.sources.tables import TableStore

STAGED = ("stg_accounts", "stg_feedback", "stg_sessions", "stg_issues", "stg_financials")
MARTS = ("customer_360", "product_feedback", "financial_overview", "revenue_vs_sentiment",
         "engineering_health")

# Which source each staging job reads, and how it stages it.
STAGING_JOBS: dict[str, tuple[str, Callable]] = {
    "stg_accounts": ("accounts", lambda df, as_of: STG.stg_accounts(df, as_of)),
    "stg_feedback": ("feedback", lambda df, as_of: STG.stg_feedback(df)),
    "stg_sessions": ("sessions", lambda df, as_of: STG.stg_sessions(df)),
    "stg_issues": ("issues", lambda df, as_of: STG.stg_issues(df, as_of)),
    "stg_financials": ("financial_lines", lambda df, as_of: STG.stg_financials(df)),
}


def _mart_jobs(store: TableStore, build_id: str) -> dict[str, Callable[[], DataFrame]]:
    """Each mart built from the tables that the same build stored, whatever other jobs have
    published since."""
    def read(name: str) -> DataFrame:
        return store.read(name, build_id)

    return {
        "customer_360": lambda: M.customer_360(read("stg_accounts"), stg_feedback=read("stg_feedback"),
                                               stg_sessions=read("stg_sessions")),
        "product_feedback": lambda: M.product_feedback(read("stg_feedback")),
        "revenue_vs_sentiment": lambda: M.revenue_vs_sentiment(read("financial_overview"), read("stg_feedback")),
        "engineering_health": lambda: M.engineering_health(stg_issues=read("stg_issues")),
    }


LISTING = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def listing(store: TableStore, build_id: str, names) -> DataFrame:
    """Stored tables of a build with their row counts, read from the store's log."""
    log = store.log().where((F.col("build_id") == build_id) & F.col("table_name").isin(list(names)))
    return (log.groupBy("table_name").agg(F.max_by("row_count", "written_at").alias("row_count"))
            .select("table_name", "row_count"))


def run_build(store: TableStore, sources: Mapping[str, DataFrame], tables, as_of=None,
              build_id: str | None = None, skip_completed: bool = False) -> str:
    """Write the given staged tables and marts, staging first, in dependency order.

    With ``skip_completed`` the tables already published by ``build_id`` are kept, so a
    stopped build is finished rather than redone.  Returns the build id.
    """
    clock = as_of_literal(as_of)
    resumed = skip_completed and build_id is not None
    build_id = build_id or uuid.uuid4().hex
    if not resumed:
        store.start_build(build_id, tables, clock)
    done = store.completed(build_id) if resumed else {}
    for name in STAGED:
        if name in tables and name not in done:
            source, job = STAGING_JOBS[name]
            store.write(name, job(sources[source], clock), build_id, clock)
    marts = _mart_jobs(store, build_id)
    for name in MARTS:
        if name in tables and name not in done:
            if name == "financial_overview":
                # Both branches of the overview read these totals; keep them while writing.
                periods = M.overview_periods(store.read("stg_financials", build_id)).persist()
                try:
                    store.write(name, M.overview_trends(periods), build_id, clock)
                finally:
                    periods.unpersist()
            else:
                store.write(name, marts[name](), build_id, clock)
    return build_id


def declared_tests(product_mart: DataFrame | None, engineering_mart: DataFrame | None) -> DataFrame:
    """The four declared column tests of the marts, one row each, with failing rows counted."""
    parts = []
    if product_mart is not None:
        parts += [("product_feedback", "product_id", "unique", Q.check_unique(product_mart, "product_id")),
                  ("product_feedback", "product_id", "not_null", Q.check_not_null(product_mart, "product_id"))]
    if engineering_mart is not None:
        parts += [("engineering_health", "open_issues", "unique", Q.check_unique(engineering_mart, "open_issues")),
                  ("engineering_health", "open_issues", "not_null", Q.check_not_null(engineering_mart, "open_issues"))]
    out = None
    for model, column, test, rows in parts:
        one = rows.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
            "failures", (F.col("failures") == 0).alias("passed"))
        out = one if out is None else out.unionByName(one)
    return out


def secret_leaks(tables: Mapping[str, DataFrame], secrets: DataFrame, min_length: int = 20) -> DataFrame:
    """String cells of the given tables that equal or contain a secret of ``min_length`` or
    more characters; returns (table_name, column_name, leaks), never the secret.

    A cell that contains a secret also has the secret's marks (see :mod:`martkit.functions.marks`).
    So only marks are shuffled: one for each secret, and the distinct ones of all cells.  Texts
    are read again for the marks that both sides have, and confirmed with a substring test.
    """
    cells = None
    for table, df in tables.items():
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if texts:
            # All text columns of a table come from one pass over it.
            found = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in texts]))
            part = df.select(F.lit(table).alias("table_name"), found.alias("_text")).select("table_name", "_text.*")
            part = part.where(F.length("cell") >= min_length)
            cells = part if cells is None else cells.unionByName(part)
    spark = secrets.sparkSession
    if cells is None:
        return spark.createDataFrame([], "table_name string, column_name string, leaks bigint")
    marks = text_marks(min_length)
    marked = cells.select("*", F.explode(marks("cell")).alias("mark"))
    s = (secrets.select("secret").where(F.length("secret") >= min_length)
         .select("secret", F.get(marks(F.right("secret", F.lit(min_length))), F.lit(0)).alias("mark")))
    shared = F.broadcast(s.select("mark").distinct().join(marked.select("mark").distinct(), "mark"))
    hits = (marked.join(shared, "mark").join(s.join(shared, "mark").distinct(), "mark")
            .where(F.instr(F.col("cell"), F.col("secret")) > 0))
    return (hits.select("table_name", "column_name", "cell").distinct()
            .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("leaks")))


def invariants(stg_accounts: DataFrame, c360: DataFrame, issue_summary: DataFrame, overview: DataFrame,
               token_leaks: DataFrame) -> DataFrame:
    """Laws the built marts keep, one row per law with ``passed``."""
    spark = c360.sparkSession
    one = spark.range(1)
    last = overview.agg(F.max_by(F.col("cumulative_revenue"), F.struct(
        F.col("report_date").isNull(), F.col("report_date"), F.col("source_file").isNull(),
        F.col("source_file"))).alias("last"), F.sum("total_revenue").alias("total"))
    laws = {
        "customer_360_rows": c360.agg(F.count(F.lit(1))).scalar()
        == stg_accounts.agg(F.count(F.lit(1))).scalar(),
        "issue_balance": issue_summary.where(
            F.col("open_issues") + F.col("resolved_issues") != F.col("total_issues")).agg(
            F.count(F.lit(1))).scalar() == 0,
        "cumulative_total": last.select(F.coalesce(F.col("last") == F.col("total"), F.lit(True))).scalar(),
        "health_tier_range": c360.where(~F.col("customer_health_score").between(0, 100)).agg(
            F.count(F.lit(1))).scalar() == 0,
        "no_token": token_leaks.agg(F.count(F.lit(1))).scalar() == 0,
    }
    out = None
    for law, passed in laws.items():
        row = one.select(F.lit(law).alias("law"), F.coalesce(passed, F.lit(False)).alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out
