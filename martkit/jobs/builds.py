"""Entry points that store tables: builds, declared tests, invariants and the incremental
loaders.  They take ``(spark, source_dir)``; tables go under ``root`` or, by default, under
``<shared folder>/martkit`` (see :func:`martkit.config.shared_root`)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import as_of_literal, use_utc
from martkit.plans import builds as B
from martkit.plans import differences as D
from martkit.plans import erasure as E
from martkit.plans import incremental as INC
from martkit.plans import marts as M
from martkit.plans import publishing as P
from martkit.plans import staging as STG
from martkit.plans import summaries as SUM
from martkit.sources.reader import read_source
from martkit.sources.schemas import SYNCED_AT, SYNCED_SOURCES
from martkit.sources.tables import TableStore
from martkit.jobs import core
from martkit.jobs.storage import default_root, table_store


def _sources(spark, source_dir):
    return {name: read_source(spark, source_dir, name) for name in SYNCED_SOURCES}


def _build(spark, source_dir, tables, as_of=None, root=None) -> DataFrame:
    store = table_store(spark, source_dir, root)
    build_id = B.run_build(store, _sources(spark, source_dir), tables, as_of)
    return B.listing(store, build_id, tables)


def build_staging_tables(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    """Run the five staging jobs and store stg_accounts ... stg_financials."""
    return _build(spark, source_dir, B.STAGED, as_of, root)


def build_all_models(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    """Stage the five sources and build the five marts: ten stored tables, one clock."""
    return _build(spark, source_dir, B.STAGED + B.MARTS, as_of, root)


def build_customer_360_selected(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    return _build(spark, source_dir, ("stg_accounts", "stg_feedback", "stg_sessions", "customer_360"), as_of, root)


def build_finance_selected(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    return _build(spark, source_dir, ("stg_financials", "stg_feedback", "financial_overview",
                                      "revenue_vs_sentiment"), as_of, root)


def build_engineering_selected(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    """Stage issues, build the engineering mart and store its declared test results."""
    store = table_store(spark, source_dir, root)
    tables = ("stg_issues", "engineering_health")
    build_id = B.run_build(store, _sources(spark, source_dir), tables, as_of)
    results = B.declared_tests(None, store.read("engineering_health", build_id))
    store.write("engineering_health_tests", results, build_id, as_of_literal(as_of))
    return B.listing(store, build_id, tables)


def resume_build(spark: SparkSession, source_dir: str, as_of=None, build_id: str | None = None,
                 root=None) -> DataFrame:
    """Finish a full build that stopped part-way, with the stopped run's clock.

    Without ``build_id`` the newest build that set out to write all ten tables is resumed.
    When it has finished, or there is none, a new full build runs.
    """
    store = table_store(spark, source_dir, root)
    everything = B.STAGED + B.MARTS
    full = store.builds().where(F.size(F.array_except(F.array(*map(F.lit, everything)), "tables")) == 0)
    if build_id is not None:
        full = full.where(F.col("build_id") == build_id)
    last = full.orderBy(F.col("started_at").desc(), "build_id").first()
    if last is not None and (build_id is not None or set(everything) - set(store.completed(last.build_id))):
        build_id, as_of = last.build_id, last.as_of
    elif build_id is not None:
        raise KeyError(f"no full build {build_id!r} was started under {store.root}")
    build_id = B.run_build(store, _sources(spark, source_dir), everything, as_of, build_id, skip_completed=True)
    return B.listing(store, build_id, everything)


def _full_build(spark, source_dir, as_of, root) -> dict[str, str]:
    """Run a full build; return where each of its tables is stored."""
    store = table_store(spark, source_dir, root)
    build_id = B.run_build(store, _sources(spark, source_dir), B.STAGED + B.MARTS, as_of)
    return {name: store.path_of(name, build_id) for name in B.STAGED + B.MARTS}


def profile_stored_tables(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    """Run a full build and describe every column of its tables; stored as column_profile."""
    profiles = [P.column_profile(name, spark.read.parquet(path))
                for name, path in _full_build(spark, source_dir, as_of, root).items()]
    store = table_store(spark, source_dir, root)
    store.write("column_profile", reduce(DataFrame.unionByName, profiles))
    return store.read("column_profile")


def publish_reporting_schemas(spark: SparkSession, source_dir: str, target_schema: str = "DBT_DEV",
                              schemas: Mapping[str, str] | None = None, as_of=None, root=None) -> DataFrame:
    """Run a full build and publish its staged relations as views and its marts as tables.

    ``schemas`` names a schema of their own for chosen relations; all others lie in
    ``target_schema``.
    """
    published = [P.publish_relation(spark, P.schema_of(name, target_schema, schemas or {}), name, path, name in B.STAGED)
                 for name, path in _full_build(spark, source_dir, as_of, root).items()]
    return reduce(DataFrame.unionByName, published)


def run_declared_tests(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """The four declared column tests, stored as a table and returned."""
    results = B.declared_tests(core.product_feedback_plan(spark, source_dir),
                               core.engineering_health_plan(spark, source_dir))
    store = table_store(spark, source_dir, root)
    store.write("declared_test_results", results)
    return store.read("declared_test_results")


def build_invariants(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Check the laws of the built marts over the same sources and clock."""
    src = _sources(spark, source_dir)
    clock = as_of_literal(as_of)
    staged = {name: job(src[source], clock) for name, (source, job) in B.STAGING_JOBS.items()}
    c360 = M.customer_360(staged["stg_accounts"], stg_feedback=staged["stg_feedback"],
                          stg_sessions=staged["stg_sessions"])
    overview = M.financial_overview(staged["stg_financials"])
    marts = {
        "customer_360": c360,
        "product_feedback": M.product_feedback(staged["stg_feedback"]),
        "financial_overview": overview,
        "revenue_vs_sentiment": M.revenue_vs_sentiment(overview, staged["stg_feedback"]),
        "engineering_health": M.engineering_health(stg_issues=staged["stg_issues"]),
    }
    secrets = src["sessions"].select(F.col("jwt").alias("secret"))
    leaks = B.secret_leaks({**staged, **marts}, secrets)
    return B.invariants(staged["stg_accounts"], c360, SUM.assignee_issue_summary(staged["stg_issues"]),
                        overview, leaks)


def feedback_incremental_load(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    return INC.feedback_incremental_load(spark, read_source(spark, source_dir, "feedback"),
                                         root or default_root(spark, source_dir))


def sessions_upsert(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    return INC.sessions_upsert(spark, read_source(spark, source_dir, "sessions"), root or default_root(spark, source_dir))


def customer_360_refresh(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    return INC.customer_360_refresh(spark, read_source(spark, source_dir, "accounts"),
                                    read_source(spark, source_dir, "feedback"),
                                    read_source(spark, source_dir, "sessions"),
                                    root or default_root(spark, source_dir), as_of)


def partitioned_mart_write(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    return INC.partitioned_staging(spark, STG.stg_feedback(read_source(spark, source_dir, "feedback")),
                                   STG.stg_sessions(read_source(spark, source_dir, "sessions")),
                                   root or default_root(spark, source_dir))


def compare_builds(store: TableStore, before: str, after: str, tables=B.STAGED + B.MARTS) -> DataFrame:
    """Store the rows that differ between two builds, as ``<table>_differences``, and count them per table."""
    parts = []
    for name in tables:
        sizes, rows = D.changed_rows(store.read(name, before), store.read(name, after))
        path, _ = store.write_version(f"{name}_differences", rows, count=False)
        only = store.spark.read.parquet(path).agg(*[
            F.coalesce(F.sum(F.when(F.col("_build") == side, F.col("_copies"))), F.lit(0)).alias(f"only_{side}") for side in ("before", "after")])
        parts.append(sizes.select(F.lit(name).alias("table_name"), "*", *[only.select(c).scalar().alias(c) for c in only.columns]))
    return reduce(DataFrame.unionByName, parts)


def build_differences(spark: SparkSession, source_dir: str, split: str = "2024-02-01 00:00:00", as_of=None, root=None) -> DataFrame:
    """What the rows synced since ``split`` change in each table: builds everything without them and with them, in a
    store of its own, stores the differing rows and returns their number per table."""
    use_utc(spark)
    store, sources = TableStore(spark, f"{root or default_root(spark, source_dir)}/compared"), _sources(spark, source_dir)
    earlier = {name: df.where(F.col(SYNCED_AT) < F.to_timestamp(F.lit(split))) for name, df in sources.items()}
    builds = [B.run_build(store, rows, B.STAGED + B.MARTS, as_of) for rows in (earlier, sources)]
    return compare_builds(store, *builds)


def forget_customers(spark: SparkSession, source_dir: str, customers: Iterable[str] | None = None, as_of=None,
                     root=None) -> DataFrame:
    """Run a full build and erase customers from its ten tables: those with the given account ids, or by
    default all whose latest version is deleted in the CRM.  Returns each table's rows before and after."""
    use_utc(spark)
    store, sources, clock = table_store(spark, source_dir, root), _sources(spark, source_dir), as_of_literal(as_of)
    gone = (E.deleted_customers(sources["accounts"]) if customers is None
            else spark.createDataFrame([(c,) for c in customers], "account_id string"))
    build_id = B.run_build(store, sources, B.STAGED + B.MARTS, clock)
    return E.forget_customers(store, build_id, sources["accounts"], gone, clock)
