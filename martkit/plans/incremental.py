"""Incremental loaders: feedback by sync time, the session upsert, the customer 360
refresh and month-partitioned staged tables.

Each loader keeps, in a small log beside its table, how many source rows it has applied of each
day of sync time.  A run reads the days of which the source now has more rows, so that a row is
picked up however late it lands and whatever its sync time, and applies them in batches.  Because a
batch is merged as "latest version per key", reading a row again, or replaying a batch after a
stop, gives the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import ensure_checkpoint_dir
from martkit.operators.cleaning import not_flagged
from martkit.operators.merge import current_buckets, merge_latest, read_state, replace_keys
from martkit.plans import marts as M
from martkit.plans import staging as STG
from martkit.sources.schemas import DELETED, SYNCED_AT
from martkit.sources.tables import write_partitioned

UNDATED = "none"
DAYS_SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("n", T.LongType()),
                            T.StructField("applied_at", T.TimestampType())])


def sync_day() -> Column:
    """The day of a row's sync time as text; rows without one form a day of their own."""
    return F.coalesce(F.date_format(SYNCED_AT, "yyyy-MM-dd"), F.lit(UNDATED))


class AppliedDays:
    """Append-only log, under ``path``, of the source rows applied per day of sync time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def grown(self, source: DataFrame) -> dict[str, int]:
        """The days of which ``source`` has more rows than were applied, with its counts (one entry
        per calendar day, so they are collected)."""
        now = {r["day"]: r["n"] for r in source.groupBy(sync_day().alias("day")).agg(F.count("*").alias("n")).collect()}
        try:
            done = {r["day"]: r["n"] for r in self.spark.read.schema(DAYS_SCHEMA).parquet(self.path)
                    .groupBy("day").agg(F.max("n").alias("n")).collect()}
        except AnalysisException:
            done = {}
        return {day: n for day, n in sorted(now.items()) if n > done.get(day, 0)}

    def record(self, days: dict[str, int]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(day, n, now) for day, n in days.items()]
        self.spark.createDataFrame(rows, DAYS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def on_days(source: DataFrame, days) -> DataFrame:
    """The rows of ``source`` synced on ``days``.  Their range reaches the file scan."""
    dated = sorted(day for day in days if day != UNDATED)
    rows = source.where(sync_day().isin(list(days)))
    if dated and UNDATED not in days:
        last = _dt.date.fromisoformat(dated[-1]) + _dt.timedelta(days=1)
        rows = rows.where((F.col(SYNCED_AT) >= F.lit(dated[0]).cast("timestamp"))
                          & (F.col(SYNCED_AT) < F.lit(last.isoformat()).cast("timestamp")))
    return rows


def _quarter(day: str) -> str:
    return day if day == UNDATED else f"{day[:4]}-{(int(day[5:7]) - 1) // 3}"


def apply_increments(spark: SparkSession, source: DataFrame, state_path: str, log_path: str,
                     keys, order, prepare=lambda df: df, max_batches: int | None = None) -> int:
    """Merge the source rows not yet applied into the state table, a quarter's days at a time.

    ``prepare`` shapes raw rows before they are stored (e.g. drops a secret).  Returns the
    number of batches applied.
    """
    log = AppliedDays(spark, log_path)
    batches: dict[str, dict[str, int]] = {}
    for day, n in log.grown(source).items():
        batches.setdefault(_quarter(day), {})[day] = n
    chosen = list(batches.values())[:max_batches]
    for days in chosen:
        merge_latest(spark, state_path, prepare(on_days(source, days)), keys, order)
        log.record(days)
    return len(chosen)


def feedback_state_path(root: str) -> str:
    return f"{root}/incremental/feedback/state"


def feedback_incremental_load(spark: SparkSession, feedback: DataFrame, root: str,
                              max_batches: int | None = None) -> DataFrame:
    """Load feedback incrementally by sync time and return the staged table: per loader
    row number the latest synced version, dropped if deleted, staged like the feedback
    staging job (so exact copies appear once)."""
    path = feedback_state_path(root)
    apply_increments(spark, feedback, path, f"{root}/incremental/feedback/days",
                     keys=["_row"], order=[SYNCED_AT], max_batches=max_batches)
    return STG.stg_feedback(read_state(spark, path, feedback.schema))


def sessions_upsert(spark: SparkSession, sessions: DataFrame, root: str,
                    max_batches: int | None = None) -> DataFrame:
    """Upsert session documents by id, keeping the latest version and removing expired
    (deleted) ones.  The raw token is dropped before anything is stored."""
    path = f"{root}/incremental/sessions/state"
    keep = ["_id", "user_id", SYNCED_AT, DELETED]
    apply_increments(spark, sessions, path, f"{root}/incremental/sessions/days",
                     keys=["_id"], order=[SYNCED_AT], prepare=lambda df: df.select(*keep),
                     max_batches=max_batches)
    state = read_state(spark, path, sessions.select(*keep).schema).where(not_flagged(DELETED))
    return state.select(F.col("_id").alias("session_id"), "user_id",
                        F.lit("[REDACTED]").alias("jwt_masked"), F.col(SYNCED_AT).alias("synced_at"))


REFRESH_COLUMNS = ["account_id", "total_feedback_count", "avg_rating", "positive_feedback_pct",
                   "active_session_count", "customer_health_score", "health_tier"]


def touched_accounts(accounts: DataFrame, feedback: DataFrame, sessions: DataFrame) -> DataFrame:
    """Account ids with any of the account, feedback or session rows given; NULL if an account row has none."""
    return (accounts.select(F.col("id").alias("account_id"))
            .unionByName(feedback.select(F.col("customer_id").alias("account_id")).where("account_id is not null"))
            .unionByName(sessions.select(F.col("user_id").alias("account_id")).where("account_id is not null"))
            .distinct())


def customer_360_refresh(spark: SparkSession, accounts: DataFrame, feedback: DataFrame,
                         sessions: DataFrame, root: str, as_of=None) -> DataFrame:
    """Refresh the stored customer 360 table for the accounts touched since the last run.

    Touched ids select all of their rows in the three sources (semi joins before the
    aggregations) and their rows are recomputed.  Only the buckets of the stored table that
    these accounts lie in are written again.  The table is stored with all columns of the
    mart; the main figures are returned.  Each source has its own log of applied days.
    """
    folder = f"{root}/incremental/customer_360"
    sources = {"accounts": accounts, "feedback": feedback, "sessions": sessions}
    logs = {name: AppliedDays(spark, f"{folder}/days_{name}") for name in sources}
    grown = {name: logs[name].grown(df) for name, df in sources.items()}
    ensure_checkpoint_dir(spark)
    ids = touched_accounts(*(on_days(df, grown[name]) for name, df in sources.items())).checkpoint()
    first = not current_buckets(spark, f"{folder}/state")

    def touched(rows: DataFrame, column: str) -> DataFrame:
        named = ids.select(F.col("account_id").alias("_touched"))
        return rows if first else rows.join(named, F.col(column).eqNullSafe(F.col("_touched")), "left_semi")

    fresh = M.customer_360(touched(STG.stg_accounts(accounts, as_of), "account_id"),
                           stg_feedback=touched(STG.stg_feedback(feedback), "customer_id"),
                           stg_sessions=touched(STG.stg_sessions(sessions), "user_id"))
    if any(grown.values()):
        replace_keys(spark, f"{folder}/state", ids, fresh, "account_id")
    for name, days in grown.items():
        if days:
            logs[name].record(days)
    return read_state(spark, f"{folder}/state", fresh.schema).select(*REFRESH_COLUMNS)


def partitioned_staging(spark: SparkSession, stg_feedback: DataFrame, stg_sessions: DataFrame,
                        root: str) -> DataFrame:
    """Store staged feedback and sessions partitioned by calendar month (of the feedback
    date and of the sync time), replacing only the months present in the input; report the
    rows stored per table and month."""
    out = None
    for name, df, date_col in (("stg_feedback", stg_feedback, "feedback_date"),
                               ("stg_sessions", stg_sessions, "synced_at")):
        path = f"{root}/partitioned/{name}"
        monthly = df.select("*", F.date_format(date_col, "yyyy-MM").alias("month"))
        write_partitioned(monthly, path, "month")
        try:
            written = spark.read.schema(monthly.schema).parquet(path)
        except AnalysisException:
            written = spark.createDataFrame([], monthly.schema)
        stored = (written.groupBy(F.col("month").cast("string").alias("month"))
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("table_name"), "month", "row_count"))
        out = stored if out is None else out.unionByName(stored)
    return out
