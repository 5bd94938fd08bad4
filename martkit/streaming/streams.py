"""Structured Streaming versions of the loaders and running summaries.

Sources are file streams over the landing folder: every Parquet file whose name starts
with the table name (``<name>*.parquet``) is one arrival, read once, with the declared
schema.  Every query keeps a checkpoint, so a restarted query resumes after the last
committed micro-batch and neither loses nor repeats rows.  Sinks are either the
exactly-once file sink (append-only staging) or ``foreachBatch`` upserts into stored
tables keyed by the output key, which are idempotent when a batch is replayed after a
failure.

By default a query processes everything available and stops (``availableNow``); pass a
``processingTime`` trigger such as ``"1 minute"`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import ensure_checkpoint_dir
from martkit.functions.scalars import object_id_time
from martkit.operators.cleaning import not_flagged
from martkit.operators.merge import merge_latest, read_state, read_touched
from martkit.operators.versions import latest_version
from martkit.plans import staging as STG
from martkit.plans.current import ISSUES_CURRENT_COLUMNS
from martkit.sources.schemas import DELETED, SOURCES, SYNCED_AT


def landing_pattern(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SOURCES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_pattern(source_dir, name))


def _run(writer, trigger: str | None) -> None:
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    query = writer.start()
    if not trigger:
        query.awaitTermination()


def upsert_sink(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> Callable:
    """A ``foreachBatch`` function merging each micro-batch into the table at ``path``,
    keeping per key the row with the greatest ``order`` values."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, path, batch, keys, order)
    return apply


def stage_sessions_stream(spark: SparkSession, source_dir: str, root: str, trigger: str | None = None,
                          files_per_batch: int | None = None) -> str:
    """Stage session documents as they land into an append-only staged table (the file
    sink's commit log makes the output exactly-once).  The token column is never read."""
    staged = STG.stg_sessions(read_stream(spark, source_dir, "sessions", files_per_batch))
    out = f"{root}/streams/stg_sessions/table"
    _run(staged.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{root}/streams/stg_sessions/checkpoint").outputMode("append"), trigger)
    return out


SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("active_session_count", T.LongType()),
    T.StructField("first_seen_at", T.TimestampType()), T.StructField("last_seen_at", T.TimestampType()),
    T.StructField("_version", T.LongType()),
])


def user_session_summary_stream(spark: SparkSession, source_dir: str, root: str, trigger: str | None = None,
                                files_per_batch: int | None = None) -> str:
    """Keep the per-user session summary up to date.

    A streaming aggregation holds one state row per user (count, first and last load time
    of live rows); each micro-batch's updated rows are upserted into the summary table, the
    later batch winning.
    """
    live = STG.stg_sessions(read_stream(spark, source_dir, "sessions", files_per_batch))
    agg = live.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_session_count"),
                                      F.min("synced_at").alias("first_seen_at"),
                                      F.max("synced_at").alias("last_seen_at"))
    table = f"{root}/streams/user_session_summary/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table, batch.select("*", F.lit(batch_id).cast("long").alias("_version")),
                     ["user_id"], ["_version"])

    _run(agg.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{root}/streams/user_session_summary/checkpoint"), trigger)
    return table


def read_user_session_summary(spark: SparkSession, table: str) -> DataFrame:
    state = read_state(spark, table, SUMMARY_SCHEMA)
    return state.select("user_id", "active_session_count",
                        (F.col("active_session_count") > 1).alias("has_multiple_sessions"),
                        "first_seen_at", "last_seen_at")


def product_feedback_counts_stream(spark: SparkSession, source_dir: str, root: str, trigger: str | None = None,
                                   files_per_batch: int | None = None) -> str:
    """Running per-product review counts from the feedback stream, each loader row number
    counted once: of its live versions, the one synced first.

    Per micro-batch, only the buckets of the per-row table that the batch touches are read:
    the counted versions of the batch's row numbers before and after the batch give a
    per-product delta (+1 for a newly counted version, -1 for one it replaces), which is
    added to the counts; then the batch is merged into the per-row table.  The counts carry
    the id of the batch that last changed them, so a batch replayed after a failure is not
    counted twice, and the per-row merge is idempotent.
    """
    rows_table = f"{root}/streams/product_feedback_counts/rows"
    counts_table = f"{root}/streams/product_feedback_counts/table"
    feedback = read_stream(spark, source_dir, "feedback", files_per_batch)
    live = feedback.where(not_flagged(DELETED)).select(
        "_row", "product_id", "rating", SYNCED_AT,
        (-F.unix_micros(F.col(SYNCED_AT))).alias("_earliest"))
    row_schema = T.StructType([
        T.StructField("_row", T.LongType()), T.StructField("product_id", T.StringType()),
        T.StructField("rating", T.IntegerType()), T.StructField(SYNCED_AT, T.TimestampType()),
        T.StructField("_earliest", T.LongType())])
    measures = ("reviews", "rated", "rating_sum", "positive")

    def contribution(rows: DataFrame, sign: int) -> DataFrame:
        r = F.col("rating")
        return rows.select("product_id", F.lit(sign).alias("reviews"),
                           F.when(r.isNotNull(), sign).otherwise(0).alias("rated"),
                           (F.coalesce(r, F.lit(0)) * sign).alias("rating_sum"),
                           F.when(r >= 4, sign).otherwise(0).alias("positive"))

    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            counts = read_state(spark, counts_table, COUNTS_SCHEMA)
            applied = counts.agg(F.max("_version")).first()[0]
            if applied is None or applied < batch_id:
                keys = batch.select("_row").distinct()
                before = read_touched(spark, rows_table, row_schema, keys, ["_row"]).join(keys, "_row", "left_semi")
                after = latest_version(before.unionByName(batch), ["_row"], ["_earliest"])
                delta = (contribution(after, 1).unionByName(contribution(before, -1))
                         .groupBy("product_id").agg(*[F.sum(m).alias(m) for m in measures]))
                old = counts.select(F.col("product_id").alias("o_product"), *[F.col(m).alias(f"o_{m}") for m in measures])
                joined = delta.join(old, delta["product_id"].eqNullSafe(old["o_product"]), "left")
                updated = joined.select(
                    "product_id",
                    *[(F.coalesce(F.col(f"o_{m}"), F.lit(0)) + F.col(m)).cast("bigint").alias(m) for m in measures],
                    F.lit(batch_id).cast("long").alias("_version")).checkpoint()
                merge_latest(spark, counts_table, updated, ["product_id"], ["_version"])
            merge_latest(spark, rows_table, batch, ["_row"], ["_earliest"])
        batch.unpersist()

    _run(live.writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{root}/streams/product_feedback_counts/checkpoint"), trigger)
    return counts_table


COUNTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("reviews", T.LongType()),
    T.StructField("rated", T.LongType()), T.StructField("rating_sum", T.LongType()),
    T.StructField("positive", T.LongType()), T.StructField("_version", T.LongType())])


def issue_current_state_stream(spark: SparkSession, source_dir: str, root: str, as_of=None,
                               trigger: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the ticket change stream to a current-state table keyed by issue id.

    A version replaces the stored one only when it was synced later (then updated later);
    deleted versions are kept as tombstones so that an older version arriving afterwards
    cannot bring a deleted ticket back.  Returns the staged current tickets.
    """
    table = f"{root}/streams/issue_current_state/table"
    issues = read_stream(spark, source_dir, "issues", files_per_batch)
    _run(issues.writeStream.foreachBatch(upsert_sink(spark, table, ["id"], [SYNCED_AT, "updated"]))
         .option("checkpointLocation", f"{root}/streams/issue_current_state/checkpoint"), trigger)
    state = read_state(spark, table, SOURCES["issues"])
    return STG.stg_issues(state, as_of).select(*ISSUES_CURRENT_COLUMNS)


def hourly_signins_stream(spark: SparkSession, source_dir: str, root: str,
                          trigger: str | None = None, files_per_batch: int | None = None) -> str:
    """Hourly sign-ins per user by event time (the creation second of the session id).

    The stream keeps one row per session id in a stored table, so that an id counts once and a
    document counts however late it lands; ``read_hourly_signins`` counts the stored ids.
    """
    table = f"{root}/streams/hourly_signins/table"
    sessions = read_stream(spark, source_dir, "sessions", files_per_batch)
    events = (sessions.select("_id", "user_id", object_id_time("_id").alias("event_time"), SYNCED_AT)
              .where(F.col("event_time").isNotNull()))
    _run(events.writeStream.foreachBatch(upsert_sink(spark, table, ["_id"], [SYNCED_AT]))
         .option("checkpointLocation", f"{root}/streams/hourly_signins/checkpoint"), trigger)
    return table


SIGNIN_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField(SYNCED_AT, T.TimestampType())])


def read_hourly_signins(spark: SparkSession, table: str) -> DataFrame:
    return (read_state(spark, table, SIGNIN_SCHEMA)
            .groupBy("user_id", F.window("event_time", "1 hour").alias("w")).agg(F.count("*").alias("sessions"))
            .select("user_id", F.col("w.start").alias("window_start"), "sessions"))


def source_freshness_stream(spark: SparkSession, source_dir: str, root: str, trigger: str | None = None,
                            names=("accounts", "feedback", "sessions", "issues", "financial_lines")) -> str:
    """Latest load time and rows read per source, from the five streams unioned."""
    table = f"{root}/streams/source_freshness/table"
    union = None
    for name in names:
        part = read_stream(spark, source_dir, name).select(F.lit(name).alias("source_name"), F.col(SYNCED_AT))
        union = part if union is None else union.unionByName(part)
    agg = union.groupBy("source_name").agg(F.max(SYNCED_AT).alias("latest_synced_at"),
                                           F.count(F.lit(1)).alias("row_count"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table, batch.select("*", F.lit(batch_id).cast("long").alias("_version")),
                     ["source_name"], ["_version"])

    _run(agg.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{root}/streams/source_freshness/checkpoint"), trigger)
    return table


FRESHNESS_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("latest_synced_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()), T.StructField("_version", T.LongType())])
