"""Runs of sign-ins by one user in quick succession, kept up to date from the session stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.scalars import object_id_time
from martkit.operators.merge import merge_latest, read_state
from martkit.streaming.streams import _run, read_stream

RUN_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("burst_start", T.TimestampType()),
    T.StructField("burst_end", T.TimestampType()), T.StructField("signins", T.LongType()),
    T.StructField("_version", T.LongType())])
SIGNIN_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("_id", T.StringType()),
    T.StructField("event_time", T.TimestampType())])


def join_runs(runs: DataFrame, gap_seconds: int) -> DataFrame:
    """Joins runs (``user_id``, ``burst_start``, ``burst_end``, ``signins``) of a user that are less than the gap apart.

    Runs are joined within each day first, so that a very active user is a short series of runs when days are
    joined."""
    for keys in (["user_id", "_day"], ["user_id"]):
        runs = runs.withColumn("_day", F.to_date("burst_start"))
        before = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
        reached = F.max("burst_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.unix_micros("burst_start") - F.unix_micros(reached) >= gap_seconds * 1_000_000
        runs = (runs.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("_run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*keys, "_run")
                .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("signins").alias("signins"))
                .select("user_id", "burst_start", "burst_end", "signins"))
    return runs


def session_bursts_stream(spark: SparkSession, source_dir: str, root: str, gap_seconds: int = 1800,
                          trigger: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process what has landed and return every run of two or more sign-ins less than the gap apart.

    Runs of any length are stored.  A micro-batch turns its new sign-ins into runs and joins them with the stored
    runs of the same users, so a late row can extend a run or close the gap between two.  Runs that were absorbed
    by another one stay in the table with no sign-ins.  Stored pairs of user and session id keep a sign-in from
    counting twice; runs carry the id of the batch that last changed them, so a batch repeated after a failure
    changes nothing.  There is no watermark: no row comes too late.
    """
    folder = f"{root}/streams/session_bursts/{gap_seconds}"
    signins_table, runs_table = f"{folder}/signins", f"{folder}/runs"
    sessions = read_stream(spark, source_dir, "sessions", files_per_batch)
    signins = sessions.select("user_id", "_id", object_id_time("_id").alias("event_time")).where("event_time is not null")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        stored = read_state(spark, runs_table, RUN_SCHEMA)
        applied = stored.agg(F.max("_version")).first()[0]
        if applied is None or applied < batch_id:
            known = read_state(spark, signins_table, SIGNIN_SCHEMA)
            fresh = batch.join(known, (batch["_id"] == known["_id"]) & batch["user_id"].eqNullSafe(known["user_id"]), "left_anti")
            users = fresh.select(F.col("user_id").alias("fresh_user")).distinct()
            old = (stored.where("signins > 0").join(users, F.col("user_id").eqNullSafe(F.col("fresh_user")), "left_semi")
                   .select("user_id", "burst_start", "burst_end", "signins"))
            points = fresh.select("user_id", F.col("event_time").alias("burst_start"), F.col("event_time").alias("burst_end"),
                                  F.lit(1).cast("long").alias("signins"))
            # An old start that no joined run has belongs to a run that was absorbed.
            changed = (join_runs(old.unionAll(points), gap_seconds)
                       .unionAll(old.withColumn("signins", F.lit(0).cast("long")))
                       .groupBy("user_id", "burst_start").agg(F.max("burst_end").alias("burst_end"), F.max("signins").alias("signins")))
            merge_latest(spark, runs_table, changed.withColumn("_version", F.lit(batch_id).cast("long")), ["user_id", "burst_start"], ["_version"])
        merge_latest(spark, signins_table, batch, ["user_id", "_id"], ["event_time"])
        batch.unpersist()

    _run(signins.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint"), trigger)
    return read_state(spark, runs_table, RUN_SCHEMA).where("signins >= 2").drop("_version")
