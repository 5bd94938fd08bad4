"""Entry points of the streaming jobs: each runs its query over everything landed under
``source_dir`` (resuming from its checkpoint) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import use_utc
from martkit.jobs.storage import default_root
from martkit.operators.merge import read_state
from martkit.streaming import streams as ST
from martkit.streaming.bursts import session_bursts_stream


def stream_stage_sessions(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    path = ST.stage_sessions_stream(spark, source_dir, root or default_root(spark, source_dir))
    return spark.read.parquet(path)


def stream_user_session_summary(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    table = ST.user_session_summary_stream(spark, source_dir, root or default_root(spark, source_dir))
    return ST.read_user_session_summary(spark, table)


def stream_product_feedback_counts(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    table = ST.product_feedback_counts_stream(spark, source_dir, root or default_root(spark, source_dir))
    return (read_state(spark, table, ST.COUNTS_SCHEMA).where(F.col("reviews") > 0)
            .select("product_id", "reviews", "rated", "rating_sum", "positive"))


def stream_issue_current_state(spark: SparkSession, source_dir: str, as_of=None, root=None) -> DataFrame:
    return ST.issue_current_state_stream(spark, source_dir, root or default_root(spark, source_dir), as_of)


def stream_hourly_signins(spark: SparkSession, source_dir: str, min_sessions: int = 3, root=None) -> DataFrame:
    table = ST.hourly_signins_stream(spark, source_dir, root or default_root(spark, source_dir))
    return (ST.read_hourly_signins(spark, table).where(F.col("sessions") >= min_sessions)
            .select("user_id", "window_start", "sessions"))


def stream_source_freshness(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    table = ST.source_freshness_stream(spark, source_dir, root or default_root(spark, source_dir))
    return read_state(spark, table, ST.FRESHNESS_SCHEMA).select("source_name", "latest_synced_at", "row_count")


def stream_session_bursts(spark: SparkSession, source_dir: str, gap_seconds: int = 1800, root=None) -> DataFrame:
    """Runs of two or more sign-ins by one user, each less than the gap after the one before."""
    use_utc(spark)
    return session_bursts_stream(spark, source_dir, root or default_root(spark, source_dir), gap_seconds)
