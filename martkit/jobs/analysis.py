"""Entry points of the jobs that look for patterns over time and between records, taking
``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.config import use_utc
from martkit.plans import current as CUR
from martkit.plans import history as H
from martkit.plans import ratings as RT
from martkit.plans import staging as STG
from martkit.plans import tickets as TK
from martkit.sources.reader import read_source


def _feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return STG.stg_feedback(read_source(spark, source_dir, "feedback"))


def feedback_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feedback row with the account details that were valid on its date."""
    use_utc(spark)
    return H.feedback_account_versions(_feedback(spark, source_dir), read_source(spark, source_dir, "accounts"))


def accounts_two_time_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was valid of each account when, and when it was known."""
    use_utc(spark)
    return H.accounts_two_time_history(read_source(spark, source_dir, "accounts"))


def resolution_survival(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of tickets still open after a number of days, per priority."""
    use_utc(spark)
    return TK.resolution_survival(CUR.issues_current_full(read_source(spark, source_dir, "issues"), as_of))


def ticket_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """People ranked by how much ticket traffic passes through them."""
    return TK.flow_rank(TK.ticket_links(CUR.issues_current_full(read_source(spark, source_dir, "issues"))))


def rating_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods between shifts of each product's ratings."""
    return RT.rating_change_points(_feedback(spark, source_dir))


def product_rating_sequences(spark: SparkSession, source_dir: str, min_share: float = 0.05) -> DataFrame:
    """Orders in which many customers rate products."""
    return RT.product_rating_sequences(_feedback(spark, source_dir), min_share)
