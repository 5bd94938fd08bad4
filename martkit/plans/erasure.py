"""Erasing customers from the tables of a build.

The staged tables that name customers are written anew without them, and the marts over these are
rebuilt, all under the same build id.  Every step can be repeated, so a stopped erasure is finished
by running it again.  Table versions that were replaced stay in the store's folders until the
storage's own retention policy removes them; readers no longer get them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.cleaning import not_flagged
from martkit.plans import builds as B
from martkit.plans.current import latest_accounts
from martkit.plans.customers import repair_feedback_customers
from martkit.sources.schemas import DELETED
from martkit.sources.tables import TableStore

MARTS_WITH_CUSTOMERS = ("customer_360", "product_feedback", "revenue_vs_sentiment")


def deleted_customers(accounts: DataFrame) -> DataFrame:
    """``account_id`` of the accounts whose latest version is deleted in the CRM or by the loader."""
    live = not_flagged("is_deleted") & not_flagged(DELETED)
    return latest_accounts(accounts).where(~live & F.col("id").isNotNull()).select(F.col("id").alias("account_id"))


def without_customers(staged: dict[str, DataFrame], known: DataFrame, gone: DataFrame) -> dict[str, DataFrame]:
    """The staged accounts, feedback and sessions without the customers in ``gone`` (``account_id``).

    ``known`` holds every ``account_id`` there has been: a padded or shortened id in the feedback is
    traced to its account through it.  Rows without a customer stay, and so do child accounts, whose
    parent becomes NULL.
    """
    accounts, feedback, sessions = (staged[name] for name in ("stg_accounts", "stg_feedback", "stg_sessions"))
    gone = gone.where("account_id is not null").distinct()
    parents = gone.select(F.col("account_id").alias("_parent"))
    kept = accounts.join(gone, "account_id", "left_anti").join(parents, F.col("parent_account_id") == F.col("_parent"), "left")
    kept = kept.withColumn("parent_account_id", F.when(F.col("_parent").isNull(), F.col("parent_account_id")))
    traced = repair_feedback_customers(known, feedback).join(gone, "account_id", "left_anti")
    return {
        "stg_accounts": kept.select(accounts.columns),
        # An id that was never an account can only be listed as it is written.
        "stg_feedback": traced.join(parents, F.col("customer_id") == F.col("_parent"), "left_anti").select(feedback.columns),
        "stg_sessions": sessions.join(parents, F.col("user_id") == F.col("_parent"), "left_anti"),
    }


def forget_customers(store: TableStore, build_id: str, accounts: DataFrame, gone: DataFrame, as_of=None) -> DataFrame:
    """Erase the customers in ``gone`` from the ten tables of a full build; returns ``rows_before`` and
    ``rows_after`` per table.  ``accounts`` are the CRM's rows, deleted ones included."""
    # One row per table, kept apart from the log, which the erasure adds to.
    before = store.spark.createDataFrame(B.listing(store, build_id, B.STAGED + B.MARTS).collect(), B.LISTING)
    names = ("stg_accounts", "stg_feedback", "stg_sessions")
    known = accounts.select(F.col("id").alias("account_id"))
    kept = without_customers({name: store.read(name, build_id) for name in names}, known, gone)
    for name, rows in kept.items():
        store.write(name, rows, build_id, as_of)
    B.run_build(store, {}, MARTS_WITH_CUSTOMERS, as_of, build_id)
    after = B.listing(store, build_id, B.STAGED + B.MARTS)
    return (before.withColumnRenamed("row_count", "rows_before")
            .join(after.withColumnRenamed("row_count", "rows_after"), "table_name"))
