"""Accounts as they were: the version that was valid on a date, and what was known of it when.

The CRM overwrites an account when it changes, but every synced version has landed.  These jobs
keep reports of past periods stable, and reproduce what a report showed at the time.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.cleaning import not_flagged
from martkit.operators.versions import drop_exact_copies
from martkit.sources.schemas import DELETED, SYNCED_AT

DETAILS = ["account_type", "industry", "billing_country", "is_deleted_version"]


def version_details() -> list:
    """The descriptive columns of one raw account version."""
    return [F.col("type").alias("account_type"), F.col("industry"), F.col("billing_country"),
            (~(not_flagged("is_deleted") & not_flagged(DELETED))).alias("is_deleted_version")]


def feedback_account_versions(feedback: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each staged feedback row with the details of its account that were valid at the end of its date.

    Before an account's first version, the first counts; later versions never change earlier dates.
    Rows without a date or a known account have no details.

    All feedback on one account and date gets the same version, so versions are looked up once for each
    such pair: pairs and versions of an account are put in order of their day, and each pair takes the last
    version before it.  An account with a large share of the feedback is one short series of days there, and
    the join back to the feedback splits it by date.
    """
    version = F.struct(F.col(SYNCED_AT).alias("valid_from"), F.col("last_modified_date").alias("modified"),
                       F.struct(*accounts.columns).alias("row"), F.struct(*version_details()).alias("details"))
    # Only the last version of a day is ever valid at its end; the first of all stands for the time before it.
    days = (accounts.groupBy(F.col("id").alias("customer_id"), F.to_date(SYNCED_AT).alias("feedback_date"))
            .agg(F.max(version).alias("last"), F.min(version).alias("first")))
    kept = [F.struct(F.col(f"{c}.valid_from"), F.col(f"{c}.modified"), F.col(f"{c}.details")).alias(c) for c in ("last", "first")]
    pairs = feedback.where("customer_id is not null and feedback_date is not null").select("customer_id", "feedback_date").distinct()
    account = Window.partitionBy("customer_id")
    until = account.orderBy("feedback_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (
        days.select("customer_id", "feedback_date", *kept, F.lit(False).alias("is_pair"))
        .unionByName(pairs.withColumn("is_pair", F.lit(True)), allowMissingColumns=True)
        .select("customer_id", "feedback_date", "is_pair", F.coalesce(
            F.last("last", ignorenulls=True).over(until), F.min("first").over(account)).alias("found"))
        .where("is_pair and found is not null").drop("is_pair"))
    return (feedback.select("feedback_row_id", "customer_id", "feedback_date")
            .join(looked_up, ["customer_id", "feedback_date"], "left")
            .select("feedback_row_id", "customer_id", "feedback_date",
                    *[F.col(f"found.details.{c}").alias(c) for c in DETAILS], F.col("found.valid_from").alias("valid_from")))


class _KnownVersions:
    """Versions of one account in the order in which they became known.

    ``add`` gives the stretches of knowledge that a new version ends.  It replaces the known version of the same
    valid time, or else becomes the end of the one before it; no other version changes."""

    def __init__(self, account):
        self.account, self.times, self.open = account, [], {}

    def _end(self, valid_from, known_to):
        synced, valid_to, known_from = self.open[valid_from]
        if known_to is None or known_from < known_to:
            yield self.account, valid_from, synced, valid_to, known_from, known_to

    def add(self, valid_from, synced):
        at = bisect_left(self.times, valid_from)
        if valid_from in self.open:
            yield from self._end(valid_from, synced)
            valid_to = self.open[valid_from][1]
        else:
            valid_to = self.times[at] if at < len(self.times) else None
            if at:
                before = self.times[at - 1]
                yield from self._end(before, synced)
                self.open[before] = self.open[before][0], valid_from, synced
            insort(self.times, valid_from)
        self.open[valid_from] = synced, valid_to, synced

    def rest(self):
        for valid_from in self.times:
            yield from self._end(valid_from, None)


def accounts_two_time_history(accounts: DataFrame) -> DataFrame:
    """One row per account version and stretch of knowledge in which its validity has the same end.

    A version is valid from its modification until the next one's that is known at the time, and known from
    its sync on.  A version synced later with the same modification time replaces the earlier one.  Ends are
    exclusive and NULL while open.

    Only the two times of each version go through the ordered pass, sorted by account and sync time; each task
    holds those of one account at a time.  A new version ends at most one stretch, so the result has at most two
    rows per version.
    """
    key = ["account_id", "valid_from", "synced"]
    versions = (drop_exact_copies(accounts)
                .select(F.col("id").alias("account_id"), F.col("last_modified_date").alias("valid_from"),
                        F.col(SYNCED_AT).alias("synced"), F.struct(*accounts.columns).alias("row"), F.struct(*version_details()).alias("details"))
                .groupBy(*key).agg(F.max_by("details", "row").alias("details")))
    stretches = T.StructType([T.StructField("account_id", T.StringType())] + [
        T.StructField(c, T.LongType()) for c in ("valid_from", "synced", "valid_to", "known_from", "known_to")])

    def split(batches):
        known, names = _KnownVersions(None), stretches.names

        def table(rows):
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
                [("account_id", pa.string())] + [(c, pa.int64()) for c in names[1:]]))

        for batch in batches:
            rows = []
            for account, valid_from, synced in zip(*(batch.column(c).to_pylist() for c in key)):
                if account != known.account:
                    rows.extend(known.rest())
                    known = _KnownVersions(account)
                rows.extend(known.add(valid_from, synced))
            yield table(rows)
        yield table(known.rest())

    in_order = (versions.select("account_id", *[F.unix_micros(c).alias(c) for c in key[1:]])
                .repartition("account_id").sortWithinPartitions("account_id", "synced", "valid_from"))
    found = in_order.mapInArrow(split, stretches).select(
        "account_id", *[F.timestamp_micros(c).alias(c) for c in stretches.names[1:]])
    return found.join(versions, key).select(
        "account_id", *[F.col(f"details.{c}").alias(c) for c in DETAILS], "valid_from", "valid_to", "known_from", "known_to")
