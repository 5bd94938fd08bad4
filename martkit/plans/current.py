"""Current state and history of synced records, and duplicate profiles of the sources.

The loader re-syncs a changed record under the same key and sometimes lands exact copies.
Staging keeps every row; these jobs resolve versions instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.config import ensure_checkpoint_dir
from martkit.functions import scalars as S
from martkit.operators.cleaning import not_flagged
from martkit.operators.versions import copy_counts, drop_exact_copies, duplicate_keys, latest_version, validity_intervals
from martkit.operators.merge import read_state
from martkit.plans import staging as STG
from martkit.plans.incremental import AppliedDays, apply_increments, on_days
from martkit.sources.schemas import DELETED, SOURCE_KEYS, SYNCED_AT

ACCOUNTS_CURRENT_COLUMNS = [
    "account_id", "account_name", "account_type", "owner_id", "parent_account_id", "industry",
    "annual_revenue", "billing_country", "account_source", "account_age_days", "created_at",
    "last_modified_at", "synced_at",
]

ISSUES_CURRENT_COLUMNS = [
    "issue_id", "issue_key", "priority_label", "assignee", "created_at", "resolved_at",
    "is_resolved", "days_to_resolve", "time_spent_hours", "synced_at",
]

LONG_TEXTS = ["description", "environment"]


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """Latest synced raw version per account id (ties: latest modification)."""
    return latest_version(accounts, ["id"], [SYNCED_AT, "last_modified_date"])


def accounts_current(accounts: DataFrame, as_of=None, columns=None) -> DataFrame:
    """Current accounts: the latest version per id, dropped when that version is deleted;
    an older deleted version does not matter.  Staging rules apply to the chosen row."""
    staged = STG.stg_accounts(latest_accounts(accounts), as_of)
    return staged.select(*(columns or ACCOUNTS_CURRENT_COLUMNS))


def latest_issues(issues: DataFrame) -> DataFrame:
    return latest_version(issues, ["id"], [SYNCED_AT, "updated"])


def issues_current_full(issues: DataFrame, as_of=None) -> DataFrame:
    """The staged issue columns, but for the long texts, of the latest live version of each issue
    id.  No report needs these texts, so they are neither read nor shuffled."""
    latest = latest_issues(issues.drop(*LONG_TEXTS))
    blank = {name: F.lit(None).cast("string") for name in LONG_TEXTS}
    return STG.stg_issues(latest.withColumns(blank), as_of).drop(*LONG_TEXTS)


def issues_current(issues: DataFrame, as_of=None) -> DataFrame:
    return issues_current_full(issues, as_of).select(*ISSUES_CURRENT_COLUMNS)


def latest_financial_lines(financial_lines: DataFrame) -> DataFrame:
    """Latest upload of each spreadsheet line: greatest file modification time (ISO text
    read as a timestamp), then greatest sync time."""
    modified = F.try_to_timestamp(F.col("_modified"))
    return latest_version(financial_lines, ["_file", "_line"], [modified, SYNCED_AT],
                          order_names=["_modified_ts", SYNCED_AT])


def financial_lines_latest_upload(financial_lines: DataFrame) -> DataFrame:
    """Stage only the latest upload of each line, so a re-uploaded file counts once."""
    return STG.stg_financials(latest_financial_lines(financial_lines))


def accounts_history(accounts: DataFrame) -> DataFrame:
    """Type-2 history: one row per distinct synced version of each account id, valid from
    its sync time until the next version's."""
    versions = drop_exact_copies(accounts)
    shaped = versions.select(
        F.col("id").alias("account_id"),
        F.col("name").alias("account_name"),
        F.col("type").alias("account_type"),
        "owner_id", "industry", "billing_country",
        (~(not_flagged("is_deleted") & not_flagged(DELETED))).alias("is_deleted_version"),
        F.col(SYNCED_AT).alias("valid_from"),
        F.col("last_modified_date").alias("_modified"),
        F.struct(*[F.col(c) for c in accounts.columns]).alias("_row"),
    )
    order = [F.col("valid_from").asc(), F.col("_modified").asc(), F.col("_row").asc()]
    out = validity_intervals(shaped, "account_id", "valid_from", order)
    return out.select("account_id", "account_name", "account_type", "owner_id", "industry",
                      "billing_country", "is_deleted_version", "valid_from", "valid_to", "is_current")


def key_text(name: str) -> F.Column:
    """A source's key rendered as text; the financial pair as ``_file::_line``."""
    cols = SOURCE_KEYS[name]
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return S.composite_key(*cols)


def duplicate_source_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Keys on two or more rows per source, with the number of distinct whole rows."""
    parts = [duplicate_keys(df, key_text(name)).select(F.lit(name).alias("source_name"), "*")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_exact_copies(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: rows in, distinct rows out and copies removed."""
    parts = [copy_counts(df).select(F.lit(name).alias("source_name"), "rows_in", "rows_out")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", (F.col("rows_in") - F.col("rows_out")).alias("copies_removed"))


# Stored current state and history ------------------------------------------------------------

def merged_current(spark, raw: DataFrame, root: str, name: str, keys, order) -> DataFrame:
    """Merge the raw rows synced since the last run into a current-state table keyed by
    ``keys`` (latest version per key, deleted versions kept as tombstones) and return the
    stored latest versions."""
    path = f"{root}/current/{name}/state"
    apply_increments(spark, raw, path, f"{root}/current/{name}/days", keys=keys, order=order)
    return read_state(spark, path, raw.schema)


def stored_accounts_current(spark, accounts: DataFrame, root: str, as_of=None) -> DataFrame:
    latest = merged_current(spark, accounts, root, "accounts", ["id"], [SYNCED_AT, "last_modified_date"])
    return STG.stg_accounts(latest, as_of).select(*ACCOUNTS_CURRENT_COLUMNS)


def stored_issues_current(spark, issues: DataFrame, root: str, as_of=None) -> DataFrame:
    latest = merged_current(spark, issues, root, "issues", ["id"], [SYNCED_AT, "updated"])
    return STG.stg_issues(latest, as_of).select(*ISSUES_CURRENT_COLUMNS)


def stored_accounts_history(spark, accounts: DataFrame, root: str) -> DataFrame:
    """Append the account versions not yet in the history table (distinct whole rows; a
    re-run on the same input adds nothing), then give every version its validity interval:
    a newer version closes the previous one.  Versions may land in any order."""
    path = f"{root}/history/accounts/versions"
    log = AppliedDays(spark, f"{root}/history/accounts/days")
    days = log.grown(accounts)
    new = drop_exact_copies(on_days(accounts, days))
    try:
        existing = on_days(spark.read.schema(accounts.schema).parquet(path), days)
    except AnalysisException:
        existing = None
    if existing is not None:
        # Only days of which more rows have landed are compared with the stored versions.
        same = F.lit(True)
        for c in accounts.columns:
            same = same & new[c].eqNullSafe(existing[c])
        new = new.join(existing, same, "left_anti")
    ensure_checkpoint_dir(spark)
    new.checkpoint().write.mode("append").parquet(path)
    if days:
        log.record(days)
    return accounts_history(spark.read.schema(accounts.schema).parquet(path))


SECRETS = ["jwt"]


def write_deduplicated(store, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Store a deduplicated copy of each source (one row per set of exact copies) and report
    rows in, rows out and copies removed per source."""
    parts = []
    for name, df in sources.items():
        # Copies are told by the whole row, but a secret is never stored.
        store.write(f"{name}_deduplicated", drop_exact_copies(df).drop(*SECRETS))
        out = store.read(f"{name}_deduplicated")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("source_name"), "rows_in",
            out.agg(F.count(F.lit(1))).scalar().alias("rows_out")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select("*", (F.col("rows_in") - F.col("rows_out")).alias("copies_removed"))
