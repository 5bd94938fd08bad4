"""Declared schemas of the landed source tables.

Every synced table carries the loader's sync time and soft-delete flag.  The staging jobs
read each source through these schemas: a missing column is an error, extra columns are
ignored, and every declared column is cast to its declared type on entry.
"""

from __future__ import annotations

from pyspark.sql import types as T

SYNCED_AT = "_loader_synced"
DELETED = "_loader_deleted"

MONEY = T.DecimalType(18, 2)

_SYNC_FIELDS = [
    T.StructField(SYNCED_AT, T.TimestampType()),
    T.StructField(DELETED, T.BooleanType()),
]


def _struct(*fields: tuple[str, T.DataType], synced: bool = True) -> T.StructType:
    cols = [T.StructField(name, dtype) for name, dtype in fields]
    return T.StructType(cols + (_SYNC_FIELDS if synced else []))


S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()

ACCOUNTS = _struct(
    ("id", S), ("name", S), ("type", S), ("owner_id", S), ("parent_id", S), ("industry", S),
    ("annual_revenue", MONEY), ("number_of_employees", I), ("billing_city", S),
    ("billing_state", S), ("billing_country", S), ("billing_postal_code", S), ("phone", S),
    ("website", S), ("account_source", S), ("rating", S), ("sla_c", S),
    ("customer_priority_c", S), ("active_c", S), ("created_date", TS),
    ("last_modified_date", TS), ("last_activity_date", D), ("last_viewed_date", TS),
    ("is_deleted", B),
)

FEEDBACK = _struct(
    ("_row", L), ("feedback_id", S), ("customer_id", S), ("product_id", S), ("rating", I),
    ("comment", S), ("feedback_date", D),
)

SESSIONS = _struct(("_id", S), ("user_id", S), ("jwt", S))

ISSUES = _struct(
    ("id", L), ("key", S), ("parent_id", L), ("project", L), ("issue_type", L), ("status", L),
    ("status_category", L), ("priority", L), ("assignee", S), ("reporter", S), ("creator", S),
    ("summary", S), ("description", S), ("environment", S), ("created", TS), ("updated", TS),
    ("resolved", TS), ("due_date", D), ("status_category_changed", TS), ("time_spent", L),
    ("original_estimate", L), ("remaining_estimate", L),
)

FINANCIAL_LINES = _struct(
    ("_file", S), ("_line", L), ("_modified", S), ("id", L), ("report_date", S),
    ("revenue", MONEY), ("expenses", MONEY),
)

CATALOG_RELATIONS = _struct(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("table_type", S),
    ("row_count", L), ("created", TS), ("last_altered", TS),
    synced=False,
)

MODEL_MANIFEST = _struct(
    ("unique_id", S), ("resource_type", S), ("name", S), ("alias", S), ("schema_name", S),
    ("materialized", S),
    synced=False,
)

# Source name -> declared schema.  The names double as the file names under a source
# folder (``<name>.parquet``) and as the ``source_name`` values of the source reports.
SOURCES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "feedback": FEEDBACK,
    "sessions": SESSIONS,
    "issues": ISSUES,
    "financial_lines": FINANCIAL_LINES,
    "catalog_relations": CATALOG_RELATIONS,
    "model_manifest": MODEL_MANIFEST,
}

# The five synced business sources, in report order.
SYNCED_SOURCES = ("accounts", "feedback", "sessions", "issues", "financial_lines")

# Key columns of each synced source, as documented by the source systems.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("id",),
    "feedback": ("_row",),
    "sessions": ("_id",),
    "issues": ("id",),
    "financial_lines": ("_file", "_line"),
}
