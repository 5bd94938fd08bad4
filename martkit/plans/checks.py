"""Data checks: declared column tests, source freshness, orphaned relations and
reconciliation reports.

A check returns the offending rows (empty means pass) so that it stays a distributed
DataFrame; summaries of checks report counts, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import as_of_literal
from martkit.functions.scalars import as_of_column, fold_case, try_parse_date
from martkit.operators.cleaning import not_flagged
from martkit.operators.joins import anti_join_not_in
from martkit.sources.schemas import DELETED, SOURCES, SYNCED_AT


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value that occurs more than once, with its number of rows."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str, columns: list[str] | None = None) -> DataFrame:
    """Rows whose column is NULL, projected to ``columns`` (default: the tested column)."""
    return df.where(F.col(col).isNull()).select(*(columns or [col]))


def failures(check: DataFrame) -> DataFrame:
    """The number of rows a check returned, as a one-row DataFrame."""
    return check.agg(F.count(F.lit(1)).alias("failures"))


def source_freshness(sources: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Latest load time, row count and age at the clock, one row per source.

    Soft-deleted rows count: they were loaded too.  No grade is given because the sources
    declare no thresholds.
    """
    clock = as_of_column(as_of_literal(as_of))
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(
            F.max(SYNCED_AT).alias("latest_synced_at"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(name).alias("source_name"), "latest_synced_at", "row_count"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    micros = F.unix_micros(clock) - F.unix_micros(F.col("latest_synced_at"))
    return union.select(
        "source_name", "latest_synced_at", "row_count",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
    )


def orphan_relations(relations: DataFrame, manifest: DataFrame, pattern: str = "dbt_%") -> DataFrame:
    """Relations in project schemas whose name matches no upper-cased manifest alias.

    The schema test is a case-insensitive LIKE, where ``_`` matches any one character.  The
    name test has NOT IN semantics: one NULL alias means no relation is reported.
    Matching uses the table name only, ignoring schema and catalogue.
    """
    in_project = relations.where(F.col("table_schema").ilike(pattern))
    aliases = manifest.select(fold_case("alias").alias("alias_upper"))
    return (anti_join_not_in(in_project, "table_name", aliases, "alias_upper")
            .select("table_schema", "table_name", "table_type"))


def staging_reconciliation(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read, dropped as deleted, dropped for other reasons and kept, per source."""
    parts = []
    for name, df in sources.items():
        deleted = ~not_flagged(DELETED)
        if name == "accounts":
            deleted = deleted | ~not_flagged("is_deleted")
        other = F.lit(False)
        if name == "financial_lines":
            other = ~deleted & F.col("revenue").isNull()
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(deleted).alias("dropped_deleted"),
            F.count_if(other).alias("dropped_other"),
        ).select(F.lit(name).alias("source_name"), "*"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "source_name", "rows_read", "dropped_deleted", "dropped_other",
        (F.col("rows_read") - F.col("dropped_deleted") - F.col("dropped_other")).alias("rows_kept"))


def financial_line_rejects(financial_lines: DataFrame) -> DataFrame:
    """Live lines that staging drops (no revenue) or keeps without a usable date."""
    live = financial_lines.where(not_flagged(DELETED))
    reason = (F.when(F.col("revenue").isNull(), "missing_revenue")
              .when(try_parse_date("report_date").isNull(), "unparseable_date"))
    return (live.select(
        F.col("_file").alias("source_file"),
        F.col("_line").alias("line_number"),
        F.col("report_date").alias("raw_report_date"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull()))


VALIDATION_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


def validate_source_schema(name: str, landed: T.StructType,
                           declared: T.StructType | None = None) -> list[tuple]:
    """Compare a landed schema with the declared one: one finding per declared column.

    Status is ``ok``, ``missing``, ``castable`` (another type that staging casts on entry)
    or ``incompatible``.  This inspects metadata only; no data is read.
    """
    declared = declared if declared is not None else SOURCES[name]
    actual = {f.name: f.dataType for f in landed.fields}
    found = []
    for field in declared.fields:
        have = actual.get(field.name)
        if have is None:
            status = "missing"
        elif have == field.dataType:
            status = "ok"
        elif _castable(have, field.dataType):
            status = "castable"
        else:
            status = "incompatible"
        found.append((name, field.name, field.dataType.simpleString(),
                      have.simpleString() if have is not None else None, status))
    return found


def _castable(have: T.DataType, want: T.DataType) -> bool:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.DoubleType, T.FloatType)
    if isinstance(want, T.StringType):
        return True
    if isinstance(want, numeric) and isinstance(have, numeric):
        return True
    if isinstance(want, (T.TimestampType, T.DateType)) and isinstance(
            have, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType)):
        return True
    return False


def validate_source_schemas(landed: Mapping[str, T.StructType]) -> list[tuple]:
    """Findings for every declared column of every landed source (see
    :func:`validate_source_schema`)."""
    found = []
    for name, schema in landed.items():
        found.extend(validate_source_schema(name, schema))
    return found
