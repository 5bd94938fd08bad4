"""Reading landed sources with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import use_utc
from martkit.sources.schemas import SOURCES


class SourceSchemaError(ValueError):
    """A landed source lacks a column its staging job needs."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    Extra columns are ignored; a missing one raises :class:`SourceSchemaError`.  A cast
    to the type a column already has is removed by the optimizer, so filters and column
    pruning still reach the Parquet scan.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceSchemaError(f"{name} is missing declared columns: {', '.join(missing)}")
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if actual[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, source_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one landed source table (``<source_dir>/<name>.parquet``) in full."""
    use_utc(spark)
    schema = schema if schema is not None else SOURCES[name]
    raw = spark.read.parquet(source_path(source_dir, name))
    return conform(raw, schema, name)


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Lazily read several sources; nothing is scanned until an action runs."""
    return {name: read_source(spark, source_dir, name) for name in names}


def scan_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read one landed table at ``location`` (a Parquet file or folder) in full, conformed
    to ``schema``."""
    use_utc(spark)
    return conform(spark.read.parquet(location), schema, location)
