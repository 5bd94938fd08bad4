"""What readers of a finished build get: a profile of its columns, and its tables under schema
names of the session's catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2 ** SKETCH_BITS registers keep the error of distinct counts near 1 %.
SKETCH_BITS = 14
# The comment that published relations carry.
PUBLISHED = "Published by martkit"


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Type, rows, NULLs and approximate number of distinct values of every column, in one pass
    over the table."""
    figures = []
    for i, field in enumerate(table.schema.fields):
        value = F.col(f"`{field.name}`")
        digest = F.when(value.isNotNull(), F.xxhash64(value))
        figures += [F.count(value).alias(f"filled_{i}"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(digest, SKETCH_BITS)).alias(f"distinct_{i}")]
    rows = F.array(*(
        F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                 F.col("row_count"), (F.col("row_count") - F.col(f"filled_{i}")).alias("null_count"),
                 F.coalesce(f"distinct_{i}", F.lit(0)).cast("bigint").alias("distinct_count"))
        for i, field in enumerate(table.schema.fields)))
    return table.agg(F.count("*").alias("row_count"), *figures).select(F.lit(name).alias("table_name"), F.inline(rows))


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def publish_relation(spark: SparkSession, schema: str, name: str, path: str, as_view: bool) -> DataFrame:
    """Make the stored table at ``path`` readable as ``schema.name`` and return how many rows its
    readers get.

    Tables are external: publishing again points the name to other files and removes none.  What
    was published carries a comment that says so.  Any other relation of that name, and any table
    that owns its files, is somebody else's and is left alone, with an error.
    """
    relation, files = _quoted(schema, name), _quoted("parquet", path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(schema)}")
    if spark.catalog.tableExists(relation):
        present = spark.catalog.getTable(relation)
        if present.description != PUBLISHED or present.tableType != ("VIEW" if as_view else "EXTERNAL"):
            raise ValueError(f"{relation} exists and was not published by this job")
        if not as_view:
            spark.sql(f"DROP TABLE {relation}")
    if as_view:
        spark.sql(f"CREATE OR REPLACE VIEW {relation} COMMENT '{PUBLISHED}' AS SELECT * FROM {files}")
    else:
        spark.catalog.createTable(relation, path=path, source="parquet", description=PUBLISHED)
    return spark.table(relation).agg(F.count("*").alias("row_count")).select(
        F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"),
        F.lit("VIEW" if as_view else "BASE TABLE").alias("table_type"), "row_count")


def schema_of(name: str, target_schema: str, schemas: Mapping[str, str]) -> str:
    """The schema chosen for a relation, without surrounding spaces, else the target schema."""
    return (schemas.get(name) or "").strip(" ") or target_schema
