"""Stored tables with atomic publication.

A :class:`TableStore` keeps every table under one shared root folder.  Each write goes to a
fresh version folder ``<root>/<name>/<version>``; only after Spark's job commit succeeds is
a row appended to the store's log (``<root>/_log``).  Readers resolve a table through the
log, so a reader never sees a half-written version, and a stopped build can tell which of
its tables were completed.  Writing a table again replaces it in full: the new version
becomes the current one.  Old version folders are left in place for the storage's own
retention policy; this module never deletes anything.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("build_id", T.StringType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])
BUILD_SCHEMA = "build_id string, as_of string, tables array<string>, started_at timestamp"


class TableStore:
    """Versioned Parquet tables under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def current(self, build_id: str | None = None) -> DataFrame:
        """One log row per table: its latest published version, or the latest by ``build_id``."""
        log = self.log() if build_id is None else self.log().where(F.col("build_id") == build_id)
        w = Window.partitionBy("table_name").orderBy(F.col("written_at").desc(), F.col("path").desc())
        return log.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")

    def write(self, name: str, df: DataFrame, build_id: str | None = None,
              as_of: str | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version of table ``name`` and publish it; return its rows."""
        return self.write_version(name, df, build_id, as_of, partition_by)[1]

    def write_version(self, name: str, df: DataFrame, build_id: str | None = None,
                      as_of: str | None = None, partition_by: list[str] | None = None,
                      count: bool = True) -> tuple[str, int | None]:
        """Write and publish a new version; return its path and row count.

        The row count is read from the Parquet footers of the new files, so it costs no
        pass over the data; ``count=False`` skips it (the log then records NULL).
        """
        build_id = build_id or uuid.uuid4().hex
        path = f"{self.root}/{name}/{build_id}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count() if count else None
        entry = self.spark.createDataFrame(
            [(name, build_id, as_of, path, rows, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
            LOG_SCHEMA,
        )
        entry.coalesce(1).write.mode("append").partitionBy("table_name").parquet(self.log_path)
        return path, rows

    def path_of(self, name: str, build_id: str | None = None) -> str:
        # The log is partitioned by table name, so this lists only the entries of one table.
        rows = self.current(build_id).where(F.col("table_name") == name).select("path").collect()
        if not rows:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return rows[0]["path"]

    def read(self, name: str, build_id: str | None = None) -> DataFrame:
        """The current version of a table, or the one that ``build_id`` wrote."""
        return self.spark.read.parquet(self.path_of(name, build_id))

    def completed(self, build_id: str) -> dict[str, int]:
        """Tables published by ``build_id`` and their row counts."""
        rows = (self.log().where(F.col("build_id") == build_id)
                .select("table_name", "row_count").collect())
        return {r["table_name"]: r["row_count"] for r in rows}

    def start_build(self, build_id: str, tables, as_of: str) -> None:
        """Record which tables a build sets out to write, and its clock value."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(build_id, as_of, list(tables), now)], BUILD_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_builds")

    def builds(self) -> DataFrame:
        """One row per build that was started."""
        try:
            return self.spark.read.schema(BUILD_SCHEMA).parquet(f"{self.root}/_builds")
        except AnalysisException:
            return self.spark.createDataFrame([], BUILD_SCHEMA)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).  Rows are first
    brought together by partition, large ones in several parts, so that few files are written."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))
