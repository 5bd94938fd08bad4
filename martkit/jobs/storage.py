"""Where jobs keep what they store, and how a job publishes its result table.

State of jobs over one source folder lives in its own folder under the shared root, so
loaders over different landings never share a high-water mark or a table.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import as_of_literal, shared_root
from martkit.sources.tables import TableStore

log = logging.getLogger("martkit.jobs")


# Version of the layout of stored state; state written under another layout is not read.
STATE_FORMAT = "v5"


def default_root(spark: SparkSession, source_dir: str) -> str:
    slug = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/martkit/{STATE_FORMAT}/{slug}"


def table_store(spark: SparkSession, source_dir: str, root: str | None = None) -> TableStore:
    return TableStore(spark, f"{root or default_root(spark, source_dir)}/tables")


def publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame, as_of=None,
            root: str | None = None) -> DataFrame:
    """Replace table ``name`` in full with ``df`` and return the stored table."""
    store = table_store(spark, source_dir, root)
    path, _ = store.write_version(name, df, as_of=as_of_literal(as_of), count=False)
    return spark.read.parquet(path)


def publish_checks(spark: SparkSession, source_dir: str, name: str, checks: DataFrame,
                   root: str | None = None) -> None:
    """Store the results of a mart's declared tests beside it and log the failed ones."""
    store = table_store(spark, source_dir, root)
    path, _ = store.write_version(f"{name}_tests", checks, count=False)
    for row in spark.read.parquet(path).where(~F.col("passed")).toLocalIterator():
        log.warning("declared test failed: %s.%s %s (%s rows)", row["model"], row["column_name"],
                    row["test"], row["failures"])
