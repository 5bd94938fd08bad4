"""Keyed upserts into a stored table: keep the latest version of every key, tombstones
included, and rewrite only the buckets a batch touches.

The table is split into hash buckets of the key.  Each bucket's current data is one folder,
named in an append-only manifest (``<path>/_manifest``).  Merging a batch reads the current
folders of the touched buckets only, picks the latest version per key over old and new rows
(an aggregation, so a hot key is combined per task before the shuffle), writes the result as
new bucket folders and then appends their names to the manifest.  Nothing is overwritten or
deleted: until the manifest append, readers keep seeing the previous folders, and applying the
same batch twice gives the same table, which makes a restart after a failure safe.  Superseded
folders are left for retention.

The number of buckets belongs to the table and stands in its manifest.  It doubles when the
buckets hold more than ``ROWS_PER_BUCKET`` rows on average; that merge rewrites the whole table,
which happens once each time the table has doubled.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.versions import latest_version

BUCKET = "_bucket"
FEWEST_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000

MANIFEST_SCHEMA = "bucket int, buckets int, folder string, row_count long, written_at timestamp"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def current_buckets(spark: SparkSession, path: str) -> list[Row]:
    """The manifest's newest entry for each bucket of the table (none before the first merge)."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/_manifest")
    except AnalysisException:
        return []
    # Entries from before the number of buckets last grew are out of date.
    newest = Window.partitionBy("bucket").orderBy(F.desc("buckets"), F.desc("written_at"), F.desc("folder"))
    rows = manifest.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n").collect()
    return [r for r in rows if r["buckets"] == max(r["buckets"] for r in rows)] if rows else []


def _read(spark: SparkSession, entries: list[Row], schema: T.StructType) -> DataFrame:
    schema = T.StructType([f for f in schema.fields if f.name != BUCKET])
    folders = [e["folder"] for e in entries if e["row_count"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of the table at ``path`` (empty when nothing was merged yet).
    The bucket column is not part of the result."""
    return _read(spark, current_buckets(spark, path), schema)


def read_touched(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current rows of those buckets that can hold keys of ``batch``."""
    entries = current_buckets(spark, path)
    if not entries:
        return _read(spark, [], schema)
    touched = {r[0] for r in batch.select(bucket_of(keys, entries[0]["buckets"])).distinct().collect()}
    return _read(spark, [e for e in entries if e["bucket"] in touched], schema)


def _rewrite(spark: SparkSession, path: str, changed: DataFrame, schema: T.StructType, keys: Sequence[str],
             combine: Callable[[DataFrame], DataFrame], rows_per_bucket: int) -> None:
    """Replace the buckets that the keys of ``changed`` lie in by ``combine`` of their current rows."""
    entries = current_buckets(spark, path)
    buckets = entries[0]["buckets"] if entries else FEWEST_BUCKETS
    arriving = {r["bucket"]: r["count"] for r in changed.groupBy(bucket_of(keys, buckets).alias("bucket")).count().collect()}
    if not arriving:
        return
    expected, touched = sum(e["row_count"] for e in entries) + sum(arriving.values()), set(arriving)
    if expected > rows_per_bucket * buckets:
        while expected > rows_per_bucket * buckets:
            buckets *= 2
        touched = set(range(buckets))
        old = entries
    else:
        old = [e for e in entries if e["bucket"] in touched]
    version = f"{path}/data/{uuid.uuid4().hex}"
    # Rows are brought together by bucket, so that a bucket is a few files and not one for each task.
    (combine(_read(spark, old, schema)).withColumn(BUCKET, bucket_of(keys, buckets)).hint("rebalance", BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(version))
    stored = T.StructType([*(f for f in schema.fields if f.name != BUCKET), T.StructField(BUCKET, T.IntegerType())])
    counts = {r[BUCKET]: r["count"] for r in spark.read.schema(stored).parquet(version).groupBy(BUCKET).count().collect()}
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    new = [(b, buckets, f"{version}/{BUCKET}={b}", counts.get(b, 0), now) for b in sorted(touched)]
    spark.createDataFrame(new, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_manifest")


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Upsert ``batch`` into the bucketed table at ``path``, keeping per key the row with the
    greatest ``order`` values (ties broken deterministically by the other columns)."""
    _rewrite(spark, path, batch, batch.schema, keys,
             lambda old: latest_version(old.unionByName(batch), list(keys), list(order)), rows_per_bucket)


def replace_keys(spark: SparkSession, path: str, changed: DataFrame, rows: DataFrame, key: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Replace all rows of the table at ``path`` whose ``key`` is in ``changed`` (one column, NULL being a key like
    any other) by ``rows``, whose keys must all be in ``changed``.  A key may have any number of rows, or none."""
    ids = changed.select(F.col(key).alias("_changed"))
    _rewrite(spark, path, changed, rows.schema, [key],
             lambda old: old.join(ids, F.col(key).eqNullSafe(F.col("_changed")), "left_anti").unionByName(rows), rows_per_bucket)
