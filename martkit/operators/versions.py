"""Operators over synced record versions: latest version per key, exact copies,
conflicting versions and validity intervals.

Picking the latest version is an aggregation (``max`` of a struct that starts with the
ordering columns), not a window: Spark combines it inside each task before the shuffle, so
a key that holds a large share of all rows is reduced to one row per task early and never
lands whole in one task.  The struct carries every other column after the ordering ones,
which makes the choice deterministic even between differing rows tied on the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   order_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared in turn).

    ``order`` items may be expressions; name them through ``order_names`` so that they are
    not carried into the output.  Output columns are those of ``df`` in their order.
    """
    keys = list(keys)
    exprs, names = [], []
    for i, o in enumerate(order):
        if isinstance(o, str):
            exprs.append(F.col(o))
            names.append(o)
        else:
            names.append(order_names[i] if order_names else f"_order{i}")
            exprs.append(o)
    sort_fields = [e.alias(f"_o{i}") for i, e in enumerate(exprs)]
    payload = [F.col(c).alias(c) for c in df.columns if c not in keys]
    packed = F.struct(*sort_fields, *payload)
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns])


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def copy_counts(df: DataFrame) -> DataFrame:
    """Rows in and distinct rows out, as a one-row DataFrame, from a single scan: rows are
    grouped by their whole content, then the groups are counted and their sizes summed."""
    per_row = df.groupBy(*[F.col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
                       F.count(F.lit(1)).alias("rows_out"))


def duplicate_keys(df: DataFrame, key: Column, key_name: str = "key_value") -> DataFrame:
    """Key values on two or more rows, with their row count and number of distinct rows.

    Two aggregations, both partial before their shuffles: first per key and distinct row, told by its
    64-bit hash so that no whole row is shuffled, then per key.
    """
    columns = [F.col(c) for c in df.columns]
    # A hash passes over nulls, so it also takes in which columns are null.
    row = F.xxhash64(*columns, F.array(*[c.isNull() for c in columns]))
    per_row = df.groupBy(key.alias(key_name), row.alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key_name)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("row_count") >= 2))


def validity_intervals(versions: DataFrame, key: str, valid_from: str,
                       order: Sequence[Column]) -> DataFrame:
    """Add ``valid_to`` (the next version's ``valid_from``, NULL for the last) and
    ``is_current`` to one row per version.

    The window is partitioned by key; its size per key is the number of distinct versions
    of one record, not the number of synced rows.
    """
    w = Window.partitionBy(key).orderBy(*order)
    nxt = F.lead(F.col(valid_from)).over(w)
    return versions.select("*", nxt.alias("valid_to")).select(
        "*", F.col("valid_to").isNull().alias("is_current"))
