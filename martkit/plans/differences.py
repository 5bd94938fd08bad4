"""Rows that differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.config import ensure_checkpoint_dir

# Rows are dealt into this many parts by hash; parts with equal digests are not looked at again.
PARTS = 1 << 16


def comparable(df: DataFrame) -> list[Column]:
    """The columns of ``df`` as they are compared: doubles rounded to 6 decimals, everything else as it is."""
    # Adding zero turns a negative zero into a plain one.
    return [(F.round(f.name, 6) + F.lit(0.0)).alias(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name)
            for f in df.schema]


def _digests(df: DataFrame, name: str) -> DataFrame:
    """Number of rows and sum of row hashes of each part; the order of rows doesn't matter, but repeats do."""
    return (df.groupBy("_part").agg(F.count("*").alias(name), F.sum(F.col("_hash").cast("decimal(38,0)")).alias(f"{name}_digest")))


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sizes of two versions of a table (``rows_before``, ``rows_after``), and the rows that only one of them has.

    Differing rows come with ``_build`` ("before" or "after") and ``_copies``: of three equal rows against two, one
    is left over.  NULL equals NULL.  Both versions are summed up in ``PARTS`` digests first; only rows of
    parts whose digests differ are shuffled and compared in full.
    """
    columns = after.columns
    old, new = (df.select(*comparable(df.select(columns)))
                .withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int"))
                .withColumn("_hash", F.xxhash64(F.lit("second"), *columns)) for df in (before, after))
    ensure_checkpoint_dir(after.sparkSession)
    parts = _digests(old, "before").join(_digests(new, "after"), "_part", "full").checkpoint()
    sizes = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"rows_{c}") for c in ("before", "after")])
    # At most PARTS small numbers, so a broadcast is safe.
    changed = F.broadcast(parts.where("not (before <=> after and before_digest <=> after_digest)").select("_part"))
    rows = [df.join(changed, "_part", "left_semi").select(*columns, F.lit(sign).alias("_sign")) for df, sign in ((old, -1), (new, 1))]
    left = rows[0].unionAll(rows[1]).groupBy(*columns).agg(F.sum("_sign").alias("_sign")).where("_sign != 0")
    return sizes, left.select("*", F.when(F.col("_sign") < 0, "before").otherwise("after").alias("_build"),
                              F.abs("_sign").alias("_copies")).drop("_sign")
