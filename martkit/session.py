"""A Spark session configured for the reporting jobs.

The settings matter at scale, not on a laptop:

* adaptive execution re-plans at run time: it picks a broadcast join only when a side turns
  out small, coalesces small shuffle partitions, and splits a skewed partition of a join
  (a customer or assignee holding a large share of the rows) into several tasks;
* shuffle partitions and file splits are sized so that one task handles about 128 MB;
* the session zone is UTC, the zone every report is defined in.

A checkpoint folder is never invented here: on a cluster it must name shared storage, so it
is taken from ``spark.checkpoint.dir`` as the deployment sets it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "martkit", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` is the initial number of shuffle partitions; adaptive execution
    coalesces it down at run time, so size it for the largest input (about input bytes /
    128 MB), not for the smallest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return spark
