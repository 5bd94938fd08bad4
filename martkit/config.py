"""Shared settings: the pinned clock and where jobs keep the tables they store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# The clock every age computation uses unless a caller passes another one.  One value is
# used for a whole build so that every table agrees on "today".
DEFAULT_AS_OF = _dt.datetime(2024, 2, 1, 0, 0, 0)

# Session setting that names the shared folder where jobs store tables.  When it is unset,
# the cluster's checkpoint folder (``spark.checkpoint.dir``) is used.
TABLE_ROOT_CONF = "martkit.table.root"


def use_utc(spark: SparkSession) -> None:
    """Reports are defined on UTC calendar days and months; pin the session zone to UTC.

    Spark resolves the zone of date and time expressions when a DataFrame is built, so jobs
    call this before building their plans.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_of_literal(as_of: _dt.datetime | str | None) -> str:
    """Render a clock value as a UTC timestamp literal understood by ``F.to_timestamp``."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return as_of
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and lineage cuts.

    Reads ``martkit.table.root`` first, then ``spark.checkpoint.dir``; whoever sets them
    names storage that every executor can reach.  The session's warehouse folder comes last.
    Its default lies on the driver's own disk, so on a cluster it is only taken if it is not
    a folder of the local file system.
    """
    root = spark.conf.get(TABLE_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "")
        on_disk = "://" not in root or root.startswith("file:")
        if not root or (on_disk and not spark.conf.get("spark.master", "local").startswith("local")):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir (or martkit.table.root) "
                "to storage that every executor can reach"
            )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: when the context has no checkpoint folder,
    use ``spark.checkpoint.dir`` or, if that is unset too, a folder under the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_root(spark)}/checkpoints"
        sc.setCheckpointDir(folder)
