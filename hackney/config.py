"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# All trip times are UTC instants; calendar parts, dates and text
# parsing must not depend on the cluster's default zone.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates and parsing are stable."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder under which materialized tables are written.

    This is the session's warehouse directory, which a cluster points at
    shared storage.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for streaming checkpoints and lineage cuts.

    This is ``spark.checkpoint.dir`` when the cluster names one.  Without
    it, checkpoints go under the warehouse folder, which is shared storage
    as well; never a machine-local temporary folder, which would not
    survive the loss of an executor or the driver.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
    return root.rstrip("/")


def run_key(*parts: str) -> str:
    """Short stable digest naming per-input state folders."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]

