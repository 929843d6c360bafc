"""Spark session settings the warehouse jobs are written for."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplake", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, ANSI mode and adaptive execution on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context).
    It must be reachable by every executor; there is no local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/shoplake/{job}-{uuid.uuid4().hex[:12]}"


def home_dir(spark: SparkSession, root: str, job: str) -> str:
    """The folder where a job keeps what must outlive a run: landed batches, watermarks, tables and exports.

    It lies under the setting ``spark.shoplake.home``, or else under the shared folder, and is the same in every run
    over the shop tables in ``root``; tables in other folders have homes of their own.
    """
    base = spark.conf.get("spark.shoplake.home", None) or f"{shared_dir(spark)}/shoplake/home"
    return f"{base.rstrip('/')}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}/{job}"
