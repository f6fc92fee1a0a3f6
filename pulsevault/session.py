"""Session helpers: a tuned SparkSession, UTC time and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "pulsevault", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so one shuffle partition stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All feeds are UTC; pin the session zone so dates and casts agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh temporary folder of its own; a cluster without
    one is an error, since executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="pulsevault-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/pulsevault/{name}/{uuid.uuid4().hex}"


def stable_work_dir(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder under the work root that is the same for the same inputs.

    Jobs whose reruns must be no-ops (insert-only loads, upserts) write here so
    that a second run meets the first run's tables.
    """
    import hashlib

    digest = hashlib.sha1("\x00".join(os.path.abspath(p) if p.startswith("/") else p
                                      for p in parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/pulsevault/{name}/{digest}"
