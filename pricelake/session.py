"""Spark session construction and shared work locations."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every pricelake job relies on: zone-free timestamps are
# interpreted in UTC, AQE re-plans joins and coalesces small shuffles, and
# skewed sort-merge joins are split at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "pricelake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession configured for pricelake jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the shared, fault-tolerant location
    for written intermediate tables and streaming checkpoints).  Only a
    local-mode session without the setting gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pricelake needs a shared folder for "
            "written tables and streaming checkpoints"
        )
    root = tempfile.mkdtemp(prefix="pricelake-")
    warnings.warn(f"spark.checkpoint.dir unset; using local folder {root}", stacklevel=2)
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/pricelake/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
