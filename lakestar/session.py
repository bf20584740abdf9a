"""Session set-up and the storage locations jobs write to.

Jobs that publish tables write under a *warehouse* root.  It is taken, in order, from the
session setting ``spark.lakestar.warehouse``, or from ``<spark.checkpoint.dir>/lakestar``,
which on a cluster names a shared folder every executor can reach.  Only a ``local[...]``
session with neither setting falls back to a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.lakestar.warehouse"


def local_session(app: str = "lakestar", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set to a scratch folder only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakestar jobs")
        configured = tempfile.mkdtemp(prefix="lakestar-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        root = base.rstrip("/") + "/lakestar-warehouse"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="lakestar-warehouse-")
    else:
        raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder")
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def source_key(source_dir: str) -> str:
    """Short stable name for a source folder, so two sources never share stored layers."""
    normalized = source_dir.rstrip("/")
    if "://" not in normalized:
        normalized = os.path.abspath(normalized)
    return hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:16]
