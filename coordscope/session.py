"""Spark session settings and the shared work folder for written tables.

All jobs write their artifacts (lookups, feature tables, fitted models) below one folder that
every executor can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
a local session without that setting gets a fresh folder under /tmp for the life of the process.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, ANSI arithmetic, adaptive execution with skew
# splitting of joins and coalescing of small shuffle partitions.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORK_DIR_CONF = "spark.coordscope.work.dir"


def get_session(master: str | None = None, app_name: str = "coordscope", **conf: str) -> SparkSession:
    """Return the active session (or build one) with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session (idempotent)."""
    for key, value in SESSION_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running session stay as they are
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one only for a local session without it."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.coordscope.work.dir`` if set, else below the checkpoint folder."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    path = base.rstrip("/") + "/coordscope"
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def table_path(sf_dir: str, name: str) -> str:
    """Path of one parquet table inside a folder of tables."""
    return os.path.join(sf_dir, f"{name}.parquet")


_SHIPPED_CONF = "spark.coordscope.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    The package folder is zipped on the driver and handed to ``SparkContext.addPyFile``, which
    copies it to every executor; jobs that run Python code (the forest and the density fit)
    call this before they start.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pkg-", dir="/tmp")
    archive = shutil.make_archive(os.path.join(staging, "coordscope"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="coordscope")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
