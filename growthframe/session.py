"""Session helpers: recommended settings and the shared work folder."""
from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: AQE re-plans joins and partition counts at
# run time and splits skewed shuffle partitions; UTC keeps calendar output stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "growthframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. On a cluster that setting must name a
    shared file system folder; only a local-mode session without the setting gets
    a fresh private folder, which is then registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running growthframe jobs")
    path = tempfile.mkdtemp(prefix="growthframe-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def dataset_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for tables derived from one input folder: ``<work>/growthframe/<key>/<parts>``."""
    import hashlib

    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", tables_dir)  # does not depend on the working directory
    place = tables_dir.rstrip("/") if is_uri else os.path.abspath(tables_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([work_dir(spark), "growthframe", key, *parts])


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared work folder (resolved first), cutting its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint()
