"""Spark session settings and the shared work folder.

Jobs that land intermediate or published tables write them below the folder
the cluster names in ``spark.checkpoint.dir``, so every executor sees them and
lineage can be cut by reading them back.  A folder is created only for a local
session that has none set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings of sessions built here: UTC for displayed times, AQE for runtime
# coalescing and skew-join splitting (Spark's defaults too).  The jobs do not
# depend on them: stamps are parsed in UTC explicitly and writes pass their
# own overwrite mode.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "tidewire",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the job settings; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; when unset, a local session gets a fresh folder of
    its own, while a cluster session fails, since a machine-local folder is
    not visible to its executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="tidewire-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
