"""Session settings and the shared storage the jobs use.

Iterative jobs cut their lineage with reliable ``checkpoint()`` into the
folder the cluster names in ``spark.checkpoint.dir``; job outputs default to
a ``pagesignals-output`` folder in it unless ``pagesignals.output.dir`` is set.
The library never picks a machine-local folder itself: without either
setting it raises.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "pagesignals") -> SparkSession.Builder:
    """A session builder with the settings the jobs are written for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``pagesignals.output.dir`` or a folder under the checkpoint dir.

    It is the same in every application, so a rerun replaces earlier output.
    """
    configured = spark.conf.get("pagesignals.output.dir", None)
    if configured:
        return configured.rstrip("/")
    # The context checkpoints into a new subfolder for each application.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return shared.rstrip("/") + "/pagesignals-output"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, absolute, without a trailing slash."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def dataset_output(spark: SparkSession, dataset_dir: str, name: str) -> str:
    """Output path of table ``name`` derived from the input folder ``dataset_dir``."""
    full = qualified(spark, dataset_dir)
    tag = full.rpartition("/")[2] or "data"
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:8]
    return f"{output_root(spark)}/{tag}-{digest}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: writes to the shared folder and cuts the lineage.

    The frame is cached while its checkpoint is written so that it is
    computed once, not once for the action and again for the checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def written(df: DataFrame) -> DataFrame:
    """The rows, written as a new table in the shared checkpoint folder and read from there.

    Cuts the lineage like :func:`materialize`, in one job; Spark knows the size of the table, so
    that small ones are broadcast in joins without being shuffled first.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
