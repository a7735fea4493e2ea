"""Session helpers: the shared work folder and reliable checkpoints.

Jobs that materialise intermediate data (checkpoints, snapshots, stream
state) write below the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session; only a local session without one gets a fresh
folder of its own.  ``localCheckpoint`` is never used: its blocks live on
executors and die with them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    Order: the SparkContext's checkpoint folder, then ``spark.checkpoint.dir``.
    A local session with neither gets a new folder under the system temp
    folder; a cluster session without one is an error, as a machine-local
    folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _looks_like_uuid(os.path.basename(current.rstrip("/"))) else current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="freightbook-")
    sc.setCheckpointDir(configured)
    return configured


def _looks_like_uuid(name: str) -> bool:
    try:
        uuid.UUID(name)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job, below the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(_as_local_path(root), "freightbook", f"{purpose}-{uuid.uuid4().hex[:12]}")
    make_folder(spark, path)
    return path


def _located(spark: SparkSession, path: str):
    """The file system that Spark would read ``path`` from, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark would read it from."""
    files, located = _located(spark, path)
    return files.exists(located)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path`` that a finished Spark write left."""
    files, located = _located(spark, path)
    if not files.exists(located):
        return []
    below = [f.getPath() for f in files.listStatus(located) if f.isDirectory()]
    return sorted(p.getName() for p in below if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def make_folder(spark: SparkSession, path: str) -> str:
    """Make a folder where Spark would look for ``path``; returns it with its scheme, as executors need it."""
    files, located = _located(spark, path)
    files.mkdirs(located)
    return files.makeQualified(located).toString()


def _as_local_path(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Survives the loss of executors, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Settings the jobs are written for on a large cluster.  AQE re-plans joins
# from measured sizes (broadcast when small, shuffled otherwise), coalesces
# small shuffle partitions and splits skewed ones; the partition sizes keep
# each task's share of a shuffle well inside executor memory.
CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Settings that must be given when the application starts (spark-submit
# --conf): checkpoints of finished reports are removed once no DataFrame
# refers to them, so the shared folder does not grow with every run.
SUBMIT_SETTINGS: dict[str, str] = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set ``CLUSTER_SETTINGS`` (and any overrides) on a session."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
