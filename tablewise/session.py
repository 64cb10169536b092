"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder under the system temp
    directory is registered, which is what tests do.  On a cluster the setting
    is required, since a machine-local folder would not be shared.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tablewise-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no rework.

    Spark removes the files when the result is no longer used, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared work folder (tables written by the jobs live here)."""
    return "/".join([checkpoint_dir(spark), "tablewise", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared work folder."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and read it back, cutting lineage.

    Unlike a local checkpoint this survives the loss of executors.
    """
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when the table is proven small; otherwise a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def completed_children(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders in ``path`` that a finished job has written."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(name for name in names if exists(spark, f"{path}/{name}/_SUCCESS"))


def file_signature(spark: SparkSession, path: str) -> tuple:
    """``(file, size, modified)`` of every file under ``path``: a metadata listing, no scan.

    Changes whenever a file is added, removed or rewritten, so it can key results
    derived from the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))
