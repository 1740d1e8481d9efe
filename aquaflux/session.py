"""Session settings and working folders shared by the jobs.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``, a shared file system every executor can
reach. Only a local session without that setting gets a temporary folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days and partitions are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running aquaflux jobs")
    root = tempfile.mkdtemp(prefix="aquaflux-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/aquaflux/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (a metadata call)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path; none where it does not exist."""
    fs, p = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder holds at least one visible file at any depth.

    Names starting with '_' or '.' (commit markers, metadata logs, checksums)
    are not data, as for Spark's own file listing. Stops at the first file.
    """
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    stack = [p]
    while stack:
        for status in fs.listStatus(stack.pop()):
            name = status.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            if status.isDirectory():
                stack.append(status.getPath())
            else:
                return True
    return False


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created with ``work_dir`` and no longer needs.

    Only paths under the checkpoint root's ``aquaflux`` folder are accepted,
    so a path that came from an argument or the data is never removed.
    """
    own = f"{checkpoint_root(spark)}/aquaflux/"
    if not path.startswith(own):
        raise ValueError(f"not a working folder of this run: {path}")
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)
