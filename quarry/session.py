"""Session helpers: where jobs keep their intermediate and output tables.

Jobs that write (snapshots, reports, streaming checkpoints) place their files
under the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system on a real cluster.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder of this session.

    The value of ``spark.checkpoint.dir`` wins.  When it is unset, a local
    session gets a fresh temporary folder, registered as its checkpoint folder;
    a cluster session raises, because a machine-local folder would not be seen
    by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Connect) session exposes only its configuration
    if sc is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on a shared file system")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on a shared file system"
        )
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    return folder


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself; works on every Hadoop file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing the table at ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"
