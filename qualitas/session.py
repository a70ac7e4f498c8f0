"""Where jobs keep files they write for themselves (results, checkpoints, stream state).

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it is read
from the session and never invented. Only a local-mode session without that setting
gets a fresh private folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # sessions without a local SparkContext, such as Spark Connect
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = _context(spark)
    current = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc and not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    master = sc.master if sc else spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="qualitas-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder for one run's own files."""
    base = shared_dir(spark)
    return "/".join([base, *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
