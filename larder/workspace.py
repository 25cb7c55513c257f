"""Where jobs put intermediate tables and outputs they own.

Jobs that must cut lineage or need a place for their outputs use the folder
the session names in ``spark.checkpoint.dir`` (shared storage on a cluster).
When it is unset, a fresh local folder is used only for a local-mode session;
a cluster session without it is an error, since executors cannot share a
machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only for a
    local-mode session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder on shared storage.")
    folder = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
