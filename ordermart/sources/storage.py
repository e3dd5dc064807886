"""Where jobs keep the tables they write when the caller names no location.

On a cluster every executor must see the same folder, so the jobs use the
shared folder the cluster configures as ``spark.checkpoint.dir``.  Only a
local session with no such setting gets a fresh folder of its own, which is
then also registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder, registered as the
    session's checkpoint folder.  A cluster session without it is an error,
    because a machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if root and not jdir.isDefined():
        # Set on the session only: register it for DataFrame.checkpoint too.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ordermart-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/ordermart-runs/{name}-{uuid.uuid4().hex[:12]}"
