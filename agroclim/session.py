"""Session-level helpers: the shared checkpoint folder and scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure Spark uses it.

    On a cluster the folder must be shared storage named by the deployment in
    ``spark.checkpoint.dir``; it is an error to run a checkpointing job there
    without it.  In local mode, where there is only one machine, a fresh local
    folder is taken when nothing was configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="agroclim-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/agroclim-{purpose}-{uuid.uuid4().hex[:12]}"
