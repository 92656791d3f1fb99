"""Where jobs put the tables they write when the caller names no folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is configured."""
    root = _configured(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set(CHECKPOINT_DIR, fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A session on a local master with no folder configured gets a fresh
    temporary one, since its only executor shares the machine; any other
    session must name a folder every executor can reach.
    """
    root = _configured(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tierscope-checkpoints-")
    return ensure_checkpoint_dir(spark, root).rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new output folder for one run of job ``name`` under the shared folder."""
    return f"{shared_root(spark)}/tierscope-tables/{name}-{uuid.uuid4().hex[:12]}"
