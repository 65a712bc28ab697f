"""Scratch space for jobs that write tables.

Jobs that persist results (sinks, answers, streaming state) write under the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor sees the same files. Each run takes a fresh sub-folder and never
removes anything it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``, shared by
    all executors) and its absence is an error. A local-mode session runs on
    one machine, so there a fresh local folder is set when none is configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="warta-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/warta-{label}-{uuid.uuid4().hex[:12]}"
