"""Shared working folders for outputs, checkpoints and stream state.

Everything a job writes (stream checkpoints, landed batches, peak tables, text
files) goes under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    root = spark.conf.get(_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{_CONF} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="windowpeak-")
        spark.conf.set(_CONF, root)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/windowpeak/{name}-{uuid.uuid4().hex[:12]}"
