"""Where jobs keep the folders they write: published tables, quarantines, checkpoints.

Jobs never pick a machine-local temporary folder.  The root is the shared folder the session names in
``spark.checkpoint.dir``.  Without that setting a local session uses a ``_batchlens`` folder under
``spark.sql.warehouse.dir``, and a cluster session is refused.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, read from the session."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_batchlens"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def shared_ledger(spark: SparkSession) -> str:
    """The run ledger that all jobs of this work root add to."""
    return f"{work_root(spark)}/batchlens/run_ledger"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unused folder path below the work root for one run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/batchlens/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
