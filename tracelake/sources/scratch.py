"""Working folders for jobs that write tables.

They live under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster names shared storage every executor can reach.  Each run
takes a new uniquely named folder, so runs never collide and nothing is
cleared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        raise RuntimeError(
            "tracelake jobs that write tables need spark.checkpoint.dir set to shared storage"
        )
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tracelake-{label}-{uuid.uuid4().hex[:12]}"
