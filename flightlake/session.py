"""Shared-storage locations for intermediate outputs.

Jobs that land files, keep streaming checkpoints or cut lineage need a folder
every executor can reach. The cluster names one in ``spark.checkpoint.dir``;
each run takes a fresh, uniquely named sub-folder of it, so concurrent runs
never share state. Only a local-mode session without the setting (as in
tests) gets a private folder, installed as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    A local-mode session without the setting gets a private folder; on a
    cluster the setting is required, since a folder on one machine is not
    reachable from the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="flightlake-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/flightlake-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable shared storage and cut its lineage.

    Used where one small result feeds both a write and the caller, so the
    input is scanned once and a lost executor does not force a recompute of
    the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
