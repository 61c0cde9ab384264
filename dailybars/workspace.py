"""The shared work folder for tables a job writes as it runs.

Jobs that must leave a table behind (quarantines, stream sinks, staged
outputs) write it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Without that setting such jobs
raise; :func:`materialize` alone then keeps its rows in Spark's storage instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run's outputs."""
    return f"{work_root(spark)}/dailybars/{label}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the shared folder.

    Later actions read the checkpointed rows instead of recomputing the plan,
    and a lost executor does not force a recomputation from the source.
    Without a checkpoint folder the rows are persisted (memory, then disk).
    """
    from pyspark import StorageLevel
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
