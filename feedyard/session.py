"""Where jobs keep their outputs, checkpoints and run state.

Everything a job writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach and which survives
the loss of any one machine.  Only a local-mode session (a laptop or a test)
that has no such folder gets a fresh temporary one.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: configure a shared folder (for example on "
            "HDFS or object storage) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="feedyard-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared root."""
    return posixpath.join(shared_root(spark), "feedyard", job, uuid.uuid4().hex)


def state_dir(spark: SparkSession, job: str, name: str) -> str:
    """A stable folder for state that must outlive a run, such as a ledger or checkpoint."""
    return posixpath.join(shared_root(spark), "feedyard", job, name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, with its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
