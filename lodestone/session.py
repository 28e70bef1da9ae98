"""Session and storage-location helpers.

Jobs never pick a machine-local folder on their own: durable intermediate
state (stored tables written by loads, streaming checkpoints) goes under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "lodestone",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Adaptive execution stays on so Spark can coalesce small shuffles, turn a
    join into a broadcast join once it has measured the small side, and split
    skewed join partitions (one hot symbol can hold a large share of bars).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable state, as the session names it.

    When the setting is absent it is only filled in for a local-mode session
    (tests, a laptop); on a cluster a missing setting is an error, because a
    folder on one machine would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="lodestone-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Write a small intermediate result to the checkpoint folder and cut its lineage.

    Used where several parts of one job read the same expensive result (for
    example the per-request moments feed candidate scoring, the best-candidate
    pick and the scenario paths); the reliable checkpoint also means a lost
    executor does not force the whole upstream to be recomputed.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
