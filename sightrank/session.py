"""Where the library keeps its own intermediate tables.

Jobs that materialise a result before publishing it, and stores that must
survive a restart, write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so work
written there survives the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``). A
    local-mode session without one, such as a test or a laptop run, gets a
    fresh folder of its own, because there every task runs on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sightrank-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/sightrank/{purpose}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` handed out in this run, and nothing else."""
    own_root = f"{checkpoint_root(spark)}/sightrank/"
    if not path.startswith(own_root) or "/" in path[len(own_root) :].rstrip("/"):
        raise ValueError(f"not a scratch folder of this library: {path}")
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back.

    For tables that several later steps read: the work behind them runs once, survives the
    loss of executors, and Spark knows their size when it plans joins.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
