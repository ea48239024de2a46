"""Where jobs keep intermediate and output data, and how tables are read.

Jobs never pick a machine-local folder on a cluster.  Checkpoints and the
folders that a job writes for itself go under the folder that the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting (a developer's laptop, a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


# Session settings the jobs are written for (all standard Spark options):
# adaptive execution re-plans joins from measured sizes (a small side is
# broadcast only once its real size is known) and splits skewed join
# partitions; large streaming state lives in RocksDB.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="threadlens-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` evenly over the session's shuffle partitions, before costly work on its rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used inside iterative jobs so that a lost executor is recovered from the
    last checkpoint instead of replaying every earlier iteration.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(*steps: Callable[[], object]) -> None:
    """Run steps that don't depend on each other at the same time, so that one's tasks fill the gaps of another.

    All of them end before this returns; the first error is then raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [pool.submit(step) for step in steps]
    for step in running:
        step.result()
