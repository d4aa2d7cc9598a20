"""Spark session settings and the shared work folder of a migration run."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every migration job relies on: UTC wall clock for timestamps
# without zone, adaptive execution for skewed keys, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quadmill", driver_memory: str = "8g"
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # Python workers of this session import the package from where it lies.
    builder = builder.config("spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parent.parent))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialized stages: the session's checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to storage every
    executor can reach.  Only a local session gets a fresh folder of its own
    when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running a migration")
    folder = tempfile.mkdtemp(prefix="quadmill-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def at_once(spark: SparkSession, tasks: list[Callable]) -> list:
    """The results of independent ``tasks``, whose Spark jobs run at the same time.

    While one job is planned or ends in its last tasks, the others use the cores.
    """
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back, cutting the lineage.

    The target must not exist yet; nothing already stored is replaced.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
