"""Spark session defaults and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

R = TypeVar("R")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 512


def build_session(app_name: str = "custlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def send_few_texts(spark: SparkSession) -> None:
    """Let Python functions get at most ``TEXTS_AT_ONCE`` rows at a time, for the rest of the session.

    Spark sends 10,000 rows at once, whatever their length. Whole texts then take tens of
    megabytes a batch, in the executor outside its heap and again in each Python process,
    and neither gives all of it back. A lower limit of the session stays.
    """
    if not 0 < int(spark.conf.get(ROWS_AT_ONCE)) <= TEXTS_AT_ONCE:
        spark.conf.set(ROWS_AT_ONCE, str(TEXTS_AT_ONCE))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
    must point at shared storage. Only a local-mode session without a setting
    gets a fresh folder of its own, so that tests and laptops work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="custlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an HDFS or object-store folder) before running this job")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict[str, Callable[[], R]], workers: int = 4) -> dict[str, R]:
    """Run independent Spark actions from several driver threads; ``{name: result}``.

    Spark schedules jobs from different threads side by side, so small
    independent jobs (model fits made of many short aggregates, summary
    exports) share the executors instead of queueing one after another. Each
    thread inherits the caller's local properties (job group, scheduler pool).
    The first failure is raised after every task has finished.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(inheritable_thread_target(task)) for name, task in tasks.items()}
        done = {name: future.exception() for name, future in futures.items()}
    for name, error in done.items():
        if error is not None:
            raise error
    return {name: future.result() for name, future in futures.items()}
