"""Helpers for Spark sessions, shared scratch storage and running independent actions concurrently."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Maximum number of bytes that one task reads from event files.
EVENT_SPLIT_SETTING = "spark.staylens.events.splitBytes"
DEFAULT_EVENT_SPLIT_BYTES = 8 << 20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default state store would keep all per-user streaming state on the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report run plans dozens of small queries. These three settings reduce per-query setup overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for this package's jobs. Resource sizing is left to `spark-submit`."""
    builder = SparkSession.builder.appName("staylens").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_event_split_size(spark: SparkSession) -> None:
    """Cap the session's input split size for reading events. An already smaller value is left unchanged.

    Events take about forty times their Parquet size in memory, and the task that reads them also sorts them
    for per-user aggregation or table writes. Spark computes splits lazily, so the setting is not restored.
    """
    max_split_bytes = int(
        spark.conf.get(EVENT_SPLIT_SETTING, str(DEFAULT_EVENT_SPLIT_BYTES))
    )
    current_size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(SPLIT_SETTING).lower()
    ).groups()
    if int(current_size) * 1024 ** "bkmgtp".index(unit or "b") > max_split_bytes:
        spark.conf.set(SPLIT_SETTING, str(max_split_bytes))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="staylens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so that the result can be reused even after executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` like `checkpointed`, but as Parquet, for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, purpose)
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, inheriting the caller's job group and scheduler pool.

    A single report is too small to saturate a cluster, so sequential writes would leave it underutilized.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
