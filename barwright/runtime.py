"""SparkSession setup, shared scratch storage and concurrent writes."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barwright.settings import Settings
from barwright.sources.filesystem import Folder

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bar rows are narrow and window functions over them are CPU-bound, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state holds every ID seen so far, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Skip the sort in a sort-merge join when each bucket is a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A load generates more classes than the default codegen cache holds, and many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column takes longer than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without Hadoop's native library, each local file spawns a child process; vfork is the fastest launcher on Linux.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"
if sys.platform == "linux":
    _JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    )

# In local mode, tasks are short and share one heap, and directory listing is too cheap to justify a Spark job.
LOCAL_CONFIG = {
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Limits task memory: a task may buffer its bars in several sorts at once, at up to 1 KB each.
BARS_PER_TASK = 250_000

# Names of the scratch tables created within the innermost active materialize_with_cleanup call.
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_tables")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    local_config = LOCAL_CONFIG if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("barwright").config(
        map={**SESSION_CONFIG, **local_config, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and urlparse(current_dir).path.startswith(urlparse(configured_dir).path)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwright-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, settings: Settings) -> str:
    """Return the configured output directory, or a unique path under the shared directory if none is set."""
    return settings.output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def estimate_partition_count(bar_count: int) -> int:
    """Return the number of partitions needed to keep each task within :data:`BARS_PER_TASK` bars."""
    return max(math.ceil(bar_count / BARS_PER_TASK), 1)


def repartition_by_size(rows: DataFrame, bar_count: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the estimated ``bar_count`` to bound task size.

    By default, Spark sizes partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``.
    """
    return rows.repartition(
        max(
            estimate_partition_count(bar_count),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table. Prefer this to :func:`materialize` for large results and in loops.

    Parquet is compact and supports column pruning. It also gives accurate size statistics, whereas a checkpoint
    keeps the optimizer's estimate, which each join in a loop multiplies until query planning stalls.
    """
    spark = frame.sparkSession
    table_name = f"table-{uuid.uuid4().hex}"
    frame.write.parquet(f"{get_shared_dir(spark)}/{table_name}")
    _scratch_paths.get([]).append(table_name)
    return spark.read.schema(frame.schema).parquet(
        f"{get_shared_dir(spark)}/{table_name}"
    )


def materialize_with_cleanup(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute_fn`` as a scratch table, then delete its intermediate scratch tables."""
    intermediate_tables = []
    token = _scratch_paths.set(intermediate_tables)
    try:
        df = compute_fn()
    finally:
        _scratch_paths.reset(token)
    result_df = scratch_table(df)
    shared_dir = Folder(df.sparkSession, get_shared_dir(df.sparkSession))
    for table_name in intermediate_tables:
        shared_dir.remove(table_name)
    return result_df


def write_with_metrics[Result](
    rows: DataFrame, write_fn: Callable[[DataFrame], Result], /, **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Call ``write_fn`` on ``rows`` and return its result with the aggregate ``metrics`` observed in the same pass.

    ``write_fn`` must not shuffle the rows: Spark eliminates an empty shuffle stage, which loses the observed metrics.
    """
    observation = Observation()
    result = write_fn(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return result, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
