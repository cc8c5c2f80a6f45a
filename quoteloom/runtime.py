"""Spark runtime helpers for shared scratch storage, partitioning and concurrency."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quoteloom import filesystem

T = TypeVar("T")

_SMALL_TABLE_BYTES = 32 << 20
_RUN_FOLDER = f"quoteloom-{uuid.uuid4().hex}"
_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    run_dir = f"{_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    fs, path = filesystem.resolve_hadoop_path(spark, run_dir)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    scratch_dir = f"{run_dir}/{label}-{uuid.uuid4().hex[:12]}"
    if (temp_dirs := _temp_folders.get()) is not None:
        temp_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block, so long-running jobs don't leak them."""
    temp_dirs: list[str] = []
    token = _temp_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for scratch_dir in temp_dirs:
            fs, path = filesystem.resolve_hadoop_path(spark, scratch_dir)
            fs.delete(path, True)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch Parquet table and reading it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives
    the optimizer accurate size statistics, so a later join broadcasts it only if it is small.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before a fan-out or an expensive step.

    The partition count is explicit because adaptive query execution sees only the small input
    and would otherwise coalesce the partitions.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Colocate each output partition's rows to avoid writing many small files.

    Rebalancing splits large partitions across tasks, but would coalesce a small table into one task
    that opens thousands of files sequentially. Small tables are spread across all cores instead.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimated_bytes)) <= _SMALL_TABLE_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return rows.hint("rebalance", *partition_by)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that a small one doesn't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
