"""SparkSession setup and runtime utilities shared by all jobs."""

from __future__ import annotations

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if doing so adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen can exceed this with a large rule book.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value of a duplicate key in stored JSON instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this size, a single task is faster than a shuffle.
_WORTH_SPREADING_BYTES = 256 * 1024
_SPLIT_BYTES = 8 * 1024 * 1024
_CONCURRENT_ACTIONS = 8
_ROW_GROUP_BYTES = 128 * 1024 * 1024

_settings_lock = threading.RLock()
_scoped_stages: ContextVar[list | None] = ContextVar("scoped_stages", default=None)


def build_session(
    name: str = "marketloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketloom-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique staging path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet staging table in the shared folder and return a scan of that table.

    Unlike a cache, the table survives executor loss, supports column pruning for every consumer, and gives the
    optimizer accurate size statistics. Its folder is created here and deleted when the application or the enclosing
    :func:`temporary_stages` block exits.
    """
    spark = df.sparkSession
    folder = new_staging_path(spark, "stage")
    df.write.parquet(folder)
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(path)
    if (staged_paths := _scoped_stages.get()) is not None:
        staged_paths.append((filesystem, path))
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitioned(df: DataFrame, flag_column: str) -> DataFrame:
    """Like :func:`materialize`, but partition by the boolean ``flag_column`` to enable partition pruning."""
    spark = df.sparkSession
    folder = new_staging_path(spark, "stage")
    # Avoid a sort by letting each task keep both partition writers open, each with half the usual buffer.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES // 2).parquet(
            folder, partitionBy=flag_column
        )
    _register_cleanup(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of :func:`materialize` to preserve partitioning and row order."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed_df = df.checkpoint()
    _register_cleanup(
        spark,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )
    return checkpointed_df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the staging tables :func:`materialize` created in this block. Do not read them afterwards."""
    staged_paths: list = []
    token = _scoped_stages.set(staged_paths)
    try:
        yield
    finally:
        _scoped_stages.reset(token)
        for filesystem, path in staged_paths:
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


def repartition_small_scan(scan: DataFrame, id_column: str) -> DataFrame:
    """Repartition a file scan that is too small for Spark to split, so heavy text processing uses every core."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _WORTH_SPREADING_BYTES < stored_bytes(scan) < parallelism * _SPLIT_BYTES
    )
    return scan.repartition(parallelism, id_column) if should_repartition else scan


def stored_bytes(scan: DataFrame) -> int:
    """Return the total size of a scan's input files, using the statistics from Spark's file listing."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the previous value on exit."""
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``, which may use any URI scheme."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _register_cleanup(spark: SparkSession, own_folder: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, own_folder)
    filesystem.deleteOnExit(path)
    if (staged_paths := _scoped_stages.get()) is not None:
        staged_paths.append((filesystem, path))
