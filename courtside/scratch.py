"""Intermediate results in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there. The files survive executor loss, later reads prune columns, and Spark
knows their actual size when it decides whether to broadcast them. Each application uses its own subdirectory,
which is deleted on exit.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courtside.session import using_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def resolve_hadoop_path(context: SparkContext, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-"))
    return context.getCheckpointDir()


@functools.cache
def _get_application_dir(context: SparkContext, parent: str) -> str:
    file_system, app_dir = resolve_hadoop_path(
        context, f"{parent.rstrip('/')}/courtside-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(app_dir)
    file_system.deleteOnExit(app_dir)
    return file_system.makeQualified(app_dir).toString()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid until the application or the enclosing scope exits."""
    base_dir = _scope.get() or _get_application_dir(
        spark.sparkContext, get_shared_dir(spark)
    )
    return f"{base_dir}/{label}-{uuid.uuid4().hex[:12]}"


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark.sparkContext, scratch_path)
    file_system.delete(hadoop_path, True)


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate results on exit. Intended for long-running applications."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_path(spark, scope_dir)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a scope in which Spark deletes shuffle files as each query ends, without waiting for garbage collection.

    Use it for multi-step jobs that materialize every step and therefore never reuse a shuffle.
    """
    return using_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def save(
    rows: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back. Never overwrites."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage so that downstream steps can reuse them without recomputation."""
    return save(
        rows, new_scratch_path(rows.sparkSession, label), compression=compression
    )


def run_with_scratch_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run ``job``, materialize its output and delete its intermediate results."""
    path = new_scratch_path(spark, label)
    with removed_afterwards(spark):
        return save(job(), path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _save_with_metrics(rows, new_scratch_path(rows.sparkSession, label), metrics)


def _save_with_metrics(
    rows: DataFrame, path: str, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not metrics:
        return save(rows, path), {}
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return saved_df, observation.get


class LoopState:
    """Checkpointed state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._path: str | None = None

    def replace(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save ``rows`` as the current state and return the saved DataFrame with the requested metrics."""
        path = new_scratch_path(self._spark, self._label)
        result = _save_with_metrics(rows, path, metrics)
        self._move_to(path)
        return result

    def advance(self, step: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Save ``step(*args)`` as the current state and delete the step's intermediate results."""
        path = new_scratch_path(self._spark, self._label)
        with removed_afterwards(self._spark):
            result = save(step(*args), path)
        self._move_to(path)
        return result

    def _move_to(self, path: str) -> None:
        if self._path is not None:
            _delete_path(self._spark, self._path)
        self._path = path
