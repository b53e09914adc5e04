"""Tasks of bounded size, however large the input is.

Spark sizes its tasks by compressed bytes, and box scores take ten to twenty times that room in a sort or a hash
table. By default a task thus gets millions of lines, and spills them. Here a larger input means more tasks instead.
"""

import functools
import re
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from courtside.scratch import resolve_hadoop_path, materialize
from courtside.session import get_shuffle_partitions, using_setting

# What one task reads from files, about 450,000 box-score lines, and from a shuffle.
FILE_BYTES = 8 << 20
SHUFFLE_BYTES = 12 << 20

_LEAGUE_SOURCES = ("teams", "players", "games", "games_details")

# Per session: how many scopes are open, and what restores its settings when the last one ends.
_open_scopes: dict[SparkSession, tuple[int, ExitStack]] = {}
_lock = threading.Lock()


def get_path_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or folder; 0 if it is absent, which is for its reader to report."""
    file_system, location = resolve_hadoop_path(spark.sparkContext, path)
    found = file_system.globStatus(location) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength() for status in found
    )


def get_source_bytes(
    spark: SparkSession, data_dir: str, suffix: str = "parquet"
) -> int:
    """The size of the league's sources in a folder."""
    return sum(
        get_path_bytes(spark, f"{data_dir}/{name}.{suffix}") for name in _LEAGUE_SOURCES
    )


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int) -> Iterator[bool]:
    """A scope whose actions split an input of this size into small tasks. Tells whether it needs more than one.

    Settings that already give smaller tasks stay. Scopes may overlap, also across threads; the finest split holds
    until all have ended.
    """
    if input_bytes <= FILE_BYTES:
        yield False
        return
    with _lock:
        users, restore = _open_scopes.get(spark, (0, ExitStack()))
        for name, value in _compute_sizing_settings(spark, input_bytes).items():
            restore.enter_context(using_setting(spark, name, str(value)))
        _open_scopes[spark] = users + 1, restore
    try:
        yield True
    finally:
        with _lock:
            users, restore = _open_scopes.pop(spark)
            if users > 1:
                _open_scopes[spark] = users - 1, restore
            else:
                restore.close()


def in_bounded_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job on Parquet sources within :func:`bounded_tasks`.

    A lazy result would be computed after the scope has ended, so that of a large input is written down at once.
    """

    @functools.wraps(job)
    def run(
        spark: SparkSession, data_dir: str, *arguments: object, **options: object
    ) -> DataFrame:
        with bounded_tasks(spark, get_source_bytes(spark, data_dir)) as is_large:
            result = job(spark, data_dir, *arguments, **options)
            return materialize(result, job.__name__) if is_large else result

    return run


def _compute_sizing_settings(spark: SparkSession, input_bytes: int) -> dict[str, int]:
    limits = {
        "spark.sql.files.maxPartitionBytes": FILE_BYTES,
        "spark.sql.files.openCostInBytes": FILE_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
        * SHUFFLE_BYTES,
    }
    sizes = {
        name: min(limit, _parse_byte_size(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    return {
        **sizes,
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), input_bytes // FILE_BYTES + 1
        ),
    }


def _parse_byte_size(size: str) -> int:
    """Read a size as Spark's settings write it, such as "16m", "256MB" or "1024b"."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
