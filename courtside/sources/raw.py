"""Raw sources: typed but uncleaned rows, including missing values, duplicates and orphan records."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.schemas import get_declared_schema

# Takes the name of a source, such as "games", and returns its rows with their ``row_no``.
Sources = Callable[[str], DataFrame]


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, inferring its schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def parquet_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return a source reader for a directory of Parquet tables. Each table is opened on first access."""
    return functools.cache(functools.partial(read_source, spark, data_dir))


def declared_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Like :func:`parquet_sources`, but read only the declared columns, which avoids a schema inference job."""
    return functools.cache(
        lambda name: spark.read.schema(get_declared_schema(name)).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )
