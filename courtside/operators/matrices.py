"""Repeated multiplication of a large sparse matrix by vectors, all represented as DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.sequences import find_hot_keys
from courtside.session import get_shuffle_partitions


@contextmanager
def multiplying(
    entries: DataFrame, row: str, column: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache a sparse matrix and yield a function that multiplies it by a vector.

    ``entries`` holds (``row``, ``column``, ``weight``). The function maps a (``column``, ``value``) vector to
    (``row``, ``product``).

    The matrix is partitioned and sorted by column once, so each multiplication shuffles only the vector and partial
    sums. Skewed columns are salted across all partitions. ``entries`` should be materialized, since cached
    partitions are recomputed from it if an executor is lost.
    """
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    num_salts = F.when(
        F.col(column).isin(find_hot_keys(entries, column)), num_partitions
    ).otherwise(1)
    salted = entries.select(
        row, column, "weight", F.pmod(F.hash(row), num_salts).alias("slice")
    )
    matrix = salted.repartition(num_partitions, column, "slice").sortWithinPartitions(
        column, "slice"
    )

    def multiply(vector: DataFrame) -> DataFrame:
        replicated = vector.select(
            column,
            "value",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("slice"),
        )
        terms = matrix.join(replicated, [column, "slice"], "left")
        return terms.groupBy(row).agg(F.expr("sum(weight * value) AS product"))

    matrix.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield multiply
    finally:
        matrix.unpersist()
