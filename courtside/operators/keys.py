"""Operators that enforce primary and foreign keys, since Parquet tables have no constraints."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from courtside.functions.columns import ROW_NO, quoted
from courtside.operators.joins import (
    lookup,
    join_without_broadcast,
    split_by_bloom_filter,
    salted_lookup,
)
from courtside.scratch import materialize_with_metrics
from courtside.session import get_shuffle_partitions

_FIXED_WIDTH = (NumericType, BooleanType, DateType)

# Approximate number of key-only rows that fit in the space of one full row.
_KEYS_PER_ROW = 16


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of a parent table.

    ``inherits`` lists parent columns denormalized into the child so that it can be partitioned by them.
    ``checked`` is false when the parent is derived from the child's own rows, so orphans cannot occur.
    """

    column: str
    parent: "TableSpec"
    inherits: tuple[str, ...] = ()
    checked: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's name, keys and storage layout. The remaining columns are inferred from the first write."""

    name: str
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within each data file."""
        return (*self.cluster_by, *self.key)

    @property
    def checked_keys(self) -> list[ForeignKey]:
        """The foreign keys that require validation."""
        return [foreign_key for foreign_key in self.foreign_keys if foreign_key.checked]


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str = ROW_NO
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``, which must be non-null and have no ties."""
    return _one_per_key(df, key_cols, order_col, lowest=True)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str = ROW_NO
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``, which must be non-null and have no ties."""
    return _one_per_key(df, key_cols, order_col, lowest=False)


def _one_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, lowest: bool
) -> DataFrame:
    """Deduplicate by key, reducing to one row per key and task before the shuffle so that skew adds no cost.

    Fixed-width rows use a hash aggregate. Its buffers cannot hold strings, so other rows use a ``row_number``
    filter, which Spark runs as a window group limit on both sides of the shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in key_cols]
    if not value_fields:
        return df.distinct()
    if all(isinstance(field.dataType, _FIXED_WIDTH) for field in value_fields):
        agg_func = "min_by" if lowest else "max_by"
        value_cols = [quoted(field.name) for field in value_fields]
        agg_exprs = (
            F.expr(f"{agg_func}({name}, {quoted(order_col)}) AS {name}")
            for name in value_cols
        )
        return (
            df.groupBy(*key_cols).agg(*agg_exprs).selectExpr(*map(quoted, df.columns))
        )
    window = Window.partitionBy(*key_cols).orderBy(
        F.asc(order_col) if lowest else F.desc(order_col)
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def join_parent(
    df: DataFrame,
    foreign_key: ForeignKey,
    parent: DataFrame,
    hot_keys: Sequence[Any] = (),
) -> DataFrame:
    """Join to the parent table, dropping orphans and adding the inherited columns.

    When columns are inherited, rows that reference ``hot_keys`` are salted across all tasks by ``row_no``.
    """
    (parent_key,) = foreign_key.parent.key
    parent = parent.select(parent_key, *foreign_key.inherits)
    on = {foreign_key.column: parent_key}
    if foreign_key.inherits:
        return salted_lookup(
            df.drop(*foreign_key.inherits), parent, on, hot_keys, [ROW_NO]
        )
    return lookup(df, parent, on, "left_semi")


def drop_orphans(
    df: DataFrame, spec: TableSpec, read_table: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Drop rows that violate any checked foreign key, loading parent tables with ``read_table``."""
    for foreign_key in spec.checked_keys:
        df = join_parent(df, foreign_key, read_table(foreign_key.parent))
    return df


def drop_existing_keys(
    df: DataFrame, spec: TableSpec, existing_keys: DataFrame | None
) -> DataFrame:
    """Drop rows whose key is in ``existing_keys``. ``df`` must already be deduplicated by key."""
    return (
        df
        if existing_keys is None
        else join_without_broadcast(df, existing_keys, spec.key, "left_anti")
    )


def prefilter_existing_keys(
    df: DataFrame, spec: TableSpec, existing_keys: DataFrame
) -> DataFrame:
    """Use a Bloom filter to drop nearly all rows whose key is in ``existing_keys``, keeping every row with a new key.

    Intended for heavily duplicated input. Only keys are shuffled. They are coalesced into fewer, larger tasks,
    since map-side deduplication only removes duplicates within a task.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // _KEYS_PER_ROW,
    )
    new_keys = drop_existing_keys(
        df.select(*spec.key).coalesce(num_partitions).distinct(), spec, existing_keys
    )
    new_keys, metrics = materialize_with_metrics(new_keys, "untaken", keys=F.count("*"))
    return split_by_bloom_filter(df, new_keys, metrics["keys"], even_few=True)[0]


def enforce_keys(
    df: DataFrame,
    spec: TableSpec,
    read_table: Callable[[TableSpec], DataFrame],
    existing_keys: DataFrame | None = None,
    hot_keys: Sequence[Any] = (),
) -> DataFrame:
    """For each primary key not in ``existing_keys``, keep the earliest row that satisfies all checked foreign keys.

    Foreign keys are checked first so that an orphan cannot displace a valid row during deduplication. A foreign key
    within the primary key is the same for all duplicates, so its check is deferred until one shuffle has removed
    both duplicates and existing keys. ``hot_keys`` is passed to :func:`join_parent` for that deferred check.
    """
    for foreign_key in spec.checked_keys:
        if foreign_key.column not in spec.key:
            df = join_parent(df, foreign_key, read_table(foreign_key.parent))
    df = drop_existing_keys(first_per_key(df, spec.key), spec, existing_keys)
    for foreign_key in spec.checked_keys:
        if foreign_key.column in spec.key:
            df = join_parent(df, foreign_key, read_table(foreign_key.parent), hot_keys)
    return df


def enforce_keys_by_parent(
    df: DataFrame,
    spec: TableSpec,
    read_table: Callable[[TableSpec], DataFrame],
    existing_keys: DataFrame | None = None,
    hot_keys: Sequence[Any] = (),
    *,
    keys_first: bool = False,
) -> DataFrame:
    """Single-shuffle variant of :func:`enforce_keys` for a table whose first primary key column is a foreign key.

    Incoming rows, parent rows and existing keys are co-partitioned by the parent key. Parents in ``hot_keys`` have
    too many rows for one task and fall back to the two shuffles of :func:`enforce_keys`.

    Use ``keys_first`` when most incoming keys may already exist. Keys are then compared up front, and full rows are
    shuffled only for parents with new keys. This requires a primary key of exactly two non-null columns.
    """
    (parent_fk,) = (
        foreign_key
        for foreign_key in spec.checked_keys
        if foreign_key.column == spec.key[0]
    )
    if hot_keys:
        is_hot = F.col(parent_fk.column).isin(*hot_keys)
        regular_args, skewed_args = (
            (
                df.where(condition),
                spec,
                read_table,
                None if existing_keys is None else existing_keys.where(condition),
            )
            for condition in (~is_hot, is_hot)
        )
        return enforce_keys_by_parent(*regular_args, keys_first=keys_first).unionByName(
            enforce_keys(*skewed_args, hot_keys)
        )
    for foreign_key in spec.checked_keys:
        if foreign_key != parent_fk:
            df = join_parent(df, foreign_key, read_table(foreign_key.parent))
    df = df.drop(*parent_fk.inherits)
    parent = read_table(parent_fk.parent).select(
        F.col(parent_fk.parent.key[0]).alias(parent_fk.column), *parent_fk.inherits
    )
    if keys_first and existing_keys is not None:
        df, parent, existing_keys = _filter_to_parents_with_new_keys(
            df, spec, parent, existing_keys
        )
    combined = df.withColumn("_is_new", F.lit(True))
    if existing_keys is not None:
        combined = combined.unionByName(
            existing_keys.select(*spec.key), allowMissingColumns=True
        )
    dedup_window = Window.partitionBy(*spec.key).orderBy(
        F.asc_nulls_first("_is_new"), ROW_NO
    )
    return (
        combined.repartition(parent_fk.column)
        .withColumn("_place", F.row_number().over(dedup_window))
        .where("_place = 1 AND _is_new")
        .join(parent.hint("merge"), parent_fk.column)
        .select(*map(quoted, df.columns), *parent_fk.inherits)
    )


def _filter_to_parents_with_new_keys(
    df: DataFrame, spec: TableSpec, parent: DataFrame, existing_keys: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter ``df``, ``parent`` and ``existing_keys`` to the parents that have at least one new key in ``df``.

    Each parent's keys are shuffled as one array per task, which is more compact than one row per key. The Bloom
    filter leaves a few false positives, which the join with the returned parents removes.
    """
    parent_col, child_col = spec.key
    incoming, existing = (
        side.select(parent_col, F.col(child_col).alias(name))
        for side, name in ((df, "_new"), (existing_keys, "_old"))
    )
    affected_parents = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(parent_col)
        .agg(F.collect_set("_new").alias("_new"), F.collect_set("_old").alias("_old"))
        .where(F.size(F.array_except("_new", "_old")) > 0)
        .select(parent_col, F.array_intersect("_new", "_old").alias("_taken"))
    )
    affected_parents, metrics = materialize_with_metrics(
        join_without_broadcast(affected_parents, parent, [parent_col]),
        "gaining",
        parents=F.count("*"),
    )
    candidates, _ = split_by_bloom_filter(
        df, affected_parents.select(parent_col), metrics["parents"], even_few=True
    )
    return (
        candidates,
        affected_parents.drop("_taken"),
        affected_parents.select(parent_col, F.explode("_taken").alias(child_col)),
    )
