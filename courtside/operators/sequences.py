"""Skew-tolerant window functions over ordered groups that may be too large for one task.

A standard window sends each group to a single task. Small groups still take that path, while large ones are
range-partitioned into consecutive slices that are processed in parallel. Each slice receives the boundary rows
or subtotals it needs from other slices, so the result matches that of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.operators.joins import lookup
from courtside.scratch import materialize
from courtside.session import get_shuffle_partitions

SLICE = "_slice"

# A group of up to this many rows is never worth slicing.
SMALL_GROUP_ROWS = 10_000


def find_hot_keys(
    df: DataFrame, column: str, small_group_rows: int = SMALL_GROUP_ROWS
) -> list[Any]:
    """Return the non-null keys in ``column`` that have too many rows for a single task.

    The number of keys is capped at the shuffle partition count. Any key beyond that cap has no more rows than
    an average partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(column).agg(F.count(column).alias("_rows"))
    hot_keys_df = (
        key_counts.where(F.col("_rows") > small_group_rows)
        .orderBy(F.desc("_rows"))
        .limit(num_partitions)
    )
    return [row[column] for row in hot_keys_df.collect()]


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``group`` and sorted by ascending ``order``, which must be unique within a group.

    ``whole`` holds the groups that fit in one task. ``sliced`` holds the rest, with a ``SLICE`` column that is
    non-decreasing in sort order.
    """

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None

    @classmethod
    def slicing_all(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Sequences":
        """Range-partition all rows into slices of similar size. Intended for a few large groups.

        Spark samples the range bounds, so the slices are materialized to keep them consistent across reads.
        """
        partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            SLICE, F.spark_partition_id()
        )
        return cls(group_cols, order_cols, sliced=materialize(partitioned_df, "slices"))

    @classmethod
    def slicing_heavy(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        heavy: Sequence[Any],
    ) -> "Sequences":
        """Slice only the groups whose first column is in ``heavy``, as returned by :func:`find_hot_keys`."""
        if not heavy:
            return cls(group_cols, order_cols, whole=df)
        is_hot_key = F.col(group_cols[0]).isin(*heavy)
        small_groups_df = df.where(~is_hot_key | F.isnull(group_cols[0]))
        return replace(
            cls.slicing_all(df.where(is_hot_key), group_cols, order_cols),
            whole=small_groups_df,
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced_df = self.sliced.drop(SLICE)
        return sliced_df if self.whole is None else self.whole.unionByName(sliced_df)

    def where(self, condition: Column) -> "Sequences":
        """Filter by ``condition``; subsequent operations see only the matching rows."""
        return self._transform(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def with_neighbours(
        self, build_columns: Callable[[WindowSpec], Mapping[str, Column]], reach: int
    ) -> "Sequences":
        """Add the columns from ``build_columns(window)``, which may lag or lead by at most ``reach`` rows."""

        def transform_sliced(df: DataFrame) -> DataFrame:
            boundary_df = self._edges_of_other_slices(df, reach).withColumn(
                "_own", F.lit(False)
            )
            padded_df = df.withColumn("_own", F.lit(True)).unionByName(boundary_df)
            return (
                padded_df.withColumns(dict(build_columns(self._window(SLICE))))
                .where("_own")
                .drop("_own")
            )

        return self._transform(
            lambda df: df.withColumns(dict(build_columns(self._window()))),
            transform_sliced,
        )

    def with_running_total(self, output_col: str, value: Column) -> "Sequences":
        """Add the cumulative sum of the non-null ``value`` within each group, including the current row."""

        def cumulative_sum(*extra_keys: str) -> Column:
            return F.sum(value).over(
                self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            preceding_slices = self._slices_in_order().rowsBetween(
                Window.unboundedPreceding, -1
            )
            slice_offsets = (
                df.groupBy(*self.group, SLICE)
                .agg(F.sum(value).alias("_carried"))
                .withColumn(
                    "_carried",
                    F.coalesce(F.sum("_carried").over(preceding_slices), F.lit(0)),
                )
            )
            return (
                lookup(
                    df, slice_offsets, [*self.group, SLICE], "left", match_nulls=True
                )
                .withColumn(output_col, F.col("_carried") + cumulative_sum(SLICE))
                .drop("_carried")
            )

        return self._transform(
            lambda df: df.withColumn(output_col, cumulative_sum()), transform_sliced
        )

    def numbered(self, output_col: str) -> "Sequences":
        """Add a 1-based, 64-bit row number within each group."""
        return self.with_running_total(output_col, F.lit(1))

    def with_trailing_total(
        self, output_col: str, value_col: str, days: int
    ) -> "Sequences":
        """Add a rolling sum of ``value_col`` over ``days`` days ending on the row's date (the first order column)."""
        date_col = self.order[0]
        window = (
            Window.partitionBy(*self.group)
            .orderBy(F.unix_date(date_col))
            .rangeBetween(1 - days, 0)
        )

        def transform_sliced(df: DataFrame) -> DataFrame:
            daily_totals = df.groupBy(*self.group, date_col).agg(
                F.sum(value_col).alias(output_col)
            )
            rolling_totals = daily_totals.withColumn(
                output_col, F.sum(output_col).over(window)
            )
            return lookup(
                df, rolling_totals, [*self.group, date_col], "left", match_nulls=True
            )

        return self._transform(
            lambda df: df.withColumn(output_col, F.sum(value_col).over(window)),
            transform_sliced,
        )

    def runs(self, state_col: str, condition: Column | None = None) -> DataFrame:
        """Return one row per maximal run of the same non-null ``state_col``, optionally filtered by ``condition``.

        Each run has a ``run_no`` (1-based within its group) and a ``row_count``. The first order column must be a
        date. It supplies ``first_date``, ``last_date`` and ``next_date``, the date of the row after the run.
        """
        date_col = self.order[0]

        def mark_boundaries(window: WindowSpec) -> dict[str, Column]:
            return {
                "_starts_run": ~F.col(state_col).eqNullSafe(
                    F.lag(state_col).over(window)
                ),
                "next_date": F.when(
                    F.lead(state_col).over(window) != F.col(state_col),
                    F.lead(date_col).over(window),
                ),
            }

        marked = self.with_neighbours(mark_boundaries, reach=1)
        return (
            (marked if condition is None else marked.where(condition))
            .with_running_total("run_no", F.col("_starts_run").cast("long"))
            .rows()
            .groupBy(*self.group, "run_no", state_col)
            .agg(
                F.min(date_col).alias("first_date"),
                F.max(date_col).alias("last_date"),
                F.count("*").alias("row_count"),
                F.max("next_date").alias("next_date"),
            )
        )

    def _transform(
        self,
        transform_whole: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> "Sequences":
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.group, *extra_keys).orderBy(*self.order)

    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE)

    def _edges_of_other_slices(self, df: DataFrame, reach: int) -> DataFrame:
        """For each slice, return copies of the nearest ``reach`` rows from each neighbouring slice.

        A slice may contain only one row, so ``reach`` slices are included on each side.
        """
        slice_key = [*self.group, SLICE]
        payload = F.struct(*(name for name in df.columns if name not in slice_key))

        def get_boundary_rows(
            direction: Callable[[str], Column], frame_start: int, frame_end: int
        ) -> DataFrame:
            slice_window = Window.partitionBy(*slice_key).orderBy(
                *map(direction, self.order)
            )
            neighbour_window = self._slices_in_order().rowsBetween(
                frame_start, frame_end
            )
            return (
                df.withColumn("_place", F.row_number().over(slice_window))
                .where(F.col("_place") <= reach)
                .groupBy(*slice_key)
                .agg(F.collect_list(payload).alias("_edge"))
                .withColumn(
                    "_edge", F.flatten(F.collect_list("_edge").over(neighbour_window))
                )
                .select(*slice_key, F.inline("_edge"))
            )

        return get_boundary_rows(F.desc, -reach, -1).unionByName(
            get_boundary_rows(F.asc, 1, reach)
        )
