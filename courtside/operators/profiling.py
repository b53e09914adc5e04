"""Data profiling for any flat table, raw or imputed. Each summary is one pass with partial aggregation."""

import functools
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from courtside.functions.columns import ROW_NO, ColumnOrName, as_column, quoted
from courtside.operators.cleaning import is_missing

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_PRECISION = 14

# A frequent-items sketch with m counters over n rows has a count error of at most _FREQUENCY_ERROR * n / m.
_FREQUENCY_ERROR = 3.5


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending each table's name as ``label_col``."""
    labelled_dfs = (
        rows.select(F.lit(name).alias(label_col), "*") for name, rows in tables.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled_dfs)


def column_summary(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its total, missing and non-missing counts."""
    counts = _summarize_columns(
        rows,
        lambda field: [
            F.lit(field.dataType.typeName()).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.count_if(is_missing(field)).alias("missing_count"),
        ],
    )
    return counts.withColumn("filled_count", F.expr("row_count - missing_count"))


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-missing count and approximate distinct count."""

    def build_metrics(field: StructField) -> list[Column]:
        sketch = F.hll_sketch_agg(quoted(field.name), SKETCH_PRECISION)
        non_null_count = F.count(quoted(field.name))
        return [
            non_null_count.alias("filled_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        ]

    # Sketch updates run outside whole-stage codegen, so hash the values in a separate projection.
    hashes = (
        F.when(~is_missing(field), F.xxhash64(quoted(field.name))).alias(field.name)
        for field in rows.schema
    )
    return _summarize_columns(rows.select(*hashes), build_metrics)


def frequent_values(rows: DataFrame, support: float = 0.01) -> DataFrame:
    """Return, as strings, the values that occur in at least a ``support`` fraction of a column's non-null rows.

    Counts come from a fixed-size sketch, with a frequency error below ``support / 10``. Every value at or above
    ``support`` is reported, and none below ``support / 2`` is.
    """
    threshold = 0.75 * support
    num_counters = int(10 * _FREQUENCY_ERROR / support)

    # Filter out nulls before sketching, as they would otherwise count towards the error bound.
    def find_frequent_items(name: str) -> DataFrame:
        return (
            rows.select(as_column(name).alias("value"))
            .where("value IS NOT NULL")
            .selectExpr(
                "count(*) AS filled_count",
                f"approx_top_k(value, {int(2 / support)}, {num_counters}) AS top",
            )
            .select("filled_count", F.inline("top"))
            .where(F.col("count") >= threshold * F.col("filled_count"))
            .selectExpr(
                "CAST(item AS string) AS column_value",
                "filled_count",
                "count AS count_estimate",
            )
        )

    return union_with_label(
        {name: find_frequent_items(name) for name in rows.columns}, "column_name"
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null ``column_value``."""
    values = rows.select(as_column(column).alias("column_value")).where(
        "column_value IS NOT NULL"
    )
    return values.groupBy("column_value").agg(F.count("*").alias("row_count"))


def most_frequent(rows: DataFrame, column: str) -> Any:
    """Return the most frequent non-null value (the smallest on ties), or ``None`` if there is none."""
    top_row = (
        value_counts(rows, column).orderBy(F.desc("row_count"), "column_value").first()
    )
    return None if top_row is None else top_row["column_value"]


def mismatch_counts(
    rows: DataFrame, col_pairs: Mapping[str, str], weight: ColumnOrName | None = None
) -> DataFrame:
    """Count the compared and mismatched rows for each column and its reference column.

    For pre-aggregated input, ``weight`` is the number of source rows that each row represents.
    """
    weight = F.lit(1) if weight is None else as_column(weight)

    def compare(name: str, reference_col: str) -> Column:
        is_mismatch = ~as_column(name).eqNullSafe(as_column(reference_col))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(weight)).alias("rows_compared"),
            F.zeroifnull(F.sum(F.when(is_mismatch, weight))).alias("mismatch_count"),
        )

    return rows.agg(
        F.array(*map(compare, col_pairs, col_pairs.values())).alias("pairs")
    ).select(F.inline("pairs"))


def orphan_counts(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Check the referential integrity of ``foreign_keys`` against ``parent_keys``, both single-column DataFrames.

    Return one row with the counts of all rows, null rows, orphaned rows and distinct orphaned keys.
    """
    key_counts = (
        foreign_keys.toDF("value")
        .withColumn("is_known", F.lit(False))
        .unionByName(parent_keys.toDF("value").withColumn("is_known", F.lit(True)))
        .groupBy("value")
        .agg(
            F.expr("count_if(NOT is_known) AS uses"),
            F.expr("value IS NOT NULL AND NOT any(is_known) AS unknown"),
        )
    )
    return key_counts.agg(
        F.zeroifnull(F.sum("uses")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("uses")))).alias(
            "missing_count"
        ),
        F.zeroifnull(F.sum(F.when(F.col("unknown"), F.col("uses")))).alias(
            "orphan_count"
        ),
        F.count_if("unknown").alias("unknown_values"),
    )


def filter_by_value(rows: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows where ``column`` equals ``value``, using predicate pushdown. ``None`` matches nothing."""
    return rows.where(as_column(column) == F.lit(value))


def preview(rows: DataFrame, num_rows: int = 5, order_col: str = ROW_NO) -> DataFrame:
    """Return the first ``num_rows`` rows in file order.

    Only ``order_col`` is fully scanned. Its upper bound is pushed down, so nearly all other data is skipped.
    """
    upper_bound = (
        rows.select(order_col)
        .orderBy(order_col)
        .limit(num_rows)
        .agg(F.max(order_col))
        .scalar()
    )
    return (
        rows.where(F.col(order_col) <= upper_bound).orderBy(order_col).limit(num_rows)
    )


def first_values(
    rows: DataFrame, columns: Sequence[str], order_col: str = ROW_NO
) -> DataFrame:
    """Return one row with the values of ``columns`` from the table's first row, including nulls."""
    return rows.agg(
        *(F.min_by(quoted(name), order_col).alias(name) for name in columns)
    )


def _summarize_columns(
    rows: DataFrame, build_metrics: Callable[[StructField], list[Column]]
) -> DataFrame:
    summaries = (
        F.struct(F.lit(field.name).alias("column_name"), *build_metrics(field))
        for field in rows.schema
    )
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
