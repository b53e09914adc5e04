"""Row-level cleaning for flat tables. Each operator is a single projection with no shuffle."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from courtside.functions.columns import as_column, quoted

# INTEGER and VARCHAR limits of a SQL database with narrow column types.
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TEXT_WIDTH = 100

_FLOATING = (FloatType, DoubleType)


def is_missing(field: StructField) -> Column:
    """Return a predicate that is true for null or NaN. Empty strings do not count as missing."""
    name = quoted(field.name)
    return F.expr(
        f"isnull({name}) OR isnan({name})"
        if isinstance(field.dataType, _FLOATING)
        else f"isnull({name})"
    )


def impute(df: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Fill missing values by column type: numbers (null or NaN) with 0, strings with '', booleans with false.

    Dates are filled with ``as_of`` if given and otherwise stay null, so results never depend on the current date.
    """

    def build_fill_expr(field: StructField) -> str:
        name, dtype = quoted(field.name), field.dataType
        if isinstance(dtype, NumericType):
            zero = f"CAST(0 AS {dtype.simpleString()})"
            value = f"coalesce({name}, {zero})"
            return f"nanvl({value}, {zero})" if isinstance(dtype, _FLOATING) else value
        if isinstance(dtype, StringType):
            return f"coalesce({name}, '')"
        if isinstance(dtype, BooleanType):
            return f"coalesce({name}, false)"
        if isinstance(dtype, DateType) and as_of is not None:
            return f"coalesce({name}, DATE '{as_of:%Y-%m-%d}')"
        return name

    return df.selectExpr(
        *(f"{build_fill_expr(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising if any is missing. ``DataFrame.drop`` alone would hide schema drift."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in names if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"Cannot drop absent columns {missing_cols}; the table has {df.columns}."
        )
    return df.drop(*names)


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: cast columns by name, drop extra ones and fill missing ones with defaults."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [
        quoted(field.name)
        for field in schema
        if field.name.lower() not in existing_cols
    ]
    aligned = df.select(
        *(
            (
                as_column(field.name)
                if field.name.lower() in existing_cols
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
    return (
        aligned.fillna(0, missing_cols)
        .fillna("", missing_cols)
        .fillna(False, missing_cols)
        if missing_cols
        else aligned
    )


def narrowed(field: StructField) -> Column:
    """Downcast a column for a SQL database with narrow column types.

    Longs are clamped to 32 bits, doubles become floats, strings are truncated and timestamps become dates.
    """
    value = as_column(field.name)
    dtype = field.dataType
    if isinstance(dtype, LongType):
        return (
            F.when(value > INT_MAX, INT_MAX)
            .when(value < INT_MIN, INT_MIN)
            .otherwise(value.try_cast("int"))
        )
    if isinstance(dtype, DoubleType):
        return value.cast("float")
    if isinstance(dtype, StringType):
        return F.substring(value, 1, TEXT_WIDTH)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return value.cast("date")
    return value
