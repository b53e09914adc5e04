"""As-of joins by calendar day.

Window partitions contain at most two rows per key and day, so their size is bounded by the date range
regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.joins import lookup


def carry_forward(
    key_dates: DataFrame,
    history: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    *,
    same_day: bool
) -> DataFrame:
    """Add to each row of ``key_dates`` the value columns of the latest preceding ``history`` record for its key.

    Both inputs must have at most one row per key and date, and no null dates. ``same_day`` controls whether a
    record from the same date can match. Unmatched rows get nulls.
    """
    value_cols = [name for name in history.columns if name not in (*key_cols, date_col)]
    history_entries = history.select(
        *key_cols, date_col, F.struct(*value_cols).alias("_entry")
    )
    is_history = F.col("_entry").isNotNull()
    window = (
        Window.partitionBy(*key_cols)
        .orderBy(date_col, is_history.desc() if same_day else is_history.asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        key_dates.unionByName(history_entries, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(window))
        .where(~is_history)
        .select(*key_dates.columns, "_latest.*")
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    *,
    same_day: bool
) -> DataFrame:
    """Apply :func:`carry_forward` to any number of rows per key and date. Undated rows are kept and get nulls."""
    key_dates = (
        df.select(*key_cols, date_col).where(F.col(date_col).isNotNull()).distinct()
    )
    return lookup(
        df,
        carry_forward(key_dates, history, key_cols, date_col, same_day=same_day),
        [*key_cols, date_col],
        "left",
    )
