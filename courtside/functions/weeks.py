"""League week helpers. Unlike ISO weeks, league weeks run Sunday to Saturday and belong to the year they start in."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.columns import ColumnOrName


def week_start(date: ColumnOrName) -> Column:
    """Return the latest Sunday on or before ``date``."""
    return F.date_sub(F.next_day(date, "Sunday"), 7)


def season_week(date: ColumnOrName) -> Column:
    """Return the week of ``date`` as ``YYYYWW``, where week 1 starts on the year's first Sunday."""
    sunday = week_start(date)
    return F.year(sunday) * 100 + F.ceil(F.dayofyear(sunday) / 7).cast("int")
