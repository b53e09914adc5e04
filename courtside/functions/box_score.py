"""Metrics derived from a single box-score line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.columns import ColumnOrName, as_column

# Whole minutes, or minutes and seconds: "31" or "31:07".
PLAY_TIME_PATTERN = r"\A[0-9]{1,3}(:[0-5][0-9])?\z"

PRODUCTIVITY_STATISTICS = ("pts", "reb", "ast")


def productivity() -> Column:
    """Sum points, rebounds and assists. Impute missing values first: any null input makes the result null."""
    return F.expr(" + ".join(PRODUCTIVITY_STATISTICS))


def played(play_time: ColumnOrName = "play_time") -> Column:
    """Return whether the player played. Any non-empty play time counts, even if it is malformed."""
    return F.coalesce(as_column(play_time) != "", F.lit(False))


def is_valid_play_time(play_time: ColumnOrName = "play_time") -> Column:
    """Return whether the play time exactly matches the minutes or minutes:seconds format."""
    return as_column(play_time).rlike(PLAY_TIME_PATTERN)


def seconds_played(play_time: ColumnOrName = "play_time") -> Column:
    """Convert play time to seconds, returning 0 if it is missing or malformed."""
    play_time = as_column(play_time)
    minutes = F.substring_index(play_time, ":", 1).try_cast("long")
    seconds = F.when(
        play_time.contains(":"), F.substring(play_time, -2, 2).try_cast("long")
    ).otherwise(0)
    return F.when(is_valid_play_time(play_time), minutes * 60 + seconds).otherwise(0)


def mentions_injury(remark: ColumnOrName = "remark") -> Column:
    """Return whether a free-text remark mentions an injury ("injured", "Injury: knee")."""
    return F.coalesce(as_column(remark).rlike("(?i)injur"), F.lit(False))
