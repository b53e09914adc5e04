"""String matching and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.columns import ColumnOrName, as_column

# A win-loss record such as "7-2".
RECORD_PATTERN = r"\A[0-9]{1,9}-[0-9]{1,9}\z"


def team_code_key(code: ColumnOrName) -> Column:
    """Collate a team code for case- and accent-insensitive comparisons, grouping and joins. Spaces are significant."""
    return F.collate(code, "UNICODE_CI_AI")


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points, without truncating longer text."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def format_one_decimal(number: ColumnOrName) -> Column:
    """Format a number with exactly one decimal place."""
    return F.format_string("%.1f", number)


def split_record(record: ColumnOrName) -> tuple[Column, Column]:
    """Split a win-loss record into wins and losses. Both are null for malformed values such as "4-Mar"."""
    is_valid = as_column(record).rlike(RECORD_PATTERN)
    wins, losses = (
        F.substring_index(record, "-", side).try_cast("long") for side in (1, -1)
    )
    return F.when(is_valid, wins), F.when(is_valid, losses)
