"""Column name constants and helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Row number within the source. This is the only column that determines which row came first.
ROW_NO = "row_no"

# Game date, also denormalized onto the game's box-score lines.
DAY = "game_date_est"


def quoted(name: str) -> str:
    """Quote an identifier so that names from a file header can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. Return Column inputs unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column
