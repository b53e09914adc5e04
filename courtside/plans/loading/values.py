"""Report the row-level effects of imputation and downcasting on box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO
from courtside.operators.cleaning import INT_MAX, INT_MIN, TEXT_WIDTH, impute, narrowed
from courtside.sources.raw import read_source

_ID_COLUMNS = ("game_id", "team_id", "player_id")
_TEXT_COLUMNS = ("player_name", "remark")
_STATISTIC_COLUMNS = ("fg_pct", "pts", "reb", "ast")


def downcast_box_scores(box_scores: DataFrame) -> DataFrame:
    """Downcast raw rows to 32-bit numbers and length-limited strings, flagging clamped IDs and truncated text."""
    imputed = impute(
        box_scores.select(ROW_NO, *_ID_COLUMNS, *_TEXT_COLUMNS, *_STATISTIC_COLUMNS)
    )
    return imputed.select(
        ROW_NO,
        *(
            narrowed(field).alias(field.name)
            for field in imputed.schema
            if field.name != ROW_NO
        ),
        (
            (F.least(*_ID_COLUMNS) < INT_MIN) | (F.greatest(*_ID_COLUMNS) > INT_MAX)
        ).alias("id_clamped"),
        (F.greatest(*map(F.length, _TEXT_COLUMNS)) > TEXT_WIDTH).alias("text_cut"),
    )


def impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw box scores using the same rules as the load."""
    return impute(read_source(spark, data_dir, "games_details"))


def conform_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the box-score rows that would lose data in a SQL store with narrower column types."""
    return downcast_box_scores(read_source(spark, data_dir, "games_details"))
