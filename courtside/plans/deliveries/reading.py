"""Parsing of delivered game and box-score files into typed DataFrames, regardless of column order."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO, as_column
from courtside.functions.csv_text import parse, parse_flexible_date
from courtside.operators.cleaning import impute
from courtside.sources.csv_files import read_csv
from courtside.sources.drops import read_text, read_typed
from courtside.sources.raw import read_source
from courtside.sources.schemas import SOURCE_COLUMNS

# Missing game dates are imputed with a fixed date instead of today's, so that reruns are deterministic.
DEFAULT_AS_OF = datetime.date(2022, 1, 1)

_GAME_DETAILS = (
    "season",
    "game_status_text",
    "team_id_home",
    "team_id_away",
    "pts_home",
    "pts_away",
    "attendance",
)
_LINE_COLUMNS = (
    "game_id",
    "team_id",
    "player_id",
    "player_name",
    "remark",
    "play_time",
    "pts",
    "reb",
    "ast",
    "fg_pct",
)


def parse_delivered_games(raw_lines: DataFrame, as_of: datetime.date) -> DataFrame:
    """Parse well-formed game lines and impute missing values; ``date_filled`` flags dates imputed with ``as_of``."""
    column_types = {
        name: SOURCE_COLUMNS["games"][name]
        for name in ("game_id", "game_date_est", *_GAME_DETAILS)
    }
    games = read_typed(raw_lines, "games.csv", column_types)
    date_filled = F.isnull("game_date_est").alias("date_filled")
    return impute(
        games.select(
            ROW_NO, "drop_id", "game_id", "game_date_est", date_filled, *_GAME_DETAILS
        ),
        as_of,
    )


def parse_delivered_box_scores(raw_lines: DataFrame) -> DataFrame:
    """Parse well-formed box-score lines without imputation; ``bad_values`` counts unparseable numeric fields."""
    column_types = {
        name: SOURCE_COLUMNS["games_details"][name] for name in _LINE_COLUMNS
    }
    numeric_cols = [
        name for name, data_type in column_types.items() if data_type != "string"
    ]
    non_null_count = sum(F.isnotnull(name).cast("int") for name in numeric_cols)
    typed_cols = (
        parse(F.col(name), data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return (
        read_text(raw_lines, "games_details.csv", column_types)
        .select(ROW_NO, "drop_id", *typed_cols, non_null_count.alias("given"))
        .withColumn("bad_values", F.col("given") - non_null_count)
        .drop("given")
    )


def read_dated_csv(
    spark: SparkSession,
    path: str,
    date_columns: Sequence[str],
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Read CSV files whose ``date_columns`` use mixed date formats.

    For each date column, ``<name>_text`` holds the raw value, or '' if it is missing. Missing dates are imputed with
    ``as_of`` and flagged in ``<name>_filled``. Unparseable dates become null, to distinguish them from missing ones.
    """
    df = read_csv(spark, path, dict.fromkeys(date_columns, "string"))
    for name in map(str.lower, date_columns):
        raw_date = as_column(name)
        parsed_date = F.when(raw_date.isNull(), F.lit(as_of)).otherwise(
            parse_flexible_date(raw_date)
        )
        audit_cols = {
            f"{name}_text": F.coalesce(raw_date, F.lit("")),
            f"{name}_filled": raw_date.isNull(),
        }
        df = df.withColumns({name: parsed_date, **audit_cols})
    return df


def csv_read_games(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Read the ``games.csv`` files from all deliveries."""
    return parse_delivered_games(read_source(spark, data_dir, "drop_lines"), as_of)


def csv_read_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``games_details.csv`` files of all drops."""
    return parse_delivered_box_scores(read_source(spark, data_dir, "drop_lines"))
