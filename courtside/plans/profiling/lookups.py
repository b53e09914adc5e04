"""Spot checks of one player or one game in the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO
from courtside.league import UNKNOWN_ID
from courtside.operators.cleaning import impute
from courtside.operators.profiling import most_frequent, preview, filter_by_value
from courtside.sources.raw import read_source


def lookup_rows_by_id(df: DataFrame, id_column: str, id_value: int | None) -> DataFrame:
    """Return the imputed rows matching ``id_value``, defaulting to the most frequent ID other than ``UNKNOWN_ID``."""
    if id_value is None:
        id_value = most_frequent(df.where(F.col(id_column) != UNKNOWN_ID), id_column)
    if id_value == UNKNOWN_ID:
        return filter_by_value(impute(df), id_column, id_value)
    # Filter before imputing to allow predicate pushdown.
    return impute(filter_by_value(df, id_column, id_value))


def player_lookup(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Return all roster rows for a player, defaulting to the player with the most rows."""
    roster = read_source(spark, data_dir, "players")
    return lookup_rows_by_id(
        roster.select(ROW_NO, "player_id", "player_name", "team_id", "season"),
        "player_id",
        player_id,
    )


def game_lookup(
    spark: SparkSession, data_dir: str, game_id: int | None = None
) -> DataFrame:
    """Return the first five raw box-score lines for a game, defaulting to the game with the most lines."""
    lines = read_source(spark, data_dir, "games_details").select(
        ROW_NO, "game_id", "team_id", "player_id", "player_name", "pts", "reb", "ast"
    )
    return preview(lookup_rows_by_id(lines, "game_id", game_id))
