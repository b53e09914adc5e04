"""The materialized weekly leaders table and its incremental refresh after corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import GAMES, GAMES_DETAILS, GAME_FK, TEAMS, StoredLeague
from courtside.operators.cleaning import impute
from courtside.operators.joins import lookup
from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import TableSpec, join_parent
from courtside.plans.leaders.weekly import (
    WEEK,
    select_leaders,
    aggregate_weekly_totals,
    with_week,
)
from courtside.plans.loading.corrections import apply_corrections
from courtside.plans.loading.load import load_temporary
from courtside.sizing import in_bounded_tasks
from courtside.sources.raw import read_source
from courtside.sources.warehouse import Database

WEEKLY_LEADERS = TableSpec("weekly_leaders", key=(*WEEK, "player_id"))


def store_leaders(database: Database) -> None:
    """Rebuild the leaders table from all stored box scores."""
    database.replace_among(
        WEEKLY_LEADERS,
        None,
        select_leaders(aggregate_weekly_totals(StoredLeague(database).lines)),
    )


def join_game_weeks(database: Database, box_scores: DataFrame) -> DataFrame:
    """Impute missing box-score values and join to the stored games to add each row's season and week."""
    imputed_df = impute(box_scores)
    return with_week(
        join_parent(imputed_df, GAME_FK, database.read_near(GAMES, imputed_df))
    )


def read_lines_by_keys(database: Database, key_filter: KeyFilter) -> DataFrame:
    """Read the stored box scores matching season, week and optional player keys, skipping other weeks' data pages."""
    df = StoredLeague(database).lines.where(
        key_filter.covers("season") & key_filter.covers("week_start", DAY, reach=6)
    )
    # Week range predicates would prune no more data, and Spark would recompute each row's week for every bound.
    return lookup(
        with_week(df),
        key_filter.keys,
        key_filter.keys.columns,
        "left_semi",
        match_nulls=True,
    )


def recompute_weeks(database: Database, affected_weeks: DataFrame) -> None:
    """Recompute and replace the stored leaders for ``affected_weeks``, as returned by :func:`join_game_weeks`."""
    key_filter = KeyFilter(affected_weeks.select(*WEEK, "week_start"))
    unaffected_leaders = lookup(
        database.read(WEEKLY_LEADERS),
        key_filter.keys,
        WEEK,
        "left_anti",
        match_nulls=True,
    )
    recomputed_leaders = select_leaders(
        aggregate_weekly_totals(read_lines_by_keys(database, key_filter))
    )
    database.replace_among(
        WEEKLY_LEADERS, None, recomputed_leaders.unionByName(unaffected_leaders)
    )


def refresh_leaders(database: Database, box_scores: DataFrame) -> DataFrame:
    """Recompute the weeks of all games in a delivery and return the table's changes from :func:`diff_leaders`.

    Weeks are recomputed even if unchanged, so a rerun recovers from a failure between correction and refresh.
    """
    old_leaders = database.read(WEEKLY_LEADERS)
    recompute_weeks(
        database, join_game_weeks(database, box_scores.select("game_id").distinct())
    )
    return diff_leaders(old_leaders, database.read(WEEKLY_LEADERS))


def diff_leaders(old_leaders: DataFrame, new_leaders: DataFrame) -> DataFrame:
    """Classify each weekly leader in either table as added, removed, updated or kept."""
    combined_df = old_leaders.withColumnRenamed("productivity", "old").unionByName(
        new_leaders.withColumnRenamed("productivity", "new"), allowMissingColumns=True
    )
    change_kind = (
        F.when(F.isnull("old_productivity"), "added")
        .when(F.isnull("new_productivity"), "removed")
        .when(F.col("old_productivity") != F.col("new_productivity"), "updated")
        .otherwise("kept")
    )
    return (
        combined_df.groupBy(*WEEKLY_LEADERS.key)
        .agg(
            F.max("old").alias("old_productivity"),
            F.max("new").alias("new_productivity"),
        )
        .withColumn("change_kind", change_kind)
    )


@in_bounded_tasks
def weekly_leaders_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaders table, apply box-score corrections, refresh the table and return the changes."""
    database = load_temporary(spark, data_dir, TEAMS, GAMES, GAMES_DETAILS)
    store_leaders(database)
    box_scores = read_source(spark, data_dir, "games_details")
    apply_corrections(database, box_scores)
    return refresh_leaders(database, box_scores)
