"""Backfill team memberships from box scores, which include players missing from the rosters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.league import PLAYER_SEASONS, PLAYERS, TEAMS, League, SourceLeague
from courtside.plans.loading.load import load_tables
from courtside.scratch import materialize
from courtside.sizing import in_bounded_tasks
from courtside.sources.raw import parquet_sources
from courtside.sources.store import Store
from courtside.sources.warehouse import Database


def get_all_memberships(league: League) -> DataFrame:
    """Return each (player, team, season) in the rosters or box scores, with its ``origin`` and ``line_count``."""
    key = PLAYER_SEASONS.key
    roster_keys = league.table(PLAYER_SEASONS).select(*key, F.lit(True).alias("listed"))
    box_score_keys = league.lines.select(*key, F.lit(False).alias("listed"))
    return (
        roster_keys.unionByName(box_score_keys)
        .groupBy(*key)
        .agg(
            F.when(F.bool_or("listed"), "roster")
            .otherwise("box_score")
            .alias("origin"),
            F.count_if(~F.col("listed")).alias("line_count"),
        )
    )


def backfill_memberships(league: League, store: Store) -> DataFrame:
    """Append memberships found only in box scores and return the result of :func:`get_all_memberships`."""
    memberships = materialize(get_all_memberships(league), "memberships")
    store.append_new(
        PLAYER_SEASONS,
        memberships.where("origin = 'box_score'").select(*PLAYER_SEASONS.key),
    )
    return memberships


@in_bounded_tasks
def player_seasons_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rosters and backfill missing memberships from the box scores."""
    sources = parquet_sources(spark, data_dir)
    database = Database.temporary(spark)
    load_tables(sources, database, (TEAMS, PLAYERS, PLAYER_SEASONS))
    return backfill_memberships(SourceLeague(sources), database)
