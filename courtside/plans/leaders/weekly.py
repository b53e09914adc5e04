"""Weekly player productivity totals, leaders and ranks.

Productivity is points plus rebounds plus assists. The season comes from each game's ``season`` column, so two
seasons can share a calendar week. A season's undated games are grouped into one week with a null ``season_week``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.weeks import season_week, week_start
from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    PLAYERS,
    TEAMS,
    League,
    StoredLeague,
    read_league,
)
from courtside.operators.joins import lookup
from courtside.operators.ranking import top_with_ties, with_rank
from courtside.plans.games import filter_dated_rows
from courtside.plans.loading.load import load_temporary
from courtside.sizing import in_bounded_tasks
from courtside.sources.store import Store
from courtside.sources.warehouse import open_database

WEEK = ("season", "season_week")
PERCENTILE_LEVELS = (25, 50, 75, 90, 99)

# The relative rank error of a reported percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000


def with_week(box_scores: DataFrame) -> DataFrame:
    """Add ``season_week`` and ``week_start``, derived from each row's game date."""
    return box_scores.withColumns(
        {"season_week": season_week(DAY), "week_start": week_start(DAY)}
    )


def aggregate_weekly_totals(box_scores: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate ``line_count`` and ``productivity`` per player and week."""
    return (
        with_week(box_scores)
        .groupBy(*extra_group_cols, *WEEK, "player_id")
        .agg(
            F.min("week_start").alias("week_start"),
            F.count("*").alias("line_count"),
            F.sum("productivity").alias("productivity"),
        )
    )


def select_leaders(totals: DataFrame) -> DataFrame:
    """Return the players with the highest productivity in each week, including ties."""
    return top_with_ties(totals, WEEK, "productivity", 1, "rank").select(
        *WEEK, "player_id", "productivity"
    )


def get_leaders_with_names(league: League) -> DataFrame:
    """Return each week's leaders with player names, which are joined after ranking to keep the join small."""
    leaders = league.with_names(select_leaders(aggregate_weekly_totals(league.lines)))
    return leaders.select(*WEEK, "player_id", "player_name", "productivity")


def find_weekly_leaders(
    spark: SparkSession, database: str | Store, season: int | None = None
) -> DataFrame:
    """Return the weekly leaders from a loaded database. If ``season`` is given, only its files are read."""
    return get_leaders_with_names(StoredLeague(open_database(spark, database), season))


def get_top_players_by_league(league: League, top_n: int = 3) -> DataFrame:
    """Return the top players per league and week, including ties. Each box score counts towards its team's league."""
    box_scores = lookup(
        league.lines, league.teams.select("team_id", "league_id"), TEAMS.key
    )
    keys = ["league_id", *WEEK]
    top_df = top_with_ties(
        aggregate_weekly_totals(box_scores, "league_id"),
        keys,
        "productivity",
        top_n,
        "week_rank",
    )
    return league.with_names(top_df).select(
        *keys, "player_id", "player_name", "productivity", "week_rank"
    )


def compute_productivity_percentiles(
    league: League, levels: tuple[int, ...] = PERCENTILE_LEVELS
) -> DataFrame:
    """Compute approximate percentiles of each season's weekly totals, using mergeable sketches to avoid a sort."""
    totals = aggregate_weekly_totals(filter_dated_rows(league.lines))
    percentiles = F.percentile_approx(
        "productivity", [level / 100 for level in levels], _PERCENTILE_ACCURACY
    )
    return (
        totals.groupBy("season")
        .agg(F.count("*").alias("total_count"), percentiles.alias("values"))
        .select("*", F.explode(F.map_from_arrays(F.lit(list(levels)), "values")))
        .selectExpr(
            "season", "key AS percentile_level", "total_count", "value AS productivity"
        )
    )


@in_bounded_tasks
def weekly_leaders(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Load the league and return each week's most productive players, optionally for a single season."""
    database = load_temporary(spark, data_dir, TEAMS, PLAYERS, GAMES, GAMES_DETAILS)
    return find_weekly_leaders(spark, database, season)


@in_bounded_tasks
def weekly_player_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's weekly total and rank. Ties share a rank and leave a gap, as with SQL ``RANK``."""
    totals = aggregate_weekly_totals(read_league(spark, data_dir).lines)
    return with_rank(totals, WEEK, "productivity", "week_rank")


@in_bounded_tasks
def weekly_top_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most productive players per league and week, including ties."""
    return get_top_players_by_league(read_league(spark, data_dir))


@in_bounded_tasks
def approx_productivity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of weekly player productivity for each season."""
    return compute_productivity_percentiles(read_league(spark, data_dir))
