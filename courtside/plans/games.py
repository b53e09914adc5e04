"""Transformations of the games table shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import UNKNOWN_ID

IS_DECIDED = "team_id_home <> team_id_away AND pts_home > 0 AND pts_away > 0 AND pts_home <> pts_away"

# Join keys that look up the opponent in a table with one row per season and team.
OPPONENT_KEY_MAPPING = {"season": "season", "opponent_id": "team_id"}


def filter_decided_games(games: DataFrame) -> DataFrame:
    """Return the games with a winner: two different teams and positive, unequal scores."""
    return games.where(IS_DECIDED)


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return the game or box-score rows with a non-null game date."""
    return df.where(F.isnotnull(DAY))


def unpivot_team_games(games: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each game to one row per team: ``venue``, ``team_id``, ``opponent_id``, ``scored``, ``conceded``."""
    return games.selectExpr(
        "game_id",
        "season",
        DAY,
        *extra_cols,
        """stack(2,
                 'home', team_id_home, team_id_away, pts_home, pts_away,
                 'away', team_id_away, team_id_home, pts_away, pts_home
           ) AS (venue, team_id, opponent_id, scored, conceded)""",
    )


def get_league_members(teams: DataFrame) -> DataFrame:
    """Return the ``team_id`` and ``league_id`` of teams that belong to a league, excluding guest teams."""
    return teams.where(F.col("league_id") != UNKNOWN_ID).select("team_id", "league_id")


def aggregate_results(team_games: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate :func:`unpivot_team_games` rows to ``game_count``, ``wins``, ``points_for`` and ``points_against``."""
    return team_games.groupBy(*group_cols).agg(
        F.expr("count(*) AS game_count"),
        F.expr("count_if(scored > conceded) AS wins"),
        F.expr("sum(scored) AS points_for"),
        F.expr("sum(conceded) AS points_against"),
    )


def aggregate_season_records(games: DataFrame) -> DataFrame:
    """Aggregate decided games by season and team; see :func:`aggregate_results`."""
    return aggregate_results(
        unpivot_team_games(filter_decided_games(games)), "season", "team_id"
    )


def aggregate_season_matchups(games: DataFrame) -> DataFrame:
    """Aggregate decided games by season, team and opponent; see :func:`aggregate_results`."""
    return aggregate_results(
        unpivot_team_games(filter_decided_games(games)),
        "season",
        "team_id",
        "opponent_id",
    )
