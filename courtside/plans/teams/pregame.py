"""Point-in-time features for both teams in each game, using only data from before the game date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import League, read_league
from courtside.operators.asof import as_of_join
from courtside.operators.joins import lookup, join_without_broadcast
from courtside.plans.games import (
    filter_dated_rows,
    filter_decided_games,
    unpivot_team_games,
)
from courtside.plans.loading.standings import published_records
from courtside.sizing import in_bounded_tasks

RECENT_GAMES = 5

_TEAM_SEASON_KEY = ["season", "team_id"]
_BOX_SCORE_SUM_COLUMNS = ["reb", "ftm", "blk"]


def join_pregame_standings(games: DataFrame, ranking: DataFrame) -> DataFrame:
    """Join each team in each game to its latest record for that season published before the game date."""
    standings = published_records(ranking).withColumn(DAY, F.col("standingsdate"))
    return as_of_join(
        unpivot_team_games(games), standings, _TEAM_SEASON_KEY, DAY, same_day=False
    ).select("game_id", "venue", "team_id", "standingsdate", "wins", "losses")


def compute_pregame_form(
    league: League, num_recent_games: int = RECENT_GAMES
) -> DataFrame:
    """For each dated, decided game, compute both teams' rolling means over their latest games on earlier dates."""
    team_games = unpivot_team_games(
        filter_dated_rows(filter_decided_games(league.games))
    )
    team_day_key = [*_TEAM_SEASON_KEY, DAY]
    # Only a day's last N games can fall in a later day's rolling window. Spark applies this top-N filter before the
    # shuffle, and it limits each team's window partition to N rows per day.
    latest_daily_games = team_games.withColumn(
        "from_last",
        F.row_number().over(
            Window.partitionBy(*team_day_key).orderBy(F.desc("game_id"))
        ),
    ).where(F.col("from_last") <= num_recent_games)
    box_score_totals = league.bare_lines.groupBy("game_id", "team_id").agg(
        *(F.sum(name).alias(name) for name in _BOX_SCORE_SUM_COLUMNS)
    )

    team_season_window = Window.partitionBy(*_TEAM_SEASON_KEY).orderBy(DAY, "game_id")
    rolling_window = team_season_window.rowsBetween(-num_recent_games, -1)
    rolling_means = {
        f"mean_{name}": F.avg(name).over(rolling_window)
        for name in ("scored", "conceded", *_BOX_SCORE_SUM_COLUMNS)
    }
    form_columns = {
        "recent_count": F.count("*").over(rolling_window).cast("int"),
        **rolling_means,
    }
    form_by_day = (
        join_without_broadcast(
            latest_daily_games, box_score_totals, ["game_id", "team_id"], "left"
        )
        .fillna(0, _BOX_SCORE_SUM_COLUMNS)
        .withColumns(
            {
                **form_columns,
                "opens_day": ~F.col(DAY).eqNullSafe(
                    F.lag(DAY).over(team_season_window)
                ),
            }
        )
        .where("opens_day")
        .select(*team_day_key, *form_columns)
    )
    return lookup(team_games, form_by_day, team_day_key, "left").select(
        "game_id", "venue", "team_id", *form_columns
    )


def pregame_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach both teams' last published record to every game."""
    league = read_league(spark, data_dir)
    return join_pregame_standings(league.games, league.sources("ranking"))


@in_bounded_tasks
def pregame_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach both teams' recent points, rebounds, free throws and blocks to every game."""
    return compute_pregame_form(read_league(spark, data_dir))
