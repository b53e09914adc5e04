"""Elo ratings, updated once a week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.weeks import week_start
from courtside.league import read_league
from courtside.operators.joins import lookup
from courtside.plans.games import (
    OPPONENT_KEY_MAPPING,
    filter_dated_rows,
    filter_decided_games,
    aggregate_results,
    unpivot_team_games,
)
from courtside.scratch import (
    materialize,
    materialize_with_metrics,
    save,
    new_scratch_path,
)

INITIAL_RATING = 1500.0
K_FACTOR = 30.0

# The rating difference that corresponds to 10:1 odds.
RATING_SCALE = 400.0

_TEAM_SEASON_KEY = ["season", "team_id"]


def compute_weekly_elo(games: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Compute each team's Elo ``rating`` after every week in which it played a dated, decided game.

    Ratings reset each season. Expected results use the ratings at the start of the week, and a team's rating
    changes by ``k_factor`` times the mean difference between its actual and expected results.

    Weeks are processed sequentially, but within a week all teams across leagues and seasons are updated in
    parallel. There is one iteration per week of the longest season, and each includes only the seasons with at least
    that many weeks. Games with a null season are treated as a separate season, which can span the full date range.
    """
    spark = games.sparkSession
    matchups, week_count = _aggregate_weekly_matchups(games)
    # Write each week's ratings once, as both the next iteration's input and a partition of the final result.
    history_path = new_scratch_path(spark, "elo")
    ratings = (
        matchups.select(*_TEAM_SEASON_KEY, "last_week_no")
        .distinct()
        .withColumn("rating", F.lit(INITIAL_RATING))
    )
    for week_no in range(1, max(week_count, 1) + 1):
        active_ratings = ratings.where(F.col("last_week_no") >= week_no)
        updated = _update_ratings(
            active_ratings, matchups.where(F.col("week_no") == week_no), k_factor
        )
        ratings = save(updated, f"{history_path}/week_no={week_no}")
    weekly_ratings = (
        spark.read.schema(ratings.schema).parquet(history_path).where("game_count > 0")
    )
    return weekly_ratings.select(
        "season", "week_start", "team_id", "game_count", "rating"
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings for every team and season."""
    return compute_weekly_elo(read_league(spark, data_dir).games)


def _update_ratings(
    ratings: DataFrame, matchups: DataFrame, k_factor: float
) -> DataFrame:
    """Update every team's rating from one week's ``matchups``; ``game_count`` is null for teams with no games."""
    ratings = ratings.select(*_TEAM_SEASON_KEY, "last_week_no", "rating")
    joined = lookup(
        matchups,
        ratings.selectExpr(*_TEAM_SEASON_KEY, "rating AS own_rating"),
        _TEAM_SEASON_KEY,
        "left",
    )
    joined = lookup(
        joined,
        ratings.selectExpr(*_TEAM_SEASON_KEY, "rating AS their_rating"),
        OPPONENT_KEY_MAPPING,
        "left",
    )
    wins_above_expected = f"wins - game_count / (1 + pow(10, (their_rating - own_rating) / {RATING_SCALE}))"
    return (
        joined.unionByName(ratings, allowMissingColumns=True)
        .groupBy(*_TEAM_SEASON_KEY, "last_week_no")
        .agg(
            F.expr("min(week_start) AS week_start"),
            F.expr("sum(game_count) AS game_count"),
            F.expr(
                f"min(rating) + coalesce({k_factor} * sum({wins_above_expected}) / sum(game_count), 0) AS rating"
            ),
        )
    )


def _aggregate_weekly_matchups(games: DataFrame) -> tuple[DataFrame, int]:
    """Return results per team, opponent and week (numbered from 1 in each season), and the maximum week number."""
    team_games = unpivot_team_games(
        filter_dated_rows(filter_decided_games(games))
    ).withColumn("week_start", week_start(DAY))
    matchups = aggregate_results(
        team_games, *_TEAM_SEASON_KEY, "opponent_id", "week_start"
    ).drop("points_for", "points_against")
    matchups = materialize(matchups, "meetings")
    season_window = Window.partitionBy("season")
    week_columns = {
        "week_no": F.row_number().over(season_window.orderBy("week_start")),
        "last_week_no": F.count("*").over(season_window),
    }
    calendar = (
        matchups.select("season", "week_start").distinct().withColumns(week_columns)
    )
    calendar, metrics = materialize_with_metrics(
        calendar, "calendar", last=F.max("week_no")
    )
    # Partition by week so that each iteration reads only its own games.
    weekly_matchups = lookup(matchups, calendar, ["season", "week_start"], "left")
    return (
        save(weekly_matchups, new_scratch_path(games.sparkSession, "weeks"), "week_no"),
        metrics["last"] or 0,
    )
