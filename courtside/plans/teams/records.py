"""Expected wins, head-to-head records and strength of schedule, computed from decided games only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.formulas import pythagorean
from courtside.league import read_league
from courtside.operators.joins import lookup, join_without_broadcast
from courtside.plans.games import (
    OPPONENT_KEY_MAPPING,
    filter_decided_games,
    aggregate_season_matchups,
    aggregate_season_records,
    unpivot_team_games,
)
from courtside.scratch import materialize


def compute_expected_wins(games: DataFrame) -> DataFrame:
    """Compare actual and Pythagorean expected wins per team and season. ``luck_ratio`` > 1 means overperformance."""
    expected_wins = F.col("game_count") * pythagorean("points_for", "points_against")
    return (
        aggregate_season_records(games)
        .withColumn("expected_wins", expected_wins)
        .withColumn("luck_ratio", F.try_divide("wins", "expected_wins"))
    )


def aggregate_head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate results for each pair of opponents, including the date and winner of their latest dated game."""
    matchups = unpivot_team_games(filter_decided_games(games)).where(
        "team_id < opponent_id"
    )
    winner = F.expr("if(scored > conceded, team_id, opponent_id)")
    recency_sort_key = F.when(F.isnotnull(DAY), F.struct(DAY, "game_id"))
    return matchups.groupBy(
        F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b")
    ).agg(
        F.count("*").alias("game_count"),
        F.expr("count_if(scored > conceded) AS wins_a"),
        F.expr("count_if(scored < conceded) AS wins_b"),
        F.sum("scored").alias("points_a"),
        F.sum("conceded").alias("points_b"),
        F.max(DAY).alias("last_date"),
        F.max_by(winner, recency_sort_key).alias("last_winner"),
    )


def compute_schedule_strength(games: DataFrame) -> DataFrame:
    """Compute the season win percentage of each team, its opponents and its opponents' opponents.

    An opponent's win percentage excludes its games against the team and is weighted by the number of those games.
    """
    matchups = materialize(
        aggregate_season_matchups(games).drop("points_for", "points_against"),
        "meetings",
    )
    season_totals = matchups.groupBy("season", "team_id").agg(
        F.sum("game_count").alias("their_games"), F.sum("wins").alias("their_wins")
    )
    opponent_win_pct = F.expr(
        "try_divide(their_wins - (game_count - wins), their_games - game_count)"
    )
    first_order = materialize(
        lookup(matchups, season_totals, OPPONENT_KEY_MAPPING, "left")
        .groupBy("season", "team_id")
        .agg(
            F.expr("sum(game_count) AS game_count"),
            F.expr("sum(wins) / sum(game_count) AS win_pct"),
            _game_weighted_mean(opponent_win_pct).alias("opp_win_pct"),
        ),
        "schedules",
    )
    second_order = (
        lookup(
            matchups,
            first_order.select("season", "team_id", "opp_win_pct"),
            OPPONENT_KEY_MAPPING,
            "left",
        )
        .groupBy("season", "team_id")
        .agg(_game_weighted_mean(F.col("opp_win_pct")).alias("opp_opp_win_pct"))
    )
    return join_without_broadcast(first_order, second_order, ["season", "team_id"])


def expected_vs_actual_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual wins with the wins expected from its points scored and conceded."""
    return compute_expected_wins(read_league(spark, data_dir).games)


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize head-to-head results for each pair of teams across all seasons."""
    return aggregate_head_to_head(read_league(spark, data_dir).games)


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each team's strength of schedule. The predictor assumes that all schedules are equally difficult."""
    return compute_schedule_strength(read_league(spark, data_dir).games)


def _game_weighted_mean(value: Column) -> Column:
    """Return the mean of a per-opponent value, weighted by game count and ignoring nulls."""
    game_count = F.col("game_count")
    return F.sum(value * game_count) / F.sum(F.when(value.isNotNull(), game_count))
