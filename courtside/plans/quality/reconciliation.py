"""Reconcile final scores with box scores, and standings with game results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import read_league
from courtside.operators.asof import carry_forward
from courtside.operators.joins import join_without_broadcast
from courtside.plans.games import (
    filter_dated_rows,
    filter_decided_games,
    aggregate_results,
    unpivot_team_games,
)
from courtside.plans.loading.standings import published_records
from courtside.sizing import in_bounded_tasks


def reconcile_scores(
    games: DataFrame, lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the final score, box-score line count and box-score point total for each team in each game."""
    box_score_totals = lines.groupBy("game_id", "team_id").agg(
        F.count("*").alias("line_count"), F.sum("pts").alias("line_pts")
    )
    return (
        join_without_broadcast(
            unpivot_team_games(games), box_score_totals, ["game_id", "team_id"], "left"
        )
        .fillna(0, ["line_count", "line_pts"])
        .selectExpr(
            "game_id",
            "venue",
            "team_id",
            "scored AS game_pts",
            "line_count",
            "line_pts",
            *extra_columns,
        )
    )


def find_standings_mismatches(games: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return standings rows whose wins or losses differ from the team's results up to and including that date."""
    team_season_key = ["season", "team_id"]
    cumulative_window = Window.partitionBy(*team_season_key).orderBy(DAY)
    running_totals = aggregate_results(
        unpivot_team_games(filter_dated_rows(filter_decided_games(games))),
        *team_season_key,
        DAY,
    ).select(
        *team_season_key,
        F.col(DAY).alias("standingsdate"),
        F.sum("wins").over(cumulative_window).alias("counted_wins"),
        F.sum(F.expr("game_count - wins"))
        .over(cumulative_window)
        .alias("counted_losses"),
    )
    return (
        carry_forward(
            published_records(ranking),
            running_totals,
            team_season_key,
            "standingsdate",
            same_day=True,
        )
        .selectExpr(
            "season AS season_id",
            "team_id",
            "standingsdate",
            "wins - coalesce(counted_wins, 0) AS win_gap",
            "losses - coalesce(counted_losses, 0) AS loss_gap",
        )
        .where("win_gap <> 0 OR loss_gap <> 0")
    )


@in_bounded_tasks
def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every final score against the sum of the players' points."""
    league = read_league(spark, data_dir)
    status = (
        F.when(F.col("line_count") == 0, "no_lines")
        .when(F.col("line_pts") == F.col("game_pts"), "match")
        .otherwise("mismatch")
    )
    return reconcile_scores(league.games, league.bare_lines).withColumn(
        "status", status
    )


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published standings that do not match the game results."""
    league = read_league(spark, data_dir)
    return find_standings_mismatches(league.games, league.sources("ranking"))
