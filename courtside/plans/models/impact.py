"""Estimate each player's effect on the final margin, controlling for teammates and opponents.

This is a ridge regression of the margin on each player's share of playing time. With one coefficient per
player, the model is too large for a single process, so the coefficients stay in a DataFrame throughout.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.league import League, read_league
from courtside.operators.joins import join_without_broadcast
from courtside.operators.matrices import multiplying
from courtside.operators.solver import solve
from courtside.plans.games import filter_decided_games
from courtside.scratch import (
    run_with_scratch_cleanup,
    materialize,
    materialize_with_metrics,
)
from courtside.sizing import in_bounded_tasks

GAME_SECONDS = 2880
RIDGE_PENALTY = 10.0

# Maximum relative gap between the loss and its minimum.
LOSS_TOLERANCE = 0.008

# Teammates' coefficients are updated simultaneously to fit the same margins, so damp each step to avoid overshooting.
_DAMPING = 0.2


def fit_impact_ratings(
    league: League, penalty: float = RIDGE_PENALTY, tolerance: float = LOSS_TOLERANCE
) -> DataFrame:
    """Fit each player's ``impact``, in points per full game played, and a ``home_edge`` shared by all games.

    Home advantage is not fitted as a separate coefficient: it is the mean margin minus the mean player contribution.
    """
    games, margin_stats = materialize_with_metrics(
        filter_decided_games(league.games).withColumn(
            "margin", F.expr("pts_home - pts_away")
        ),
        "margins",
        count=F.greatest(F.count("*"), F.lit(1)),
        mean=F.zeroifnull(F.avg("margin")),
        squares=F.zeroifnull(F.expr("sum(margin * margin)")),
    )
    design_matrix = materialize(_build_design_matrix(league, games), "design")

    def compute_home_edge(ratings: DataFrame) -> Column:
        return (
            margin_stats["mean"]
            - ratings.select(F.expr("sum(home_share * impact)")).scalar()
            / margin_stats["count"]
        )

    def compute_step(ratings: DataFrame) -> DataFrame:
        predictions = multiply(ratings.withColumnRenamed("impact", "value"))
        gram_product = multiply_transpose(
            predictions.withColumnRenamed("product", "value")
        )
        intercept_correction = F.col("home_share") * (
            compute_home_edge(ratings) - margin_stats["mean"]
        )
        negative_gradient = (
            F.col("target")
            - F.col("product")
            - intercept_correction
            - penalty * F.col("impact")
        )
        with_gradient = join_without_broadcast(
            ratings, gram_product, ["player_id"], "left"
        ).withColumn("pull", negative_gradient)
        return with_gradient.withColumn(
            "impact_step", _DAMPING * F.col("pull") / F.col("stiffness")
        )

    def has_converged(metric_values: Mapping[str, Any]) -> bool:
        """Check the optimality gap, which the gradient bounds because the penalty makes the loss strongly convex."""
        gap_bound = metric_values["gradient"] / penalty
        loss = (
            margin_stats["squares"]
            - margin_stats["count"] * margin_stats["mean"] ** 2
            - metric_values["saved"]
        )
        return gap_bound <= max(
            tolerance * (loss - gap_bound), 1e-24 * margin_stats["squares"]
        )

    metrics = {
        "saved": F.expr("sum(impact * (target + pull))"),
        "gradient": F.expr("sum(pull * pull)"),
    }
    initial_ratings = materialize(
        _initialize_impacts(design_matrix, margin_stats["mean"], penalty), "start"
    )
    with (
        multiplying(design_matrix, "game_id", "player_id") as multiply,
        multiplying(design_matrix, "player_id", "game_id") as multiply_transpose,
    ):
        solution = solve(
            initial_ratings, ["impact"], compute_step, metrics, has_converged
        )
    return solution.select(
        "player_id",
        "game_count",
        "impact",
        compute_home_edge(solution).alias("home_edge"),
    )


@in_bounded_tasks
def player_impact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every player's effect on the final margin."""
    return run_with_scratch_cleanup(
        spark, lambda: fit_impact_ratings(read_league(spark, data_dir)), "impacts"
    )


def _build_design_matrix(league: League, games: DataFrame) -> DataFrame:
    """Build the sparse design matrix: each player's signed share of playing time per game, with the game's margin."""
    sign_expr = (
        "CASE team_id WHEN team_id_home THEN 1 WHEN team_id_away THEN -1 ELSE 0 END"
    )
    weight_expr = f"{sign_expr} * seconds / {GAME_SECONDS} AS weight"
    return (
        league.lines_of(games)
        .selectExpr("game_id", "player_id", weight_expr, "margin")
        .where("weight <> 0")
    )


def _initialize_impacts(
    design_matrix: DataFrame, mean_margin: float, penalty: float
) -> DataFrame:
    """Precompute each player's constant terms and an initial ``impact`` that ignores all other players."""
    player_totals = design_matrix.groupBy("player_id").agg(
        F.expr("count(*) AS game_count"),
        F.expr("sum(weight) AS home_share"),
        F.sum(F.col("weight") * (F.col("margin") - mean_margin)).alias("target"),
        (F.expr("sum(weight * weight)") + penalty).alias("stiffness"),
    )
    return player_totals.withColumn(
        "impact", _DAMPING * F.col("target") / F.col("stiffness")
    )
