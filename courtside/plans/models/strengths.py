"""Team ratings adjusted for strength of schedule, solved for all teams and seasons at once.

The guest team connects all leagues, so a season cannot be solved independently per league. Each iteration
is a join and an aggregation over team matchups.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.formulas import log5
from courtside.league import read_league
from courtside.operators.joins import lookup
from courtside.operators.solver import solve
from courtside.plans.games import OPPONENT_KEY_MAPPING, aggregate_season_matchups
from courtside.scratch import materialize

# Number of pseudo-games with an average outcome added to every team to regularize small samples.
PRIOR_GAMES = 10

# Bounds on the relative error of the results.
POINTS_TOLERANCE = 1e-3
RATING_TOLERANCE = 5e-3

_TEAM_SEASON_KEY = ["season", "team_id"]


def fit_adjusted_points(
    games: DataFrame, tolerance: float = POINTS_TOLERANCE
) -> DataFrame:
    """Fit each team's ``offense`` and ``defense``: expected points scored and conceded against an average opponent.

    Offense is the season's mean score plus the team's mean points above its opponents' defense ratings. Defense is
    defined analogously, so all ratings within a season depend on each other.
    """
    matchups = materialize(aggregate_season_matchups(games), "meetings")
    season_means = matchups.groupBy("season").agg(
        F.expr("sum(points_for) / sum(game_count) AS level")
    )
    initial_ratings = lookup(
        _aggregate_team_totals(matchups), season_means, ["season"], "left"
    ).selectExpr(
        "*",
        f"double(game_count + {PRIOR_GAMES}) AS stiffness",
        f"(points_for + {PRIOR_GAMES} * level) / stiffness AS offense",
        f"(points_against + {PRIOR_GAMES} * level) / stiffness AS defense",
    )
    schedule = matchups.select(*_TEAM_SEASON_KEY, "opponent_id", "game_count")
    opponent_aggs = [
        F.expr("sum(game_count * offense) AS offense_faced"),
        F.expr("sum(game_count * defense) AS defense_faced"),
        F.expr(f"sum(game_count * {PRIOR_GAMES} / stiffness) AS prior_faced"),
    ]

    def compute_step(ratings: DataFrame) -> DataFrame:
        opponents = lookup(
            schedule,
            ratings.select(*_TEAM_SEASON_KEY, "offense", "defense", "stiffness"),
            OPPONENT_KEY_MAPPING,
            "left",
        )
        return ratings.join(
            opponents.groupBy(*_TEAM_SEASON_KEY).agg(*opponent_aggs), _TEAM_SEASON_KEY
        ).selectExpr(
            "*",
            "level + (points_for - defense_faced) / stiffness - offense AS offense_step",
            "level + (points_against - offense_faced) / stiffness - defense AS defense_step",
            f"({PRIOR_GAMES} + prior_faced) / stiffness AS anchoring",
        )

    metrics = {
        "step": F.expr("max(greatest(abs(offense_step), abs(defense_step)))"),
        "anchoring": F.min("anchoring"),
        "scale": F.expr(
            "min(greatest(least(abs(offense), abs(defense)), level / 1000))"
        ),
    }
    solution = solve(
        initial_ratings,
        ["offense", "defense"],
        compute_step,
        metrics,
        _make_convergence_check(tolerance),
    )
    return solution.select(*_TEAM_SEASON_KEY, "game_count", "offense", "defense")


def fit_bradley_terry_ratings(
    games: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Fit each team's ``rating`` so that its log5 win probabilities sum to its actual wins.

    This is the Bradley-Terry model. It is solved for the log odds of the ratings, using the update rule from Newman,
    "Efficient Computation of Rankings from Pairwise Comparisons" (2023).
    """
    matchups = materialize(aggregate_season_matchups(games), "meetings")
    pseudo_count = f"{PRIOR_GAMES / 2}D"
    initial_strengths = _aggregate_team_totals(matchups).selectExpr(
        *_TEAM_SEASON_KEY,
        "game_count",
        "wins",
        f"ln((wins + {pseudo_count}) / (game_count - wins + {pseudo_count})) AS strength",
    )
    rating_expr = "1 / (1 + exp(-strength))"
    prior_variance = f"{PRIOR_GAMES} * rating * (1 - rating)"
    win_prob = log5("rating", "their_rating")
    matchup_aggs = [
        F.expr("sum(wins * (1 - chance)) AS unexpected_wins"),
        F.expr("sum((game_count - wins) * chance) AS unexpected_losses"),
        F.expr("sum(game_count * chance * (1 - chance)) AS variance"),
        F.expr(
            "sum(game_count * chance * (1 - chance) * their_anchoring) AS prior_faced"
        ),
    ]

    def compute_step(strengths: DataFrame) -> DataFrame:
        ratings = strengths.selectExpr("*", f"{rating_expr} AS rating")
        # The variance of a game's outcome is at most 1/4, which gives a lower bound on the prior's weight.
        team_ratings = ratings.selectExpr(
            *_TEAM_SEASON_KEY,
            "rating",
            f"{prior_variance} / ({prior_variance} + game_count / 4) AS least",
        )
        opponent_ratings = team_ratings.toDF(
            *_TEAM_SEASON_KEY, "their_rating", "their_anchoring"
        )
        joined = lookup(
            lookup(matchups, team_ratings, _TEAM_SEASON_KEY, "left"),
            opponent_ratings,
            OPPONENT_KEY_MAPPING,
            "left",
        )
        return ratings.join(
            joined.withColumn("chance", win_prob)
            .groupBy(*_TEAM_SEASON_KEY)
            .agg(*matchup_aggs),
            _TEAM_SEASON_KEY,
        ).selectExpr(
            "*",
            f"unexpected_wins + {pseudo_count} * (1 - rating) AS upward",
            f"unexpected_losses + {pseudo_count} * rating AS downward",
            f"variance + {prior_variance} AS stiffness",
            "ln(upward / downward) AS strength_step",
            f"({prior_variance} + prior_faced) / stiffness AS anchoring",
        )

    metrics = {
        "step": F.expr("max(abs(upward - downward) / stiffness)"),
        "anchoring": F.min("anchoring"),
    }
    solution = solve(
        initial_strengths,
        ["strength"],
        compute_step,
        metrics,
        _make_convergence_check(tolerance),
    )
    return solution.select(*_TEAM_SEASON_KEY, "game_count", "wins", "rating")


def schedule_adjusted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offense and defense ratings adjusted for strength of schedule."""
    return fit_adjusted_points(read_league(spark, data_dir).games)


def log5_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ratings under which the log5 formula best explains each season's results."""
    return fit_bradley_terry_ratings(read_league(spark, data_dir).games)


def _aggregate_team_totals(matchups: DataFrame) -> DataFrame:
    stat_columns = ("game_count", "wins", "points_for", "points_against")
    return matchups.groupBy(*_TEAM_SEASON_KEY).agg(
        *(F.sum(name).alias(name) for name in stat_columns)
    )


def _make_convergence_check(tolerance: float) -> Callable[[Mapping[str, Any]], bool]:
    """Return a convergence check that bounds the distance to the solution; a small step alone does not bound it.

    A team's error is its step plus a weighted mean of its opponents' errors, in which the prior's pseudo-games
    have zero error. If the prior's weight over two hops is at least ``anchoring``, no error exceeds
    ``2 * step / anchoring``.
    """
    return lambda metric_values: 2 * metric_values["step"] <= tolerance * metric_values[
        "anchoring"
    ] * metric_values.get("scale", 1)
