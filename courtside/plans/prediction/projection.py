"""Project end-of-season records from a cut-off date by predicting every remaining game."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.formulas import DEFAULT_EXPONENT, home_win_probability
from courtside.league import read_league
from courtside.operators.joins import lookup
from courtside.plans.games import IS_DECIDED, filter_dated_rows, unpivot_team_games
from courtside.plans.teams.ratings import compute_venue_means
from courtside.scratch import materialize


def forecast_schedule(
    games: DataFrame,
    cut_off: datetime.date | None = None,
    exponent: float = DEFAULT_EXPONENT,
) -> DataFrame:
    """Return games between distinct teams with ``is_over`` and the win probability ``home_chance`` as of ``cut_off``.

    The cut-off defaults to each season's median game date. A game is completed if it is decided and dated on or
    before the cut-off, and its probability is then 0 or 1. All others count as remaining, including those without a
    date or score. Teams are rated on completed games; a team with none at a venue is treated as average there.
    """
    games = materialize(games.where("team_id_home <> team_id_away"), "schedule")
    if cut_off is None:
        games = lookup(games, _compute_median_dates(games), ["season"], "left")
    else:
        games = games.withColumn("cut_off", F.lit(cut_off))
    games = games.withColumn(
        "is_over", F.expr(f"{IS_DECIDED} AND ({DAY} <= cut_off) IS TRUE")
    )
    ratings = materialize(
        compute_venue_means(unpivot_team_games(games.where("is_over"))), "ratings"
    )
    rated_games = games
    for venue in ("home", "away"):
        venue_ratings = ratings.where(F.col("venue") == venue).select(
            "season", "team_id", F.struct("*").alias(venue)
        )
        rated_games = lookup(
            rated_games,
            venue_ratings,
            {"season": "season", f"team_id_{venue}": "team_id"},
            "left",
        )
    mean_points = (
        F.coalesce(f"{side}.{stat}", F.lit(1.0))
        for side in ("home", "away")
        for stat in ("offense", "defense")
    )
    outcome = F.expr("double(pts_home > pts_away)")
    home_win_prob = F.when(F.col("is_over"), outcome).otherwise(
        home_win_probability(*mean_points, exponent)
    )
    return rated_games.select(*games.columns, home_win_prob.alias("home_chance"))


def compute_projected_records(forecast: DataFrame) -> DataFrame:
    """Aggregate :func:`forecast_schedule` output into each team's ``projected_wins`` and recorded ``final_wins``.

    ``wins_spread`` is the standard deviation of the win total, assuming the ratings are correct.
    """
    return (
        unpivot_team_games(forecast, "cut_off", "is_over", "home_chance")
        .groupBy("season", "team_id", "cut_off")
        .agg(
            F.expr("count_if(is_over AND scored > conceded) AS wins_so_far"),
            F.expr("count_if(NOT is_over) AS games_left"),
            F.expr(
                "sum(if(venue = 'home', home_chance, 1 - home_chance)) AS projected_wins"
            ),
            F.expr("sqrt(sum(home_chance * (1 - home_chance))) AS wins_spread"),
            F.expr("count_if(scored > conceded AND conceded > 0) AS final_wins"),
        )
    )


def season_projection(
    spark: SparkSession, data_dir: str, cut_off: datetime.date | None = None
) -> DataFrame:
    """Project every team's final wins as of each season's midpoint, or as of ``cut_off`` if given."""
    return compute_projected_records(
        forecast_schedule(read_league(spark, data_dir).games, cut_off)
    )


def _compute_median_dates(games: DataFrame) -> DataFrame:
    """Return each season's (lower) median game date as ``cut_off``.

    The windows run over daily counts, so their size is bounded by the number of days in a season.
    """
    season_window = Window.partitionBy("season")
    reached_midpoint = 2 * F.sum("count").over(season_window.orderBy(DAY)) >= F.sum(
        "count"
    ).over(season_window)
    daily_counts = (
        filter_dated_rows(games)
        .groupBy("season", DAY)
        .count()
        .withColumn("reached", reached_midpoint)
    )
    return (
        daily_counts.where("reached").groupBy("season").agg(F.min(DAY).alias("cut_off"))
    )
