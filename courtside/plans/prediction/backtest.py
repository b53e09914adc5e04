"""Point-in-time backtesting of the predictor, using only results from before each game's date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.formulas import (
    DEFAULT_EXPONENT,
    expected_points,
    home_win_probability,
)
from courtside.league import read_league
from courtside.operators.joins import lookup
from courtside.plans.games import filter_dated_rows, filter_decided_games

NUM_CALIBRATION_BINS = 10

# Round probabilities to this many decimals so floating-point error cannot move a value like 0.5 into another bin.
_DECIMALS = 9


def run_backtest(games: DataFrame, exponent: float = DEFAULT_EXPONENT) -> DataFrame:
    """Return the outcome and pre-game estimates of every dated, decided game.

    Estimates are null until the home team has played at home and the away team has played away in that season.
    """
    features = decided_games = filter_dated_rows(filter_decided_games(games))
    for group_cols, home_alias, away_alias in (
        (["season", "team_id_home"], "host_offense", "host_defense"),
        (["season", "team_id_away"], "visitor_defense", "visitor_offense"),
        (["season"], "home_mean", "away_mean"),
    ):
        features = lookup(
            features,
            _compute_prior_day_means(decided_games, group_cols, home_alias, away_alias),
            [*group_cols, DAY],
            "left",
        )
    probability = home_win_probability(
        "host_offense", "host_defense", "visitor_offense", "visitor_defense", exponent
    )
    return features.select(
        "game_id",
        "season",
        F.expr("pts_home > pts_away AS home_won"),
        probability.alias("home_win_prob"),
        expected_points(
            "host_offense", "home_mean", "visitor_defense", "home_mean"
        ).alias("home_points"),
        expected_points(
            "visitor_offense", "away_mean", "host_defense", "away_mean"
        ).alias("away_points"),
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Return predicted and actual home win rates and the Brier score per season and equal-width probability bin."""
    scored = predictions.where(F.isnotnull("home_win_prob")).select(
        "season",
        F.round("home_win_prob", _DECIMALS).alias("p"),
        F.col("home_won").cast("double").alias("outcome"),
    )
    bin_index = F.least(
        F.floor(NUM_CALIBRATION_BINS * F.col("p")), F.lit(NUM_CALIBRATION_BINS - 1)
    ).cast("int")
    return scored.groupBy("season", bin_index.alias("band")).agg(
        F.count("*").alias("game_count"),
        F.avg("p").alias("mean_prob"),
        F.avg("outcome").alias("home_win_rate"),
        F.expr("avg(pow(p - outcome, 2)) AS brier_score"),
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predictor on every past game."""
    return run_backtest(read_league(spark, data_dir).games)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration, e.g. whether teams given a 70% win probability win about 70% of the time."""
    return compute_calibration(run_backtest(read_league(spark, data_dir).games))


def _compute_prior_day_means(
    games: DataFrame, group_cols: list[str], home_alias: str, away_alias: str
) -> DataFrame:
    """Return the mean home and away points over all earlier days, for each group and game day.

    The window runs over daily totals, so its size is bounded by the number of days, even for a season of all leagues.
    """
    prior_days_window = (
        Window.partitionBy(*group_cols)
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = games.groupBy(*group_cols, DAY).agg(
        F.count("*").alias("games"),
        F.sum("pts_home").alias("home"),
        F.sum("pts_away").alias("away"),
    )
    prior_game_count = F.sum("games").over(prior_days_window)
    return daily_totals.select(
        *group_cols,
        DAY,
        (F.sum("home").over(prior_days_window) / prior_game_count).alias(home_alias),
        (F.sum("away").over(prior_days_window) / prior_game_count).alias(away_alias),
    )
