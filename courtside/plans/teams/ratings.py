"""Team and season scoring averages used as inputs to the predictor.

Home and away games are rated separately so that predictions account for home advantage. Games without a score are
stored as 0-0 and lower these means, except in functions documented as using only decided games.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.formulas import pythagorean, strength_factor
from courtside.functions.text import team_code_key
from courtside.league import TEAMS, read_league
from courtside.operators.joins import lookup
from courtside.plans.games import (
    IS_DECIDED,
    filter_dated_rows,
    filter_decided_games,
    aggregate_results,
    unpivot_team_games,
)

TEAM_VENUE_KEY = ("season", "team_id", "venue")
HALF_LIFE_DAYS = 30.0


def compute_venue_means(team_games: DataFrame) -> DataFrame:
    """Compute ``game_count`` and mean points scored and conceded per season, team and venue."""
    return aggregate_results(team_games, *TEAM_VENUE_KEY).selectExpr(
        *TEAM_VENUE_KEY,
        "game_count",
        "points_for / game_count AS offense",
        "points_against / game_count AS defense",
    )


def compute_means_by_code(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the :func:`compute_venue_means` metrics per team ``code``, pooling the games of teams that share one."""
    team_codes = teams.select("team_id", team_code_key("abbreviation").alias("code"))
    # Pre-aggregate by team so that codes are joined and collated once per team instead of once per game.
    return (
        lookup(
            aggregate_results(unpivot_team_games(games), *TEAM_VENUE_KEY),
            team_codes,
            TEAMS.key,
        )
        .groupBy("season", "code", "venue")
        .agg(
            F.expr("sum(game_count) AS game_count"),
            F.expr("sum(points_for) / sum(game_count) AS offense"),
            F.expr("sum(points_against) / sum(game_count) AS defense"),
        )
    )


def compute_season_means(games: DataFrame) -> DataFrame:
    """Compute each season's ``home_mean`` and ``away_mean`` points, averaged over games rather than teams."""
    return games.groupBy("season").agg(
        F.avg("pts_home").alias("home_mean"), F.avg("pts_away").alias("away_mean")
    )


def compute_pooled_ratings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Label each pool from :func:`compute_means_by_code` with its lowest team ID and that team's original code."""
    pool_labels = teams.groupBy(team_code_key("abbreviation").alias("code")).agg(
        F.min("team_id").alias("pool_team_id"),
        F.min_by("abbreviation", "team_id").alias("team_code"),
    )
    return lookup(
        compute_means_by_code(games, teams), pool_labels, ["code"], "left"
    ).select(
        "season",
        "pool_team_id",
        "venue",
        "team_code",
        "game_count",
        "offense",
        "defense",
    )


def compare_baselines(games: DataFrame) -> DataFrame:
    """Compute each season's mean points over all games and over decided games only."""
    return games.groupBy("season").agg(
        F.expr("count(*) AS game_count"),
        F.expr("avg(pts_home) AS home_mean"),
        F.expr("avg(pts_away) AS away_mean"),
        F.expr(f"count_if({IS_DECIDED}) AS decided_count"),
        F.expr(f"avg(pts_home) FILTER (WHERE {IS_DECIDED}) AS decided_home_mean"),
        F.expr(f"avg(pts_away) FILTER (WHERE {IS_DECIDED}) AS decided_away_mean"),
    )


def compute_strength_factors(games: DataFrame) -> DataFrame:
    """Compute offense and defense relative to the season baseline, and expected win percentage, per team and venue."""
    offense_baseline = F.expr("if(venue = 'home', home_mean, away_mean)")
    defense_baseline = F.expr("if(venue = 'home', away_mean, home_mean)")
    return lookup(
        compute_venue_means(unpivot_team_games(games)),
        compute_season_means(games),
        ["season"],
        "left",
    ).select(
        *TEAM_VENUE_KEY,
        strength_factor("offense", offense_baseline).alias("offense_factor"),
        strength_factor("defense", defense_baseline).alias("defense_factor"),
        pythagorean("offense", "defense").alias("expected_win_pct"),
    )


def compute_recency_weighted_means(
    games: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute means over dated, decided games, with weights halving every ``half_life_days`` before the latest game."""
    # Pre-aggregate by team and day to limit window partitions to one row per day, however many games a team plays.
    daily_totals = aggregate_results(
        unpivot_team_games(filter_dated_rows(filter_decided_games(games))),
        *TEAM_VENUE_KEY,
        DAY,
    )
    return (
        daily_totals.withColumn(
            "last_date", F.max(DAY).over(Window.partitionBy(*TEAM_VENUE_KEY))
        )
        .withColumn("weight", F.pow(0.5, F.datediff("last_date", DAY) / half_life_days))
        .groupBy(*TEAM_VENUE_KEY)
        .agg(
            F.expr("sum(game_count) AS game_count"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(weight * points_for) / sum(weight * game_count) AS offense"),
            F.expr(
                "sum(weight * points_against) / sum(weight * game_count) AS defense"
            ),
        )
        .withColumn("expected_win_pct", pythagorean("offense", "defense"))
    )


def team_venue_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predictor's offense and defense ratings for every team code."""
    league = read_league(spark, data_dir)
    return compute_pooled_ratings(league.games, league.teams)


def season_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's scoring baseline and how much games without a result lower it."""
    return compare_baselines(read_league(spark, data_dir).games)


def team_strength_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every team's offense and defense relative to the season baseline."""
    return compute_strength_factors(read_league(spark, data_dir).games)


def recency_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team, weighting recent games more heavily."""
    return compute_recency_weighted_means(read_league(spark, data_dir).games)
