"""Win probability and expected score for two teams, which may come from different seasons.

The home team is rated on its home games and the away team on its away games. The probability depends only on the
two teams' points, while the score is also scaled by each season's scoring average, so in a close game they can
favour different teams.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.formulas import (
    DEFAULT_EXPONENT,
    expected_points,
    home_win_probability,
)
from courtside.functions.text import team_code_key
from courtside.league import GAMES, TEAMS, StoredLeague, read_league
from courtside.operators.joins import lookup
from courtside.operators.keys import TableSpec
from courtside.operators.pairs import generate_pairs
from courtside.plans.games import get_league_members, unpivot_team_games
from courtside.plans.loading.load import load_temporary
from courtside.plans.teams.ratings import (
    compute_means_by_code,
    compute_season_means,
    compute_venue_means,
)
from courtside.scratch import materialize
from courtside.sources.raw import read_source
from courtside.sources.store import Store
from courtside.sources.warehouse import Database, open_database

ESTIMATE_COLUMNS = ("home_win_prob", "home_points", "away_points")
PREDICTIONS = TableSpec("predictions", key=("request_id",))

# Format strings for the user-facing prediction text.
WIN_TEXT_TEMPLATE = "%s has %.1f%% of win"
SCORE_TEXT_TEMPLATE = "Expected score: %s %.1f - %s %.1f"


def with_estimates(
    matchups: DataFrame, exponent: float = DEFAULT_EXPONENT
) -> DataFrame:
    """Replace the ``host`` and ``visitor`` structs with ``ESTIMATE_COLUMNS`` and a ``status``.

    Each struct has the team's ``offense`` and ``defense`` at its venue and its season's ``home_mean`` and
    ``away_mean``. The status is ``no_games`` if a struct is null, ``undefined`` if a formula would divide by
    zero, and ``ok`` otherwise. All estimates are null unless the status is ``ok``.
    """
    predictions = matchups.withColumns(
        {
            "home_win_prob": home_win_probability(
                *map(
                    F.col,
                    (
                        "host.offense",
                        "host.defense",
                        "visitor.offense",
                        "visitor.defense",
                    ),
                ),
                exponent,
            ),
            "home_points": expected_points(
                *map(
                    F.col,
                    (
                        "host.offense",
                        "host.home_mean",
                        "visitor.defense",
                        "visitor.home_mean",
                    ),
                )
            ),
            "away_points": expected_points(
                *map(
                    F.col,
                    (
                        "visitor.offense",
                        "visitor.away_mean",
                        "host.defense",
                        "host.away_mean",
                    ),
                )
            ),
        }
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ESTIMATE_COLUMNS)
    )
    status = (
        F.when(is_complete, "ok")
        .when(F.expr("host IS NULL OR visitor IS NULL"), "no_games")
        .otherwise("undefined")
    )
    masked_estimates = {
        name: F.when(is_complete, F.col(name)) for name in ESTIMATE_COLUMNS
    }
    return predictions.withColumns({**masked_estimates, "status": status}).drop(
        "host", "visitor"
    )


def _with_rating(means: DataFrame, games: DataFrame) -> DataFrame:
    """Add the ``rating`` struct that :func:`with_estimates` expects for each team."""
    rating = F.struct("offense", "defense", "home_mean", "away_mean")
    return lookup(means, compute_season_means(games), ["season"], "left").withColumn(
        "rating", rating
    )


def compute_ratings_by_code(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute a ``rating`` per season, team code and venue, materialized for reuse across predictions."""
    ratings = _with_rating(compute_means_by_code(games, teams), games).select(
        "season", "code", "venue", "rating"
    )
    return materialize(ratings, "ratings")


def predict(
    requests: DataFrame, ratings: DataFrame, exponent: float = DEFAULT_EXPONENT
) -> DataFrame:
    """Predict each requested matchup of ``home_season``, ``home_team``, ``away_season`` and ``away_team``.

    ``ratings`` comes from :func:`compute_ratings_by_code`. Requests that cannot be scored are kept, with the
    reason in ``status``.
    """
    for venue, rating_col in (("home", "host"), ("away", "visitor")):
        venue_ratings = ratings.where(F.col("venue") == venue).select(
            "season", "code", F.col("rating").alias(rating_col)
        )
        keyed_requests = requests.withColumn("code", team_code_key(f"{venue}_team"))
        requests = lookup(
            keyed_requests,
            venue_ratings,
            {f"{venue}_season": "season", "code": "code"},
            "left",
        ).drop("code")
    return with_estimates(requests, exponent)


def predict_game(
    spark: SparkSession,
    database: str | Store,
    home_season: int,
    home_team: str,
    away_season: int,
    away_team: str,
    exponent: float = DEFAULT_EXPONENT,
) -> DataFrame:
    """Predict one game from a loaded database, reading only the two requested seasons."""
    league = StoredLeague(open_database(spark, database))
    request = spark.range(1, numPartitions=1).select(
        F.lit(home_season).cast("long").alias("home_season"),
        F.lit(home_team).cast("string").alias("home_team"),
        F.lit(away_season).cast("long").alias("away_season"),
        F.lit(away_team).cast("string").alias("away_team"),
    )
    games = league.games.where(F.col("season").isin(home_season, away_season))
    teams = league.teams.where(team_code_key("abbreviation").isin(home_team, away_team))
    return predict(request, compute_ratings_by_code(games, teams), exponent)


def process_prediction_requests(
    database: Database, requests: DataFrame, ratings: DataFrame
) -> int:
    """Append a prediction for each request id not yet in the predictions table; return the number of rows added."""
    # Rows sharing a request id are exact duplicates, so distinct() suffices and deduplicates map-side before the shuffle.
    predictions = predict(requests.distinct(), ratings).select(
        "request_id", *ESTIMATE_COLUMNS, "status"
    )
    return database.append_clean(PREDICTIONS, predictions, requests)


def with_prediction_text(predictions: DataFrame) -> DataFrame:
    """Filter to successful predictions and add ``win_text`` and ``score_text``, using the team codes as entered."""
    return predictions.where("status = 'ok'").withColumns(
        {
            "win_text": F.format_string(
                WIN_TEXT_TEMPLATE, "home_team", 100 * F.col("home_win_prob")
            ),
            "score_text": F.format_string(
                SCORE_TEXT_TEMPLATE,
                "home_team",
                "home_points",
                "away_team",
                "away_points",
            ),
        }
    )


def predict_league_matchups(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Predict every home/away pair of team ids within each league and season."""
    any_non_null = partial(F.any_value, ignoreNulls=True)
    team_ratings = (
        _with_rating(compute_venue_means(unpivot_team_games(games)), games)
        .groupBy("season", "team_id")
        .agg(
            *(
                any_non_null(F.when(F.col("venue") == venue, F.col("rating"))).alias(
                    venue
                )
                for venue in ("home", "away")
            )
        )
    )
    matchups = (
        generate_pairs(
            lookup(team_ratings, get_league_members(teams), TEAMS.key),
            ["season", "league_id"],
            "team_id",
            ordered=True,
        )
        .where("a.home IS NOT NULL AND b.away IS NOT NULL")
        .selectExpr(
            "season",
            "a.team_id AS team_id_home",
            "b.team_id AS team_id_away",
            "league_id",
            "a.home AS host",
            "b.away AS visitor",
        )
    )
    return with_estimates(matchups).drop("status")


def matchup_prediction_single(
    spark: SparkSession,
    data_dir: str,
    home_season: int = 2017,
    home_team: str = "WQJL",
    away_season: int = 2019,
    away_team: str = "GKZR",
) -> DataFrame:
    """Load teams and games, and predict one game."""
    database = load_temporary(spark, data_dir, TEAMS, GAMES)
    return predict_game(spark, database, home_season, home_team, away_season, away_team)


def matchup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load teams and games, process each distinct request, and return the stored predictions."""
    database = load_temporary(spark, data_dir, TEAMS, GAMES)
    ratings = compute_ratings_by_code(database.read(GAMES), database.read(TEAMS))
    process_prediction_requests(
        database, read_source(spark, data_dir, "matchups"), ratings
    )
    return database.read(PREDICTIONS)


def matchup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing win probability and score text for every request that can be scored."""
    league = read_league(spark, data_dir)
    predictions = predict(
        league.sources("matchups").distinct(),
        compute_ratings_by_code(league.games, league.teams),
    )
    return with_prediction_text(predictions).select(
        "request_id", "win_text", "score_text"
    )


def league_matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every possible matchup within each league and season."""
    league = read_league(spark, data_dir)
    return predict_league_matchups(league.games, league.teams)
