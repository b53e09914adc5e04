"""Streaming game results: team ratings and continuous reconciliation of game scores with box scores.

Teams must already be loaded, and each feed must arrive in ascending ``row_no`` order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.columns import ROW_NO
from courtside.functions.formulas import pythagorean
from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    TEAM_FK,
    RESULT_COLUMNS,
    incoming_games,
)
from courtside.operators.cleaning import impute
from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import TableSpec
from courtside.plans.games import unpivot_team_games
from courtside.plans.quality.reconciliation import reconcile_scores
from courtside.plans.teams.ratings import TEAM_VENUE_KEY, compute_venue_means
from courtside.session import run_concurrently
from courtside.sources.warehouse import Database
from courtside.streaming.feeds import start

TEAM_RATINGS = TableSpec("team_ratings", key=TEAM_VENUE_KEY, partition_by=("season",))
SCORE_DIFFERENCES = TableSpec(
    "score_differences", key=("game_id", "venue"), partition_by=("season",)
)

# The score check stages both feeds in its own narrow tables so it can run alongside the ingestion jobs.
# Box score rows can arrive arbitrarily long before their game, so RECEIVED_LINES omits the foreign key to games.
RECEIVED_GAMES = TableSpec(
    "received_games", key=GAMES.key, foreign_keys=GAMES.foreign_keys
)
RECEIVED_LINES = TableSpec(
    "received_lines", key=GAMES_DETAILS.key, foreign_keys=(TEAM_FK,)
)


def start_team_ratings(
    games: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Load incoming games and upsert recomputed ratings for each affected team, venue and season."""

    def update_ratings(batch_df: DataFrame, batch_id: int) -> None:
        database.append_new(GAMES, batch_df)
        stored_games = database.read(GAMES)
        team_games = unpivot_team_games(stored_games)
        # The first batch rates all teams, to include games loaded before the stream started.
        if batch_id > 0:
            key_filter = KeyFilter(unpivot_team_games(batch_df).select(*TEAM_VENUE_KEY))
            home_predicate, away_predicate = (
                key_filter.covers("team_id", f"team_id_{venue}")
                for venue in ("home", "away")
            )
            team_games = key_filter.apply(
                unpivot_team_games(stored_games.where(home_predicate | away_predicate))
            )
        ratings = compute_venue_means(team_games).withColumn(
            "expected_win_pct", pythagorean("offense", "defense")
        )
        database.merge(TEAM_RATINGS, ratings)

    return start(incoming_games(games), database, "team_ratings", update_ratings, every)


def start_score_check(
    games: DataFrame,
    box_scores: DataFrame,
    database: Database,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SCORE_DIFFERENCES``: team scores that differ from the sum of box score points received so far.

    Both feeds are unioned into one query so that a single writer processes them in a consistent order.
    """
    lines = impute(box_scores.select(ROW_NO, *RECEIVED_LINES.key, "team_id", "pts"))
    combined_stream = (
        impute(games.select(ROW_NO, *RESULT_COLUMNS))
        .select(F.struct("*").alias("game"))
        .unionByName(
            lines.select(F.struct("*").alias("line")), allowMissingColumns=True
        )
    )

    def reconcile_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_games, new_lines = (
            batch_df.where(F.isnotnull(record_type)).select(f"{record_type}.*")
            for record_type in ("game", "line")
        )
        game_filter, *_ = run_concurrently(
            database.spark,
            partial(
                KeyFilter,
                batch_df.selectExpr("coalesce(game.game_id, line.game_id) AS game_id"),
            ),
            partial(database.append_new, RECEIVED_GAMES, new_games),
            partial(database.append_new, RECEIVED_LINES, new_lines),
        )
        reconciled = reconcile_scores(
            game_filter.apply(database.read(RECEIVED_GAMES)),
            game_filter.apply(database.read(RECEIVED_LINES)),
            "season",
        )
        database.replace_among(
            SCORE_DIFFERENCES, game_filter, reconciled.where("line_pts <> game_pts")
        )

    return start(combined_stream, database, "score_check", reconcile_batch, every)
