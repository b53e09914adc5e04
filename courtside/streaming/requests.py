"""Streaming predictions for matchup requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtside.league import GAMES, TEAMS
from courtside.plans.prediction.matchups import (
    process_prediction_requests,
    compute_ratings_by_code,
)
from courtside.sources.warehouse import Database
from courtside.streaming.feeds import start


def start_matchup_predictions(
    requests: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append one row per request ID to the predictions table, even for duplicate or late requests.

    Team ratings are computed once, from the games stored when the query starts.
    """
    ratings = compute_ratings_by_code(database.read(GAMES), database.read(TEAMS))
    return start(
        requests,
        database,
        "matchup_predictions",
        lambda batch_df, _: process_prediction_requests(database, batch_df, ratings),
        every,
    )
