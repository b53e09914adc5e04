"""Maintain the latest standings from a stream with late-arriving records and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.columns import ROW_NO
from courtside.operators.keys import TableSpec
from courtside.plans.loading.standings import dated_entries
from courtside.sources.warehouse import Database
from courtside.streaming.feeds import start

LATEST_STANDINGS = TableSpec(
    "latest_standings", key=("season_id", "team_id"), partition_by=("season_id",)
)


def start_latest_standings(
    ranking: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record by date for each team and season, breaking ties by highest ``row_no``.

    The max aggregation is independent of arrival order and keeps one row of state per team and season.
    """
    entry = F.struct("standingsdate", ROW_NO, "games_played", "wins", "losses")
    latest = (
        dated_entries(ranking)
        .groupBy(*LATEST_STANDINGS.key)
        .agg(F.max(entry).alias("entry"))
        .select(*LATEST_STANDINGS.key, "entry.*")
        .select(
            *LATEST_STANDINGS.key,
            ROW_NO,
            "standingsdate",
            "games_played",
            "wins",
            "losses"
        )
    )
    return start(
        latest,
        database,
        "latest_standings",
        lambda batch_df, _: database.merge(LATEST_STANDINGS, batch_df),
        every,
        "update",
    )
