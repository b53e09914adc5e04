"""Streaming box score ingestion and incremental updates of the weekly leaders.

Teams and games must already be loaded, and box score rows must arrive in ascending ``row_no`` order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.league import (
    GAMES_DETAILS,
    PLAYERS,
    incoming_box_score_players,
    incoming_box_scores,
    to_numeric_box_scores,
)
from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import TableSpec, first_per_key
from courtside.plans.leaders.refresh import (
    WEEKLY_LEADERS,
    read_lines_by_keys,
    recompute_weeks,
    store_leaders,
    join_game_weeks,
)
from courtside.plans.leaders.weekly import select_leaders, aggregate_weekly_totals
from courtside.scratch import materialize, materialize_with_metrics
from courtside.sources.warehouse import Database
from courtside.streaming.feeds import start

LOAD_LOG = TableSpec("box_score_load_log", key=("batch_id",))

# Above this row count, filtering to a batch's players costs more than recomputing the affected weeks in full.
LARGE_BATCH_LINES = 100_000


def add_players(database: Database, box_scores: DataFrame) -> None:
    """Insert new players from ``box_scores`` if the players table exists."""
    if database.has_table(PLAYERS):
        players = incoming_box_score_players(box_scores)
        database.append_clean(PLAYERS, first_per_key(players, PLAYERS.key), players)


def start_box_score_load(
    box_scores: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append incoming rows to the box score table and record each batch's ``rows_inserted`` in ``LOAD_LOG``.

    Each batch is logged exactly once, before any of its rows are written, so a batch replayed after a restart
    keeps its full row count.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_players(database, batch_df)
        new_rows = database.new_rows(GAMES_DETAILS, incoming_box_scores(batch_df))
        new_rows, metrics = materialize_with_metrics(
            new_rows, "accepted", rows=F.count("*")
        )
        log_entry = database.spark.range(1, numPartitions=1).select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.current_timestamp().alias("loaded_at"),
            F.lit(metrics["rows"]).cast("long").alias("rows_inserted"),
        )
        database.append_clean(LOAD_LOG, log_entry)
        database.insert(GAMES_DETAILS, new_rows)

    return start(box_scores, database, "box_score_load", load_batch, every)


def update_leaders(database: Database, box_scores: DataFrame) -> None:
    """Incrementally update the weekly leaders from ``box_scores``, whose valid rows must already be stored.

    New rows normally only increase a total, so the only candidates are a week's current leaders and the players
    with new rows, and only those player-weeks are read. If a row has negative productivity or the batch is large,
    the affected weeks are recomputed in full instead.
    """
    lines = to_numeric_box_scores(incoming_box_scores(box_scores))
    row_count, negative_count = lines.selectExpr(
        "count(*)", "count_if(productivity < 0)"
    ).first()
    if negative_count or row_count > LARGE_BATCH_LINES:
        recompute_weeks(
            database,
            join_game_weeks(
                database, materialize(lines.select("game_id").distinct(), "games")
            ),
        )
        return
    lines_with_weeks = join_game_weeks(database, lines)
    totals = aggregate_weekly_totals(
        read_lines_by_keys(
            database,
            KeyFilter(lines_with_weeks.select("season", "week_start", "player_id")),
        )
    )
    candidates = totals.select(*WEEKLY_LEADERS.key, "productivity").unionByName(
        database.read(WEEKLY_LEADERS)
    )
    # Deduplicate: a leader whose recomputed total is unchanged appears twice in the candidates.
    database.replace_among(WEEKLY_LEADERS, None, select_leaders(candidates).distinct())


def start_weekly_leaders(
    box_scores: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Load incoming box scores and update the weekly leaders table after each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_players(database, batch_df)
        database.append_new(GAMES_DETAILS, incoming_box_scores(batch_df))
        if batch_id == 0:
            # Run a full refresh to include rows loaded before the stream started.
            store_leaders(database)
        else:
            update_leaders(database, batch_df)

    return start(box_scores, database, "weekly_leaders", process_batch, every)
