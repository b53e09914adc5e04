"""Load four sources into five normalized tables in foreign key dependency order."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import league
from courtside.functions.columns import ROW_NO
from courtside.functions.csv_text import SUPPORTED_TYPES
from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    LEAGUE_TABLES,
    PLAYER_SEASONS,
    PLAYERS,
    TEAMS,
)
from courtside.operators.cleaning import impute
from courtside.operators.keys import TableSpec, prefilter_existing_keys
from courtside.scratch import removed_afterwards
from courtside.session import run_concurrently
from courtside.sizing import bounded_tasks, in_bounded_tasks, get_source_bytes
from courtside.sources.csv_files import csv_sources
from courtside.sources.drops import drop_sources
from courtside.sources.raw import Sources, parquet_sources, read_source
from courtside.sources.schemas import (
    BOX_SCORE_STATISTICS,
    SOURCE_COLUMNS,
    SourceColumns,
)
from courtside.sources.store import Store
from courtside.sources.warehouse import Database, open_database


class _LoadStep(NamedTuple):
    table: TableSpec
    source: str
    prepare: Callable[[DataFrame], DataFrame]
    # Whether the source mostly repeats keys that an earlier step has stored.
    backfill: bool = False


# Steps within a stage depend only on earlier stages.
_STAGES = (
    (
        _LoadStep(TEAMS, "teams", league.incoming_teams),
        _LoadStep(PLAYERS, "players", league.incoming_roster_players),
    ),
    (
        _LoadStep(
            PLAYERS, "games_details", league.incoming_box_score_players, backfill=True
        ),
        _LoadStep(PLAYER_SEASONS, "players", league.incoming_player_seasons),
        _LoadStep(GAMES, "games", league.incoming_games),
    ),
    (_LoadStep(GAMES_DETAILS, "games_details", league.incoming_box_scores),),
)
_STEPS = [step for stage in _STAGES for step in stage]

# Stored box-score columns other than the IDs and the row number.
_LINE_VALUE_COLUMNS = ("start_position", "remark", "play_time", *BOX_SCORE_STATISTICS)

_GAME_COLUMNS = (
    "game_id",
    ROW_NO,
    "game_date_est",
    "game_status_text",
    "season",
    "team_id_home",
    "team_id_away",
    "pts_home",
    "pts_away",
    "attendance",
)


def load_tables(
    sources: Sources, store: Store, tables: Sequence[TableSpec] = LEAGUE_TABLES
) -> dict[str, int]:
    """Insert a batch's rows with new keys into ``tables`` and return the inserted row count per table name.

    All sources are opened before the first write, so a missing file fails the load with nothing written. If the
    load fails later, rerun it to insert the remaining rows.
    """
    required_sources = {step.source for step in _STEPS if step.table in tables}
    run_concurrently(
        store.spark, *(partial(sources, name) for name in required_sources)
    )

    def run_step(step: _LoadStep) -> int:
        df = sources(step.source)
        with removed_afterwards(store.spark):
            if step.backfill:
                df = prefilter_existing_keys(
                    impute(df), step.table, store.read(step.table)
                )
            return store.append_new(step.table, step.prepare(df), keys_first=True)

    inserted = {table.name: 0 for table in tables}
    for stage in _STAGES:
        steps = [step for step in stage if step.table in tables]
        if store.concurrent_writes:
            counts = run_concurrently(
                store.spark, *(partial(run_step, step) for step in steps)
            )
        else:
            counts = [run_step(step) for step in steps]
        for step, count in zip(steps, counts):
            inserted[step.table.name] += count
    return inserted


def load_sources(sources: Sources, store: Store, *, verify: bool = False) -> DataFrame:
    """Load all five tables and report ``rows_read`` and ``rows_inserted`` per ``table_name``.

    ``verify`` reruns the load and adds ``rows_inserted_again``, which is 0 if the first run was complete.
    """
    inserted = load_tables(sources, store)
    source_names = sorted({step.source for step in _STEPS})
    source_counts = dict(
        zip(
            source_names,
            run_concurrently(
                store.spark, *(sources(name).count for name in source_names)
            ),
        )
    )
    rows_read = {
        name: sum(
            source_counts[step.source] for step in _STEPS if step.table.name == name
        )
        for name in inserted
    }
    rerun_counts = (
        {"rows_inserted_again": load_tables(sources, store)} if verify else {}
    )
    return build_counts_report(
        store.spark, rows_read=rows_read, rows_inserted=inserted, **rerun_counts
    )


def load_league(
    spark: SparkSession, data_dir: str, database: str | Store, *, verify: bool = False
) -> DataFrame:
    """Load ``teams.csv``, ``players.csv``, ``games.csv`` and ``games_details.csv`` into a database."""
    store = open_database(spark, database)
    with removed_afterwards(spark), bounded_tasks(
        spark, get_source_bytes(spark, data_dir, "csv")
    ):
        return load_sources(
            csv_sources(spark, data_dir, get_expected_columns(store)),
            store,
            verify=verify,
        )


def compute_season_control_totals(stored_league: league.League) -> DataFrame:
    """Compute control totals per season: games, box-score rows, distinct players and productivity."""
    player_totals = stored_league.lines.groupBy("season", "player_id").agg(
        F.count("*").alias("lines"), F.sum("productivity").alias("total")
    )
    season_totals = player_totals.groupBy("season").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("player_count"),
        F.sum("total").alias("productivity"),
    )
    return (
        stored_league.games.groupBy("season")
        .agg(F.count("*").alias("game_count"))
        .join(season_totals, "season", "left")
        .fillna(0)
    )


def load_drops(drop_lines: DataFrame, store: Store) -> dict[str, int]:
    """Load the parseable lines of raw CSV drops into existing league tables as a single batch."""
    with removed_afterwards(store.spark):
        return load_tables(drop_sources(drop_lines, get_expected_columns(store)), store)


def get_expected_columns(store: Store) -> SourceColumns:
    """Return the known source columns plus any that earlier batches added through schema evolution."""
    columns = {name: dict(types) for name, types in SOURCE_COLUMNS.items()}
    for table in filter(store.has_table, (TEAMS, GAMES, GAMES_DETAILS)):
        derived_columns = (
            ROW_NO,
            *(name for fk in table.foreign_keys for name in fk.inherits),
        )
        for field in store.layout(table):
            if (
                field.name not in derived_columns
                and (data_type := field.dataType.simpleString()) in SUPPORTED_TYPES
            ):
                columns[table.name].setdefault(field.name, data_type)
    return columns


def count_rows(store: Store) -> dict[str, int]:
    """Return the row count of each league table."""
    counts = run_concurrently(
        store.spark, *(store.read(table).count for table in LEAGUE_TABLES)
    )
    return {table.name: count for table, count in zip(LEAGUE_TABLES, counts)}


def build_counts_report(spark: SparkSession, **columns: Mapping[str, int]) -> DataFrame:
    """Build a report with one row per league table and one column per mapping of table name to count."""
    rows = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            *(
                F.lit(counts[table.name]).cast("long").alias(name)
                for name, counts in columns.items()
            ),
        )
        for table in LEAGUE_TABLES
    )
    return spark.tvf.inline(F.array(*rows))


def load_temporary(spark: SparkSession, data_dir: str, *tables: TableSpec) -> Database:
    """Load ``tables``, which must include their parent tables, from Parquet into a temporary database."""
    database = Database.temporary(spark)
    with bounded_tasks(spark, get_source_bytes(spark, data_dir)):
        load_tables(parquet_sources(spark, data_dir), database, tables)
    return database


@in_bounded_tasks
def league_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the league, incrementally load the CSV drops, and report each table's row counts before and after."""
    database = Database.temporary(spark)
    initial_counts = load_tables(parquet_sources(spark, data_dir), database)
    inserted = load_drops(read_source(spark, data_dir, "drop_lines"), database)
    return build_counts_report(
        spark,
        rows_before=initial_counts,
        rows_inserted=inserted,
        rows_after=count_rows(database),
    )


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load teams, keeping the first row per team and imputing missing values."""
    return load_temporary(spark, data_dir, TEAMS).read(TEAMS).drop(ROW_NO)


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load players from the roster, then from box scores, keeping the earliest name seen for each."""
    return load_temporary(spark, data_dir, PLAYERS).read(PLAYERS).drop(ROW_NO)


def load_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster memberships (player, team, season) that reference a known team."""
    return load_temporary(spark, data_dir, TEAMS, PLAYER_SEASONS).read(PLAYER_SEASONS)


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load games, keeping each game's first row with two known teams. Missing scores default to 0."""
    return (
        load_temporary(spark, data_dir, TEAMS, GAMES).read(GAMES).select(*_GAME_COLUMNS)
    )


def load_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load box scores, keeping the first row per game and player that references a known game and team."""
    database = load_temporary(spark, data_dir, TEAMS, GAMES, GAMES_DETAILS)
    return database.read(GAMES_DETAILS).select(
        *GAMES_DETAILS.key, ROW_NO, "team_id", *_LINE_VALUE_COLUMNS
    )
