"""Tests for load idempotency, failure recovery, incremental loads and corrections."""

import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    LEAGUE_TABLES,
    PLAYER_SEASONS,
    PLAYERS,
    TEAMS,
    StoredLeague,
)
from courtside.operators.keys import TableSpec
from courtside.plans.leaders.refresh import (
    WEEKLY_LEADERS,
    refresh_leaders,
    store_leaders,
)
from courtside.plans.leaders.weekly import find_weekly_leaders
from courtside.plans.loading.corrections import apply_corrections
from courtside.plans.loading.load import (
    count_rows,
    get_expected_columns,
    load_drops,
    load_league,
    load_sources,
    load_tables,
    load_temporary,
)
from courtside.plans.loading.memberships import backfill_memberships
from courtside.plans.loading.rejects import quarantine_rejects
from courtside.sources.csv_files import csv_sources
from courtside.sources.raw import parquet_sources, read_source
from tests import mini_league
from tests.mini_league import EXPECTED_ROW_COUNTS
from tests.support import collect_sorted

ZERO_ROW_COUNTS = dict.fromkeys(EXPECTED_ROW_COUNTS, 0)


def test_verified_load_reports_row_counts(mini_sources, database):
    assert collect_sorted(load_sources(mini_sources, database, verify=True)) == [
        ("games", 8, 6, 0),
        ("games_details", 12, 9, 0),
        ("player_seasons", 5, 3, 0),
        ("players", 17, 5, 0),
        ("teams", 4, 3, 0),
    ]


def test_missing_file_fails_load_before_any_write(spark, database, tmp_path):
    for name in ("teams.csv", "players.csv", "games.csv"):
        (tmp_path / name).write_text(mini_league.FILES[name])
    with pytest.raises(AnalysisException, match="games_details.csv"):
        load_league(spark, str(tmp_path), database)
    assert not database.has_table(TEAMS)


@pytest.mark.parametrize(
    "stop_at", [PLAYERS, GAMES, GAMES_DETAILS], ids=lambda spec: spec.name
)
def test_rerun_completes_interrupted_load(
    mini_sources, mini_database, database, stop_at
):
    original_append = database.append

    def fail_after_one_row(spec, df):
        if spec != stop_at:
            return original_append(spec, df)
        original_append(spec, df.limit(1))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(database, "append", fail_after_one_row)
        load_tables(mini_sources, database)
    assert (
        load_tables(mini_sources, database)[stop_at.name]
        == EXPECTED_ROW_COUNTS[stop_at.name] - 1
    )
    for table in LEAGUE_TABLES:
        assert collect_sorted(database.read(table)) == collect_sorted(
            mini_database.read(table)
        )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, database):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("staged loss of a task")

    df = spark.range(0, 1000, 1, 4).selectExpr("id AS game_id", "id % 3 AS season")
    assert (
        database.append_clean(GAMES, df.mapInArrow(fail_on_first_attempt, df.schema))
        == 1000
    )
    assert collect_sorted(database.read(GAMES)) == collect_sorted(df)


def test_load_drops_preserves_schemas_existing_rows_and_referential_integrity(
    spark, odd_dir
):
    database = load_temporary(spark, odd_dir, *LEAGUE_TABLES)
    snapshots = {
        table: (database.read(table).dtypes, collect_sorted(database.read(table)))
        for table in LEAGUE_TABLES
    }
    drops_df = read_source(spark, odd_dir, "drop_lines")
    assert load_drops(drops_df, database) != ZERO_ROW_COUNTS
    assert load_drops(drops_df, database) == ZERO_ROW_COUNTS
    for table, (dtypes, rows) in snapshots.items():
        stored_df = database.read(table)
        assert stored_df.dtypes == dtypes
        assert set(rows) <= set(collect_sorted(stored_df))
        assert stored_df.count() == stored_df.select(*table.key).distinct().count()
        for fk in table.foreign_keys:
            assert set(collect_sorted(stored_df, fk.column)) <= set(
                collect_sorted(database.read(fk.parent), *fk.parent.key)
            )


def test_first_load_determines_extra_column_type(spark, database, tmp_path):
    csv_dir = mini_league.write_files(tmp_path)
    for teams_csv in (
        "team_id,titles\n1,3\n",
        "TITLES,team_id,mascot\nmany,2,Owl\n4,3,Fox\n",
    ):
        (tmp_path / "teams.csv").write_text(teams_csv)
        load_tables(
            csv_sources(spark, csv_dir, get_expected_columns(database)),
            database,
            [TEAMS],
        )
    assert collect_sorted(database.read(TEAMS).drop("row_no")) == [
        (1, 3),
        (2, 0),
        (3, 4),
    ]


def test_rejects_keep_all_columns_and_reconcile_with_source(spark, odd_dir):
    sources = parquet_sources(spark, odd_dir)
    database = load_temporary(spark, odd_dir, TEAMS, GAMES, GAMES_DETAILS)
    for _ in range(2):
        quarantine_rejects(sources, database)
    for table in (GAMES, GAMES_DETAILS):
        rejects_df = database.read(TableSpec(f"{table.name}_rejects", key=("row_no",)))
        assert rejects_df.columns == [
            *sources(table.name).columns,
            "reason",
            "kept_row_no",
        ]
        output_row_numbers = collect_sorted(rejects_df, "row_no") + collect_sorted(
            database.read(table), "row_no"
        )
        assert sorted(output_row_numbers) == collect_sorted(
            sources(table.name), "row_no"
        )


def test_membership_backfill_is_idempotent(mini_sources, database):
    load_tables(mini_sources, database)
    for _ in range(2):
        backfill_memberships(StoredLeague(database), database)
        assert collect_sorted(database.read(PLAYER_SEASONS)) == [
            (10, 1, 2019),
            (10, 2, 2020),
            (20, 2, 2019),
            (20, 2, 2020),
            (30, 3, 2019),
            (40, 1, 2019),
        ]


def test_corrections_propagate_downstream_and_are_idempotent(
    spark, mini_sources, database
):
    load_tables(mini_sources, database)
    store_leaders(database)
    corrections_df = apply_corrections(database, mini_sources("games_details"))
    assert collect_sorted(corrections_df, "game_id", "player_id", "pts") == [
        (102, 40, 50.0)
    ]
    assert (2019, 202001, 40, 40.0, 50.0, "updated") in collect_sorted(
        refresh_leaders(database, corrections_df)
    )
    assert collect_sorted(database.read(WEEKLY_LEADERS)) == collect_sorted(
        find_weekly_leaders(spark, database).drop("player_name")
    )
    assert apply_corrections(database, mini_sources("games_details")).isEmpty()
    assert load_tables(mini_sources, database) == ZERO_ROW_COUNTS
    assert count_rows(database) == EXPECTED_ROW_COUNTS
