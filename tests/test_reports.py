"""Tests for table previews, lookups and report output."""

import json

import pytest

from courtside.plans.deliveries.inspection import csv_quarantine
from courtside.plans.leaders.report import weekly_leaders_report
from courtside.plans.profiling.lookups import game_lookup, player_lookup
from courtside.plans.profiling.summaries import table_previews
from courtside.sources.schemas import SOURCE_COLUMNS
from tests.support import assert_same_rows, query_league, collect_sorted, run_sql


def test_previews_show_first_rows_with_all_columns(spark, data_dir):
    previews = table_previews(spark, data_dir).collect()
    for table, key_exprs in {
        "teams": "team_id, NULL",
        "players": "player_id, NULL",
        "games": "game_id, game_date_est",
        "games_details": "game_id, NULL",
        "ranking": "team_id, standingsdate",
    }.items():
        preview_rows = [row for row in previews if row.table_name == table]
        query = f"SELECT row_number() OVER (ORDER BY row_no), row_no, {key_exprs} FROM {table} ORDER BY row_no LIMIT 5"
        assert_same_rows(
            [row[1:5] for row in preview_rows], run_sql(data_dir, query).fetchall()
        )
        assert all(
            list(json.loads(row.row_text)) == ["row_no", *SOURCE_COLUMNS[table]]
            for row in preview_rows
        )


@pytest.mark.parametrize("wanted", [0, 3, 123456])
def test_lookups_accept_any_id(spark, odd_dir, wanted):
    expected_roster = query_league(
        odd_dir, f"SELECT row_no FROM roster_rows WHERE player_id = {wanted}"
    )
    expected_lines = query_league(
        odd_dir,
        f"SELECT row_no FROM line_rows WHERE game_id = {wanted} ORDER BY row_no LIMIT 5",
    )
    assert_same_rows(
        collect_sorted(player_lookup(spark, odd_dir, wanted), "row_no"), expected_roster
    )
    assert_same_rows(
        collect_sorted(game_lookup(spark, odd_dir, wanted), "row_no"), expected_lines
    )


def test_written_report_has_header_and_sorted_weeks(
    spark, medium_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report_df = weekly_leaders_report(spark, medium_dir, 2018, str(tmp_path / "report"))
    text = "".join(
        part.read_text() for part in sorted((tmp_path / "report").glob("part-*"))
    )
    assert text.splitlines() == [
        f"{'WEEK':10} {'PLAYER':30} PROD ",
        *(line for _, _, line in collect_sorted(report_df)),
    ]


def test_quarantine_directory_is_written_but_never_overwritten(
    spark, odd_dir, tmp_path
):
    quarantine_dir = str(tmp_path / "quarantine")
    quarantined_rows = collect_sorted(csv_quarantine(spark, odd_dir, quarantine_dir))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_quarantine(spark, odd_dir, quarantine_dir)
    assert collect_sorted(spark.read.parquet(quarantine_dir)) == quarantined_rows
