"""Tests for the CLI, including SQL queries over a loaded league."""

import pytest

from courtside import cli
from courtside.cli import main
from courtside.league import read_league
from courtside.plans.leaders.refresh import WEEKLY_LEADERS, store_leaders
from courtside.plans.leaders.weekly import find_weekly_leaders
from courtside.plans.loading.load import count_rows
from courtside.sources.raw import read_source
from courtside.streaming.standings import LATEST_STANDINGS
from tests.mini_league import FILES, EXPECTED_LEADERS
from tests.support import collect_sorted


def test_load_leaders_and_predict_commands(mini_dir, database, capsys):
    def run_cli(*args):
        exit_code = main([*args, "--database", database.name])
        return exit_code, capsys.readouterr().out.splitlines()

    assert run_cli("load", mini_dir)[0] == 0
    assert run_cli("leaders") == (
        0,
        [
            "WEEK       PLAYER                         PROD ",
            "202052     Ada                            32.0 ",
            "202101     Bo                             28.0 ",
        ],
    )
    assert run_cli("predict", "2019", "aaa", "2020", "BBB") == (
        0,
        ["aaa has 82.3% of win", "Expected score: aaa 91.2 - BBB 86.3"],
    )
    assert run_cli("predict", "2019", "AAA", "2109", "BBB") == (1, [])


def test_load_command_accepts_drops_format(small_dir, database):
    assert (
        main(["load", small_dir, "--format", "parquet", "--database", database.name])
        == 0
    )
    initial_counts = count_rows(database)
    assert (
        main(["load", small_dir, "--format", "drops", "--database", database.name]) == 0
    )
    assert count_rows(database)["games_details"] > initial_counts["games_details"]


def test_correct_command_refreshes_leaders(mini_dir, database, capsys):
    main(["load", mini_dir, "--database", database.name])
    store_leaders(database)
    assert main(["correct", mini_dir, "--database", database.name]) == 0
    assert capsys.readouterr().out.endswith("Lines replaced: 1\n")
    assert (2019, 202001, 40, 50.0) in collect_sorted(database.read(WEEKLY_LEADERS))


def test_separate_corrections_file_recovers_from_interruption_before_refresh(
    spark, mini_dir, database, tmp_path
):
    def interrupt(*_):
        raise InterruptedError

    header = FILES["games_details.csv"].splitlines()[0]
    corrections = [header, "201,2,BBB,Beta,20,Bo,40,2,8", "102,2,BBB,Beta,20,Bo,60,0,0"]
    (tmp_path / "games_details.csv").write_text("\n".join(corrections))
    main(["load", mini_dir, "--database", database.name])
    store_leaders(database)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cli, "refresh_leaders", interrupt)
        main(["correct", str(tmp_path), "--database", database.name])
    corrected = spark.table(f"{database.name}.games_details").where(
        "player_id = 20 AND game_id > 101"
    )
    assert collect_sorted(corrected, "game_id", "pts") == [(102, 60.0), (201, 40.0)]
    for command in (["correct", str(tmp_path)], ["compact"]):
        assert main([*command, "--database", database.name]) == 0
    assert collect_sorted(database.read(WEEKLY_LEADERS)) == collect_sorted(
        find_weekly_leaders(spark, database).drop("player_name")
    )


def test_sql_command_computes_weekly_leaders(spark, mini_database, tmp_path):
    query = """
        WITH totals AS (
            SELECT season, yearweek(game_date_est) AS week, player_id, sum(pts + reb + ast) AS total
            FROM games_details GROUP BY ALL
        )
        SELECT season, week, player_id, player_name, total
        FROM totals own JOIN players USING (player_id)
        WHERE total = (SELECT max(total) FROM totals WHERE season = own.season AND week = own.week)
    """
    assert (
        main(
            [
                "sql",
                query,
                "--database",
                mini_database.name,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == EXPECTED_LEADERS


def test_profile_command(spark, mini_dir, capsys, tmp_path):
    assert main(["profile", mini_dir]) == 0
    assert "standingsdate" in capsys.readouterr().out
    assert main(["profile", mini_dir, "--output", str(tmp_path)]) == 0
    assert sorted(path.name for path in tmp_path.iterdir()) == ["columns", "previews"]


def test_run_command_writes_result(spark, small_dir, tmp_path):
    assert (
        main(["run", "season_baselines", small_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert "home_mean" in spark.read.parquet(str(tmp_path / "out")).columns


def test_run_command_passes_parameters_and_persists_model(spark, small_dir, tmp_path):
    settings = ["--set", "season=2019", "--set", f"model_dir={tmp_path / 'model'}"]
    assert (
        main(
            [
                "run",
                "learned_win_probability",
                small_dir,
                *settings,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    predictions = spark.read.parquet(str(tmp_path / "out")).select("game_id")
    assert set(
        collect_sorted(
            read_league(spark, small_dir).games.join(predictions, "game_id"), "season"
        )
    ) == {(2019,)}
    assert any((tmp_path / "model").rglob("*.parquet"))
    with pytest.raises(ValueError, match="no parameter 'year'"):
        main(["run", "weekly_leaders", small_dir, "--set", "year=2019"])


def test_stream_command_processes_available_data_and_exits(
    spark, small_dir, database, tmp_path
):
    read_source(spark, small_dir, "ranking").write.parquet(str(tmp_path / "ranking"))
    assert (
        main(["stream", "latest_standings", str(tmp_path), "--database", database.name])
        == 0
    )
    assert not database.read(LATEST_STANDINGS).isEmpty()


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "weekly_leaders" in capsys.readouterr().out
