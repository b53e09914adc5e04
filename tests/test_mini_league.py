"""End-to-end tests from CSV files to leaders, predictions and profiles, with hand-calculated expected results."""

import datetime

import pytest

from courtside.league import GAMES, GAMES_DETAILS, PLAYER_SEASONS, PLAYERS, TEAMS
from courtside.operators import profiling
from courtside.operators.cleaning import impute
from courtside.plans.leaders.weekly import find_weekly_leaders
from courtside.plans.loading.load import count_rows
from courtside.plans.prediction.matchups import ESTIMATE_COLUMNS, predict_game
from tests.mini_league import EXPECTED_LEADERS, EXPECTED_ROW_COUNTS
from tests.support import collect_sorted


def test_stored_tables(mini_database):
    assert count_rows(mini_database) == EXPECTED_ROW_COUNTS
    assert collect_sorted(mini_database.read(TEAMS), "team_id", "abbreviation") == [
        (1, "AAA"),
        (2, "BBB"),
        (3, "CCC"),
    ]
    assert dict(
        collect_sorted(mini_database.read(PLAYERS), "player_id", "player_name")
    ) == {
        10: "Ada",
        20: "Bo",
        30: "Cy",
        40: "Di",
        50: "Ed",
    }
    assert collect_sorted(mini_database.read(PLAYER_SEASONS)) == [
        (10, 1, 2019),
        (10, 2, 2020),
        (20, 2, 2019),
    ]
    games_df = mini_database.read(GAMES)
    assert collect_sorted(
        games_df.where("game_id IN (102, 103, 104)"), "pts_home", "pts_away"
    ) == [(0, 0), (106, 102)]
    box_scores_df = mini_database.read(GAMES_DETAILS)
    assert collect_sorted(box_scores_df.where("player_id >= 40"), "game_id", "pts") == [
        (102, 30.0)
    ]
    assert not {"home_team_id", "visitor_team_id"} & set(games_df.columns)
    assert not {"team_abbreviation", "team_city", "player_name"} & set(
        box_scores_df.columns
    )


@pytest.mark.parametrize("season", [None, 2019, 2020, 2109])
def test_weekly_leaders(spark, mini_database, season):
    expected = [leader for leader in EXPECTED_LEADERS if season in (None, leader[0])]
    assert (
        collect_sorted(find_weekly_leaders(spark, mini_database.name, season))
        == expected
    )


@pytest.mark.parametrize(
    ("matchup", "answer"),
    [
        ((2019, "AAA", 2019, "BBB"), (0.867186, 97.2, 90.675556, "ok")),
        ((2019, "áaa", 2019, "BBB"), (0.867186, 97.2, 90.675556, "ok")),
        ((2019, "AAA", 2020, "BBB"), (0.822589, 91.241379, 86.345690, "ok")),
        ((2019, "AAA", 2019, "AAA"), (0.854467, 93.6, 87.982222, "ok")),
        ((2020, "BBB", 2020, "AAA"), (0.734640, 108.137931, 104.609865, "ok")),
        ((2019, "AAA", 2109, "BBB"), (None, None, None, "no_games")),
        ((2019, "AAA' OR '1' = '1", 2019, "BBB"), (None, None, None, "no_games")),
        ((None, None, 2019, "BBB"), (None, None, None, "no_games")),
        ((2019, "AAA", 2019, "CCC"), (None, None, None, "undefined")),
    ],
)
def test_predictions(spark, mini_database, matchup, answer):
    (prediction,) = predict_game(spark, mini_database.name, *matchup).collect()
    assert prediction.__fields__[4:] == [*ESTIMATE_COLUMNS, "status"]
    assert tuple(prediction) == pytest.approx(matchup + answer, abs=1e-6)


def test_source_profiling(mini_sources):
    games_df = mini_sources("games")
    assert collect_sorted(profiling.value_counts(mini_sources("teams"), "team_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted(
        profiling.value_counts(mini_sources("ranking"), "season_id")
    ) == [(2019, 2), (2020, 1)]
    redundant_columns = {
        "visitor_team_id": "team_id_away",
        "home_team_id": "team_id_home",
    }
    assert collect_sorted(profiling.mismatch_counts(games_df, redundant_columns)) == [
        ("home_team_id", 8, 0),
        ("visitor_team_id", 8, 1),
    ]
    assert ("pts_home", "double", 8, 1, 7) in collect_sorted(
        profiling.column_summary(games_df)
    )
    assert ("pts_home", "double", 8, 0, 8) in collect_sorted(
        profiling.column_summary(impute(games_df))
    )
    assert collect_sorted(profiling.first_values(games_df, ["game_date_est"])) == [
        (datetime.date(2019, 12, 29),)
    ]
    assert [row.game_id for row in profiling.preview(games_df).collect()] == [
        100,
        101,
        102,
        102,
        103,
    ]
    assert (
        profiling.filter_by_value(mini_sources("players"), "player_id", 10).count() == 3
    )
