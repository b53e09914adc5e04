"""Tests for team and prediction jobs on synthetic leagues with hand-calculated expected results."""

import datetime
import itertools
import math
from collections import Counter

import pytest

from courtside.league import read_league
from courtside.plans.prediction.backtest import prediction_backtest
from courtside.plans.prediction.projection import forecast_schedule, season_projection
from courtside.plans.prediction.titles import simulate_title_probabilities
from courtside.plans.quality.orphans import foreign_key_check
from courtside.plans.teams.pregame import pregame_team_form
from courtside.plans.teams.records import strength_of_schedule
from courtside.plans.teams.tables import home_advantage, league_tables, team_streaks
from tests.odd_league import write_tables
from tests.support import assert_same_rows, collect_sorted

GUEST_TEAM_ID = 9

# Home team, away team and score. Team 1 wins three of five games, team 2 one of three, team 3 one of three.
RESULTS = [
    (1, 2, 100, 90),
    (2, 3, 80, 70),
    (3, 1, 60, 110),
    (1, 2, 120, 100),
    (1, 3, 90, 95),
]


def day(day_of_month):
    return datetime.date(2020, 1, day_of_month)


def write_league(data_dir, results, **extra_tables):
    """Write a test league with teams 1 to 4 in league 1 and game n on day n of season 2019."""
    games = [
        dict(
            zip(("team_id_home", "team_id_away", "pts_home", "pts_away"), result),
            game_id=game_id,
            season=2019,
        )
        | {"game_date_est": day(game_id)}
        for game_id, result in enumerate(results, start=1)
    ]
    teams = [
        *({"team_id": team, "league_id": 1} for team in (1, 2, 3, 4)),
        {"team_id": GUEST_TEAM_ID},
    ]
    return write_tables(data_dir, {"teams": teams, "games": games, **extra_tables})


def test_league_tables(spark, tmp_path):
    assert_same_rows(
        league_tables(spark, write_league(tmp_path, RESULTS))
        .drop("season", "league_id")
        .collect(),
        [
            (1, 1, 3, 1, 0.75, 0.0, "2-1", "1-0"),
            (2, 2, 1, 2, 1 / 3, 1.5, "1-0", "0-2"),
            (3, 2, 1, 2, 1 / 3, 1.5, "0-1", "1-1"),
        ],
    )


def test_streaks(spark, tmp_path):
    assert collect_sorted(
        team_streaks(spark, write_league(tmp_path, RESULTS))
        .where("team_id <> 2")
        .drop("season")
    ) == [
        (1, 1, True, day(1), day(4), 3),
        (1, 2, False, day(5), day(5), 1),
        (3, 1, False, day(2), day(3), 2),
        (3, 2, True, day(5), day(5), 1),
    ]


def test_home_advantage_is_not_biased_by_weak_guest_team(spark, tmp_path):
    results = [
        (1, 2, 100, 90),
        (2, 1, 90, 100),
        (1, GUEST_TEAM_ID, 120, 60),
        (2, GUEST_TEAM_ID, 120, 60),
        (GUEST_TEAM_ID, 1, 60, 120),
    ]
    assert_same_rows(
        home_advantage(spark, write_league(tmp_path, results)).collect(),
        [(2019, 1, 2, 0.5, 0.0, 10.0)],
    )


def test_strength_of_schedule(spark, tmp_path):
    # Excluding games against team 1, team 2 won all its games and team 3 none. The same exclusion applies to each team.
    assert_same_rows(
        strength_of_schedule(spark, write_league(tmp_path, RESULTS))
        .drop("season")
        .collect(),
        [
            (1, 4, 3 / 4, 1 / 2, 7 / 12),
            (2, 3, 1 / 3, 1 / 2, 5 / 9),
            (3, 3, 1 / 3, 2 / 3, 1 / 2),
        ],
    )


def test_backtest_uses_earlier_games_only(spark, tmp_path):
    fourth_game = (
        4,
        True,
        1 / (1 + (90 * 90 / 100 / 100) ** 14),
        100 * 100 / 80,
        90 * 90 / 90,
    )
    fifth_game = (
        5,
        False,
        1 / (1 + (95 * 70 / 110 / 80) ** 14),
        110 * 80 / 90,
        70 * 95 / 92.5,
    )
    unrated_games = [(game_id, game_id < 3, None, None, None) for game_id in (1, 2, 3)]
    backtest_df = prediction_backtest(spark, write_league(tmp_path, RESULTS))
    assert_same_rows(
        backtest_df.drop("season").collect(), [*unrated_games, fourth_game, fifth_game]
    )


def test_pregame_form_uses_last_five_games(spark, tmp_path):
    results = [(1, 2, 100 + 10 * i, 90) for i in range(7)]
    box_scores = [
        {
            "game_id": game,
            "team_id": 1,
            "player_id": player,
            "reb": 10,
            "ftm": 5,
            "blk": player,
        }
        for game in (1, 2, 7)
        for player in (2, 3)
    ]
    form_df = pregame_team_form(
        spark, write_league(tmp_path, results, games_details=box_scores)
    )
    assert collect_sorted(
        form_df.where("venue = 'home' AND game_id IN (1, 3, 7)").drop(
            "venue", "team_id"
        )
    ) == [
        (1, 0, None, None, None, None, None),
        (3, 2, 105.0, 90.0, 20.0, 10.0, 5.0),
        (7, 5, 130.0, 90.0, 4.0, 2.0, 1.0),
    ]


def test_foreign_key_check(spark, tmp_path):
    box_scores = [{"game_id": game, "team_id": 1} for game in (1, 77, 77, 78, None)]
    report_df = foreign_key_check(
        spark, write_league(tmp_path, [*RESULTS, (8, None)], games_details=box_scores)
    )
    counts = {column: column_counts for column, *column_counts in report_df.collect()}
    assert counts["games_details.game_id"] == [5, 1, 3, 2]
    assert (counts["games.team_id_home"], counts["games.team_id_away"]) == (
        [6, 0, 1, 1],
        [6, 1, 0, 0],
    )


def test_in_progress_season_is_projected_over_full_schedule(spark, tmp_path):
    data_dir = write_league(tmp_path, [(1, 2, 101, 100)] * 10 + [(1, 2)] * 10)
    win_prob = 1 / (1 + (100 / 101) ** 28)
    wins_stddev = (10 * win_prob * (1 - win_prob)) ** 0.5
    assert_same_rows(
        season_projection(spark, data_dir).drop("season").collect(),
        [
            (1, day(10), 10, 10, 10 + 10 * win_prob, wins_stddev, 10),
            (2, day(10), 0, 10, 10 - 10 * win_prob, wins_stddev, 0),
        ],
    )
    assert collect_sorted(
        season_projection(spark, data_dir, day(4)), "wins_so_far", "games_left"
    ) == [(0, 16), (4, 16)]


@pytest.mark.parametrize(
    "pairings_per_part", [1_000, 1], ids=["whole league", "split league"]
)
def test_simulated_title_probabilities_approximate_exact_enumeration(
    spark, tmp_path, pairings_per_part
):
    played_games = [
        (1, 2, 102, 100),
        (2, 3, 101, 100),
        (3, 1, 103, 100),
        (1, 4, 101, 99),
        (2, 4, 104, 100),
    ]
    played_games.append((3, GUEST_TEAM_ID, 99, 98))
    league = read_league(
        spark,
        write_league(
            tmp_path,
            [*played_games, (1, 2), (1, 2), (2, 3), (3, 1), (4, 3), (GUEST_TEAM_ID, 3)],
        ),
    )
    forecast_df = forecast_schedule(league.games)
    exact_probs = Counter()
    games = collect_sorted(forecast_df, "team_id_home", "team_id_away", "home_chance")
    for outcomes in itertools.product(
        *([(home, prob), (away, 1 - prob)] for home, away, prob in games)
    ):
        wins = Counter(team for team, _ in outcomes if team != GUEST_TEAM_ID)
        champions = [team for team in wins if wins[team] == max(wins.values())]
        exact_probs.update(
            dict.fromkeys(
                champions, math.prod(prob for _, prob in outcomes) / len(champions)
            )
        )

    simulated_df = simulate_title_probabilities(
        forecast_df, league.teams, pairings_per_part=pairings_per_part
    )
    simulated_probs = dict(collect_sorted(simulated_df, "team_id", "title_prob"))
    assert simulated_probs == pytest.approx(
        {team: exact_probs[team] for team in (1, 2, 3, 4)}, abs=0.02
    )
    assert simulated_probs[4] == 0 and sum(simulated_probs.values()) == pytest.approx(1)
