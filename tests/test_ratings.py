"""Tests that compare iterative ratings with NumPy reference solutions."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from courtside.league import read_league
from courtside.plans.models.elo import elo_ratings
from courtside.plans.models.impact import player_impact_ratings
from courtside.plans.models.strengths import log5_strengths, schedule_adjusted_points
from tests.odd_league import write_tables
from tests.support import assert_same_rows, query_league, collect_sorted


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write seasons that stress convergence: thousands of games between two teams, a winless team, a chain of wins."""
    scores = {
        2018: [(1, 2, 130, 70)] * 2000
        + [(2, 1, 101, 100)] * 150
        + [(3, 1, 90, 80), (4, 2, 60, 120)],
        2019: [(team, 1, 150, 20) for team in range(2, 12)] * 200,
        2020: [(team, team + 1, 110, 90) for team in range(1, 12)] * 60,
        2021: [(1, 2, 105, 100)] * 7 + [(1, 2, 100, 104)] * 4,
    }
    columns = ("season", "team_id_home", "team_id_away", "pts_home", "pts_away")
    games = [
        dict(zip(columns, (season, *game)))
        for season, season_games in scores.items()
        for game in season_games
    ]
    tables = {
        "teams": [{"team_id": team} for team in range(1, 13)],
        "games": [{**game, "game_id": game_id} for game_id, game in enumerate(games)],
    }
    return write_tables(tmp_path_factory.mktemp("lopsided"), tables)


@pytest.fixture(params=["medium_dir", "odd_dir", "lopsided_dir"])
def games_dir(request):
    return request.getfixturevalue(request.param)


def load_season_results(data_dir):
    """Yield each season with its team ids, matchup count matrix, and per-team points for, points against and wins."""
    query = "SELECT season, team_id, opponent_id, scored, conceded FROM decided_sides"
    team_games = np.array(query_league(data_dir, query), object)
    for season in set(team_games[:, 0]):
        _, team_keys, opponent_keys, scored, conceded = team_games[
            team_games[:, 0] == season
        ].T
        teams = sorted(set(team_keys))
        team_keys, opponent_keys = (
            np.searchsorted(teams, ids.astype(int))
            for ids in (team_keys, opponent_keys)
        )
        matchups = np.zeros((len(teams), len(teams)))
        np.add.at(matchups, (team_keys, opponent_keys), 1)
        totals = (
            np.bincount(team_keys, values.astype(float))
            for values in (scored, conceded, scored > conceded)
        )
        yield season, teams, matchups, *totals


def test_adjusted_points_match_direct_solution(spark, games_dir):
    expected = []
    for season, teams, matchups, scored, conceded, _ in load_season_results(games_dir):
        game_counts = matchups.sum(axis=1)
        damped_diag = np.diag(game_counts + 10)
        mean_points = scored.sum() / game_counts.sum()
        targets = np.concatenate([scored, conceded]) + mean_points * np.tile(
            game_counts + 10, 2
        )
        offense, defense = np.linalg.solve(
            np.block([[damped_diag, matchups], [matchups, damped_diag]]), targets
        ).reshape(2, -1)
        expected += zip(
            [season] * len(teams), teams, map(int, game_counts), offense, defense
        )
    assert_same_rows(
        schedule_adjusted_points(spark, games_dir).collect(), expected, tolerance=1e-3
    )


def test_log5_ratings_match_newton_solution(spark, games_dir):
    expected = []
    for season, teams, matchups, _, _, wins in load_season_results(games_dir):
        log_odds = np.zeros(len(teams))
        for _ in range(100):
            win_probs = 1 / (1 + np.exp(log_odds - log_odds[:, None]))
            ratings = 1 / (1 + np.exp(-log_odds))
            variance = matchups * win_probs * (1 - win_probs)
            hessian = (
                np.diag(variance.sum(axis=1) + 10 * ratings * (1 - ratings)) - variance
            )
            log_odds += (
                np.linalg.solve(
                    hessian,
                    wins + 5 - (matchups * win_probs).sum(axis=1) - 10 * ratings,
                )
                / 2
            )
        expected += zip(
            [season] * len(teams),
            teams,
            map(int, matchups.sum(axis=1)),
            map(int, wins),
            ratings,
        )
    assert_same_rows(
        log5_strengths(spark, games_dir).collect(), expected, tolerance=1e-2
    )


def test_elo_matches_sequential_weekly_updates(spark, data_dir):
    weeks = query_league(
        data_dir,
        """SELECT s.season, week_start, list((team_id, opponent_id, scored > conceded))
           FROM decided_sides s JOIN decided_games USING (game_id)
           WHERE week_start IS NOT NULL GROUP BY ALL ORDER BY week_start""",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for season, week, games in weeks:
        residuals = defaultdict(list)
        for team, opponent, won in games:
            residuals[team].append(
                won
                - 1
                / (
                    1
                    + 10 ** ((ratings[season, opponent] - ratings[season, team]) / 400)
                )
            )
        for team, values in residuals.items():
            ratings[season, team] += 30 * sum(values) / len(values)
            expected.append((season, week, team, len(values), ratings[season, team]))
    assert_same_rows(elo_ratings(spark, data_dir).collect(), expected)


def test_elo_drops_finished_seasons_from_later_iterations(spark, tmp_path):
    games = [
        {
            "game_id": 10 * season + week,
            "season": season,
            "game_date_est": datetime.date(season, 1, 1 + 7 * week),
        }
        | {"team_id_home": 1, "team_id_away": 2, "pts_home": 100, "pts_away": 90}
        for season, num_weeks in ((2018, 1), (2019, 4))
        for week in range(num_weeks)
    ]
    ratings_df = elo_ratings(
        spark,
        write_tables(
            tmp_path, {"teams": [{"team_id": 1}, {"team_id": 2}], "games": games}
        ),
    )
    assert (
        spark.read.parquet(*ratings_df.inputFiles()).count()
        == ratings_df.count()
        == 2 * len(games)
    )


def test_impact_ratings_reach_near_optimal_ridge_loss(spark, data_dir):
    games = query_league(
        data_dir,
        "SELECT game_id, team_id_home, team_id_away, pts_home - pts_away FROM decided_games",
    )
    signs = {
        (game, team): (game_idx, sign)
        for game_idx, (game, home_team, away_team, _) in enumerate(games)
        for team, sign in ((home_team, 1), (away_team, -1))
    }
    features = defaultdict(lambda: np.zeros(len(games)))
    lines_df = read_league(spark, data_dir).lines
    for game, team, player, seconds in collect_sorted(
        lines_df, "game_id", "team_id", "player_id", "seconds"
    ):
        if seconds and (game, team) in signs:
            game_idx, sign = signs[game, team]
            features[player][game_idx] = sign * seconds / 2880
    design_matrix = np.column_stack([np.ones(len(games)), *features.values()])
    margins = np.array([game[3] for game in games])
    penalties = np.array([0] + [10] * len(features))

    def ridge_loss(coefficients):
        return (
            np.sum((margins - design_matrix @ coefficients) ** 2)
            + penalties @ coefficients**2
        )

    ratings = {
        row.player_id: row for row in player_impact_ratings(spark, data_dir).collect()
    }
    assert {player: row.game_count for player, row in ratings.items()} == {
        player: np.count_nonzero(weights) for player, weights in features.items()
    }
    (home_edge,) = {row.home_edge for row in ratings.values()}
    optimum = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag(penalties), design_matrix.T @ margins
    )
    assert ridge_loss(
        np.array([home_edge, *(ratings[player].impact for player in features)])
    ) <= 1.01 * ridge_loss(optimum)
