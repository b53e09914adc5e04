"""Tests for player jobs with no SQL equivalent: connected components, clustering, entity resolution and anomalies."""

import datetime
from collections import Counter

import numpy as np
import pytest

from courtside.league import read_league
from courtside.plans.models.styles import (
    PROFILE_STATISTICS,
    player_role_clusters,
    similar_players,
)
from courtside.plans.players.careers import injuries, rolling_form, team_stints
from courtside.plans.players.identities import player_identity_resolution
from courtside.plans.players.teammates import teammate_groups
from courtside.plans.quality.anomalies import DISPERSION, box_score_anomalies
from courtside.scratch import materialize
from tests.odd_league import write_tables
from tests.support import (
    assert_same_rows,
    query_league,
    collect_sorted,
    sample_dir,
    reference_connected_components,
)

GUARD_STATS = {"pts": 14, "fga": 12, "fg3a": 6, "reb": 2, "ast": 7, "stl": 2, "blk": 0}
CENTRE_STATS = {"pts": 10, "fga": 8, "fg3a": 0, "reb": 12, "ast": 1, "stl": 0, "blk": 3}


def load_player_profiles(data_dir):
    """Return the ids, appearance counts and standardized profiles of players with at least 10 appearances."""
    rows = query_league(
        data_dir,
        f"""SELECT player_id, count(*), [{', '.join(f'avg({name})' for name in PROFILE_STATISTICS)}] FROM loaded_lines
            WHERE play_time <> '' AND player_id <> 0 GROUP BY ALL HAVING count(*) >= 10 ORDER BY player_id""",
    )
    ids, appearances, means = map(np.array, zip(*rows))
    return ids, appearances, (means - means.mean(axis=0)) / means.std(axis=0)


@pytest.mark.parametrize("history", [rolling_form, team_stints, injuries])
def test_splitting_skewed_player_keys_preserves_history(
    spark, odd_dir, configure, history
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = materialize(read_league(spark, odd_dir).lines, "lines")
    assert_same_rows(
        history(lines_df, heavy=[0, 1]).collect(), history(lines_df).collect()
    )


def test_teammate_groups(spark, data_dir):
    lineups = query_league(
        data_dir,
        "SELECT list(player_id) FROM loaded_lines WHERE player_id <> 0 GROUP BY game_id, team_id",
    )
    groups = reference_connected_components(
        (player, lineup[0]) for (lineup,) in lineups for player in lineup
    )
    sizes = Counter(groups.values())
    expected = [(player, group, sizes[group]) for player, group in groups.items()]
    assert_same_rows(teammate_groups(spark, data_dir).collect(), expected)


def test_teammate_groups_do_not_link_opponents_or_null_ids(spark, tmp_path):
    lineups = [
        (1, 1, 11),
        (1, 1, 12),
        (1, 1, None),
        (1, 2, 21),
        (2, 2, 12),
        (2, 2, 13),
        (2, 1, 31),
        (2, 1, None),
    ]
    tables = {
        "teams": [{"team_id": 1}, {"team_id": 2}],
        "games": [
            {"game_id": game, "team_id_home": 1, "team_id_away": 2} for game in (1, 2)
        ],
        "games_details": [
            dict(zip(("game_id", "team_id", "player_id"), line)) for line in lineups
        ],
    }
    groups_df = teammate_groups(spark, write_tables(tmp_path, tables))
    assert collect_sorted(groups_df) == [
        (11, 11, 3),
        (12, 11, 3),
        (13, 11, 3),
        (21, 21, 1),
        (31, 31, 1),
    ]


@pytest.mark.parametrize("tables", ["odd", "large"])
def test_similar_players_has_high_nearest_neighbour_recall(spark, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else sample_dir("sf0.1")
    ids, _, profiles = load_player_profiles(data_dir)
    matches = (
        similar_players(spark, data_dir).toPandas().sort_values(["player_id", "place"])
    )
    assert matches.player_id.tolist() == np.repeat(ids, 5).tolist()
    assert matches.place.tolist() == [1, 2, 3, 4, 5] * len(ids)
    player_idx = np.searchsorted(ids, matches.player_id)
    match_idx = np.searchsorted(ids, matches.similar_id)
    assert matches.distance.to_numpy() == pytest.approx(
        np.linalg.norm(profiles[player_idx] - profiles[match_idx], axis=1)
    )
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(profiles - profile, axis=1), 5)[5]
            for profile in profiles
        ]
    )
    assert np.mean(matches.distance <= kth_distances[player_idx] + 1e-9) > 0.98


def test_role_clusters_explain_most_of_the_variance(spark, medium_dir, tmp_path):
    ids, appearances, profiles = load_player_profiles(medium_dir)
    roles = (
        player_role_clusters(spark, medium_dir, str(tmp_path / "centres"))
        .toPandas()
        .sort_values("player_id")
    )
    assert (roles.player_id.tolist(), roles.appearances.tolist()) == (
        ids.tolist(),
        appearances.tolist(),
    )
    centroids = np.array(
        [profiles[roles.role_id == role].mean(axis=0) for role in range(5)]
    )
    assert roles.distance.to_numpy() == pytest.approx(
        np.linalg.norm(profiles - centroids[roles.role_id], axis=1)
    )
    assert np.sum(roles.distance**2) <= 0.4 * np.sum(profiles**2)
    saved_centroids = collect_sorted(
        spark.read.parquet(str(tmp_path / "centres")).drop("player_count")
    )
    assert np.array(saved_centroids)[:, 1:] == pytest.approx(centroids)


def build_league_tables(careers):
    """Build tables for synthetic players, each given as id: (name, team, seasons, statistics per game).

    Teams 1 and 2 form one league and team 3 another. Every season has 20 games.
    """
    games = [
        {
            "game_id": season * 100 + day,
            "season": season,
            "game_date_est": datetime.date(season, 11, day),
            "team_id_home": 1,
            "team_id_away": 2,
        }
        for season in range(2016, 2021)
        for day in range(1, 21)
    ]
    lines = [
        dict(
            stats,
            game_id=game["game_id"],
            player_id=player,
            player_name=name,
            team_id=team,
            play_time="30",
        )
        for player, (name, team, seasons, stats) in careers.items()
        for game in games
        if game["season"] in seasons
    ]
    teams = [
        {"team_id": team, "league_id": league}
        for team, league in ((1, 1), (2, 1), (3, 2))
    ]
    return {"teams": teams, "games": games, "games_details": lines}


def test_players_with_identical_profiles(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        build_league_tables(
            {player: ("Ada Lin", 1, [2019], GUARD_STATS) for player in (1, 2, 3)}
        ),
    )
    assert (
        collect_sorted(player_role_clusters(spark, data_dir), "distance")
        == [(0.0,)] * 3
    )
    assert collect_sorted(similar_players(spark, data_dir).where("player_id = 2")) == [
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
    ]


def test_identity_resolution_links_name_variants_but_not_namesakes(spark, tmp_path):
    name_variants = {
        10: ("Marta Sørensen", 1, [2016], GUARD_STATS),
        11: ("M. Sorensen", 1, [2017, 2018], GUARD_STATS),
        12: ("SORENSNE, MARTA", 1, [2019], GUARD_STATS),
        20: ("Ivo Castellan", 1, [2016, 2017], CENTRE_STATS),
        21: ("Castellan Ivo", 2, [2018], CENTRE_STATS),
    }
    namesakes = {
        30: ("Same Time", 1, [2016, 2017], GUARD_STATS),
        31: ("Same Time", 1, [2017, 2018], GUARD_STATS),
        40: ("Other Style", 1, [2016], GUARD_STATS),
        41: ("Other Style", 2, [2017], CENTRE_STATS),
        50: ("Other League", 1, [2016], GUARD_STATS),
        51: ("Other League", 3, [2017], GUARD_STATS),
        60: ("Jana Initial", 1, [2016], GUARD_STATS),
        61: ("Joris Initial", 1, [2017], GUARD_STATS),
        70: ("Long Gap", 1, [2016], GUARD_STATS),
        71: ("Long Gap", 1, [2020], GUARD_STATS),
        80: (None, 1, [2016], GUARD_STATS),
        81: ("", 1, [2017], GUARD_STATS),
    }
    identities_df = player_identity_resolution(
        spark, write_tables(tmp_path, build_league_tables(name_variants | namesakes))
    )
    linked = [(10, 10, 3), (11, 10, 3), (12, 10, 3), (20, 20, 2), (21, 20, 2)]
    assert collect_sorted(
        identities_df, "player_id", "person_id", "id_count"
    ) == linked + [(id_, id_, 1) for id_ in namesakes]


def test_identity_resolution_evaluates_names_shared_by_three_ids(spark, tmp_path):
    careers = {
        10: ("Marta Sorensen", 1, [2016], GUARD_STATS),
        11: ("M. Sorensen", 1, [2017], GUARD_STATS),
        12: ("Milo Sorensen", 1, [2017], CENTRE_STATS),
        20: ("Twin Heir", 1, [2016], GUARD_STATS),
        21: ("Twin Heir", 1, [2017], GUARD_STATS),
        22: ("Twin Heir", 1, [2017], GUARD_STATS),
    }
    identities_df = player_identity_resolution(
        spark, write_tables(tmp_path, build_league_tables(careers))
    )
    assert collect_sorted(identities_df, "player_id", "person_id") == [
        (10, 10),
        (11, 10),
        (12, 12),
        (20, 20),
        (21, 21),
        (22, 22),
    ]


def test_identity_resolution_does_not_truncate_long_names(spark, tmp_path):
    name = "Ada " + "".join(np.random.default_rng(0).choice(list("abcdefgh"), 50_000))
    careers = {
        1: (name, 1, [2016], GUARD_STATS),
        2: (name + "x", 1, [2017], GUARD_STATS),
        3: (name + "yyy", 1, [2017], GUARD_STATS),
    }
    identities_df = player_identity_resolution(
        spark, write_tables(tmp_path, build_league_tables(careers))
    )
    assert collect_sorted(identities_df, "player_id", "person_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_null_game_id_does_not_extend_career_span(spark, tmp_path):
    tables = build_league_tables(
        {
            10: ("Marta Sørensen", 1, [2016], GUARD_STATS),
            11: ("M. Sorensen", 1, [2017], GUARD_STATS),
        }
    )
    tables["games"].append({**tables["games"][-1], "game_id": None})
    tables["games_details"].append({**tables["games_details"][0], "game_id": None})
    identities_df = player_identity_resolution(spark, write_tables(tmp_path, tables))
    assert collect_sorted(identities_df, "player_id", "person_id") == [
        (10, 10),
        (11, 10),
    ]


def test_identity_resolution_returns_each_valid_id_once(spark, data_dir):
    expected = query_league(
        data_dir,
        "SELECT player_id, player_name FROM loaded_players WHERE player_id <> 0",
    )
    assert_same_rows(
        collect_sorted(
            player_identity_resolution(spark, data_dir), "player_id", "player_name"
        ),
        expected,
    )


def test_injected_data_entry_errors_rank_as_top_anomalies(spark, tmp_path):
    tables = build_league_tables(
        {
            player: (
                "Ada Lin",
                1,
                [2019, 2020],
                [GUARD_STATS, CENTRE_STATS][player % 2],
            )
            for player in range(1, 21)
        }
    )
    rng = np.random.default_rng(6)
    for line in tables["games_details"]:
        line.update({name: rng.poisson(line.get(name, 1)) for name in DISPERSION})
    lines_by_key = {
        (line["player_id"], line["game_id"]): line for line in tables["games_details"]
    }
    # Synthetic errors: a centre with a guard's three-pointers, a doubled digit, full-game stats in a minute, a wrong sign.
    errors = {
        (1, 201901): {"fg3a": 9},
        (2, 201902): {"reb": 22},
        (3, 201903): {"play_time": "1"},
        (4, 201904): {"ast": -7},
    }
    for key, overrides in errors.items():
        lines_by_key[key].update(overrides)
    anomalies = (
        box_score_anomalies(spark, write_tables(tmp_path, tables))
        .orderBy("review_rank")
        .collect()
    )
    assert {(row.player_id, row.game_id) for row in anomalies[:4]} == set(errors)
    assert (
        anomalies[0].statistic,
        anomalies[0].observed,
        anomalies[0].review_rank,
    ) == ("ast", -7, 1)
    assert len(anomalies) < 10


def test_anomalies_without_playing_time_are_ranked_separately(spark, tmp_path):
    tables = build_league_tables({1: ("Ada Lin", 1, [2019], GUARD_STATS)})
    # Synthetic data entry errors, plus a valid row for a player who did not play.
    cases = [("0:01", 60), ("0:00", 60), (None, 40), ("soon", 1), (None, None)]
    for line, (play_time, points) in zip(tables["games_details"], cases):
        line.update(dict.fromkeys(GUARD_STATS), play_time=play_time, pts=points)
    anomalies_df = box_score_anomalies(spark, write_tables(tmp_path, tables))
    assert collect_sorted(anomalies_df, "game_id", "reason", "review_rank") == [
        (201901, "unusual_rate", 1),
        *((201901 + rank, "no_playing_time", rank) for rank in (1, 2, 3)),
    ]


def test_edge_case_anomalies_are_ranked_by_surprise_score(spark, odd_dir):
    anomalies = box_score_anomalies(spark, odd_dir).toPandas()
    assert len(anomalies) and not anomalies.drop(columns="seconds_played").isna().any(
        axis=None
    )
    assert (anomalies.seconds_played > 0).tolist() == (
        anomalies.reason == "unusual_rate"
    ).tolist()
    assert (
        anomalies.review_rank.tolist()
        == anomalies.groupby("reason")
        .surprise.rank(method="min", ascending=False)
        .tolist()
    )
