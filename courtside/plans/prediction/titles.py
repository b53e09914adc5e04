"""Estimate each team's probability of winning its league with a Monte Carlo simulation of the remaining season.

Each pairing is seeded only by its season and teams, so both teams get the same outcomes even in different tasks.
A league therefore need not be processed in one task: large leagues are split into partitions, each partition emits
its leaders per trial, and a final aggregation selects the champions. Single-partition leagues count titles locally.
"""

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.league import TEAMS, read_league
from courtside.operators.joins import lookup
from courtside.plans.games import get_league_members, unpivot_team_games
from courtside.plans.prediction.projection import forecast_schedule
from courtside.scratch import materialize
from courtside.session import get_shuffle_partitions
from courtside.sizing import in_bounded_tasks

# The standard error of a probability estimate is at most 0.5 / sqrt(NUM_TRIALS), about 0.006.
NUM_TRIALS = 6_400
PAIRINGS_PER_PART = 2_000

_LEAGUE_SEASON_KEY = ["season", "league_id"]


def simulate_title_probabilities(
    forecast: DataFrame,
    teams: DataFrame,
    num_trials: int = NUM_TRIALS,
    pairings_per_part: int = PAIRINGS_PER_PART,
) -> DataFrame:
    """Estimate ``title_prob`` for each league member with a game in the :func:`forecast_schedule` output.

    The team with the most wins, including non-league games, takes the title. Tied teams share it equally.
    Results are deterministic across runs.
    """
    pairings = materialize(_aggregate_pairings(forecast, teams), "pairings")
    partition_counts = pairings.groupBy(*_LEAGUE_SEASON_KEY).agg(
        F.ceil(F.count("*") / pairings_per_part).alias("parts")
    )

    def simulate_partition(
        group_key: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        team_ids, team_indices = np.unique(
            table["team_id"].to_numpy(), return_inverse=True
        )
        wins = np.zeros((len(team_ids), num_trials), np.int64)
        for team_idx, row in zip(team_indices, table.to_pylist()):
            wins[team_idx] += row["wins_so_far"]
            if row["games_left"]:
                rng = np.random.default_rng(row["seed"] % 2**64)
                home_wins = rng.binomial(row["games_left"], row["chance"], num_trials)
                wins[team_idx] += (
                    home_wins
                    if row["venue"] == "home"
                    else row["games_left"] - home_wins
                )
        is_leader = wins == wins.max(axis=0)
        if table["parts"][0].as_py() == 1:
            result_columns = {
                "team_id": team_ids,
                "titles": (is_leader / is_leader.sum(axis=0)).sum(axis=1),
            }
            result_columns |= dict.fromkeys(
                ("trial", "wins"), pa.nulls(len(team_ids), pa.int64())
            )
        else:
            team_idx, trial_idx = np.nonzero(is_leader)
            result_columns = {
                "team_id": team_ids[team_idx],
                "titles": pa.nulls(len(trial_idx), pa.float64()),
            }
            result_columns |= {"trial": trial_idx, "wins": wins[team_idx, trial_idx]}
        key_columns = {
            name: pa.repeat(value, len(result_columns["team_id"]))
            for name, value in zip(_LEAGUE_SEASON_KEY, group_key)
        }
        return pa.table({**key_columns, **result_columns})

    simulation_results = materialize(
        lookup(pairings, partition_counts, _LEAGUE_SEASON_KEY, "left")
        .withColumn("part", F.pmod(F.xxhash64("team_id"), "parts"))
        .repartition(
            get_shuffle_partitions(forecast.sparkSession), *_LEAGUE_SEASON_KEY, "part"
        )
        .groupBy(*_LEAGUE_SEASON_KEY, "part")
        .applyInArrow(
            simulate_partition,
            "season long, league_id long, team_id long, titles double, trial long, wins long",
        ),
        "trial-leaders",
    )
    partition_leaders = simulation_results.where("titles IS NULL").drop("titles")
    top_win_counts = partition_leaders.groupBy(
        *_LEAGUE_SEASON_KEY, "trial", "wins"
    ).count()
    top_win_counts = top_win_counts.groupBy(*_LEAGUE_SEASON_KEY, "trial").agg(
        F.max("wins").alias("wins"), F.max_by("count", "wins").alias("tied")
    )
    return (
        lookup(
            partition_leaders, top_win_counts, [*_LEAGUE_SEASON_KEY, "trial", "wins"]
        )
        .withColumn("titles", 1 / F.col("tied"))
        .unionByName(
            simulation_results.where("titles IS NOT NULL"), allowMissingColumns=True
        )
        .unionByName(
            pairings.select(*_LEAGUE_SEASON_KEY, "team_id"), allowMissingColumns=True
        )
        .groupBy("season", "team_id", "league_id")
        .agg((F.zeroifnull(F.sum("titles")) / num_trials).alias("title_prob"))
    )


@in_bounded_tasks
def title_odds(
    spark: SparkSession, data_dir: str, cut_off: datetime.date | None = None
) -> DataFrame:
    """Estimate each team's probability of winning its league as of ``cut_off``, which defaults to mid-season."""
    league = read_league(spark, data_dir)
    return simulate_title_probabilities(
        forecast_schedule(league.games, cut_off), league.teams
    )


def _aggregate_pairings(forecast: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate wins to date, remaining games and home win probability by league member, venue and opponent."""
    seeded_games = forecast.withColumn(
        "seed", F.xxhash64("season", "team_id_home", "team_id_away")
    )
    pairings = (
        unpivot_team_games(seeded_games, "seed", "is_over", "home_chance")
        .groupBy("season", "team_id", "venue", "seed")
        .agg(
            F.expr("count_if(is_over AND scored > conceded) AS wins_so_far"),
            F.expr("count_if(NOT is_over) AS games_left"),
            F.expr("max(home_chance) FILTER (WHERE NOT is_over) AS chance"),
        )
    )
    return lookup(pairings, get_league_members(teams), TEAMS.key)
