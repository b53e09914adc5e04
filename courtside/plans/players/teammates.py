"""Teammate pairs and connected components. A lineup is the set of players in one team's box score for one game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.league import UNKNOWN_ID, League, read_league
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup
from courtside.operators.pairs import generate_pairs
from courtside.plans.games import filter_decided_games
from courtside.scratch import materialize
from courtside.sizing import in_bounded_tasks

# team_id comes first because a team's lineups share most of their player pairs.
_LINEUP_KEY = ["team_id", "game_id"]


def aggregate_teammate_pairs(league: League) -> DataFrame:
    """Aggregate games played together, wins and joint productivity per teammate pair and season, over decided games."""
    games = filter_decided_games(league.games).selectExpr(
        "game_id",
        "season",
        "if(pts_home > pts_away, team_id_home, team_id_away) AS winner",
    )
    appearances = (
        league.lines_of(games)
        .where(F.col("played") & (F.col("player_id") != UNKNOWN_ID))
        .selectExpr(
            *_LINEUP_KEY,
            "season",
            "team_id = winner AS won",
            "player_id",
            "productivity"
        )
    )
    return (
        generate_pairs(appearances, _LINEUP_KEY, "player_id", ordered=False)
        .groupBy(
            "a.season",
            F.col("a.player_id").alias("player_a"),
            F.col("b.player_id").alias("player_b"),
        )
        .agg(
            F.count("*").alias("games_together"),
            F.count_if("a.won").alias("wins"),
            F.expr("sum(a.productivity + b.productivity) AS joint_productivity"),
        )
    )


def find_teammate_components(lines: DataFrame) -> DataFrame:
    """Return each player's connected component in the teammate graph, identified by its smallest player id."""
    members = lines.where(F.col("player_id") != UNKNOWN_ID).select(
        *_LINEUP_KEY, "player_id"
    )
    # Link each player to the lineup's smallest id, which takes one edge per player rather than one per pair.
    anchors = members.groupBy(*_LINEUP_KEY).agg(F.min("player_id").alias("anchor"))
    edges = (
        lookup(members, anchors, _LINEUP_KEY, "left")
        .select("player_id", "anchor")
        .distinct()
    )
    edges = materialize(edges, "teammates")
    players = lookup(
        edges.select("player_id").distinct(),
        connected_components(edges),
        {"player_id": "node"},
        "left",
    ).select("player_id", F.coalesce("root", "player_id").alias("group_id"))
    component_sizes = players.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(players, component_sizes, ["group_id"], "left")


@in_bounded_tasks
def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season statistics for every pair of teammates."""
    return aggregate_teammate_pairs(read_league(spark, data_dir))


@in_bounded_tasks
def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, which show which leagues exchange players."""
    return find_teammate_components(read_league(spark, data_dir).lines)
