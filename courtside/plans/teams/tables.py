"""League tables and streaks derived from decided games rather than from the published standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import TEAMS, read_league
from courtside.operators.joins import lookup
from courtside.operators.ranking import with_rank
from courtside.operators.sequences import Sequences, find_hot_keys
from courtside.plans.games import (
    filter_dated_rows,
    filter_decided_games,
    get_league_members,
    aggregate_results,
    unpivot_team_games,
)
from courtside.scratch import materialize

_LEAGUE_SEASON_KEY = ["season", "league_id"]


def compute_final_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute standings per league and season, with overall, home and road records, ranked by win percentage.

    ``games_behind`` is the number of head-to-head wins needed to tie the team with the best win-loss differential.
    """

    def build_record_expr(venue: str) -> str:
        wins, losses = (
            f"sum(if(venue = '{venue}', {count_expr}, 0))"
            for count_expr in ("wins", "game_count - wins")
        )
        return f"format_string('%d-%d', {wins}, {losses})"

    team_records = (
        aggregate_results(
            unpivot_team_games(filter_decided_games(games)),
            "season",
            "team_id",
            "venue",
        )
        .groupBy("season", "team_id")
        .agg(
            F.expr("sum(wins) AS wins"),
            F.expr("sum(game_count - wins) AS losses"),
            F.expr("sum(wins) / sum(game_count) AS win_pct"),
            F.expr(f"{build_record_expr('home')} AS home_record"),
            F.expr(f"{build_record_expr('away')} AS road_record"),
        )
    )
    ranked_teams = with_rank(
        lookup(team_records, get_league_members(teams), TEAMS.key),
        _LEAGUE_SEASON_KEY,
        "win_pct",
        "league_rank",
    )
    best_differentials = ranked_teams.groupBy(*_LEAGUE_SEASON_KEY).agg(
        F.expr("max(wins - losses) AS best_balance")
    )
    return lookup(
        ranked_teams, best_differentials, _LEAGUE_SEASON_KEY, "left"
    ).selectExpr(
        *_LEAGUE_SEASON_KEY,
        "team_id",
        "league_rank",
        "wins",
        "losses",
        "win_pct",
        "(best_balance - (wins - losses)) / 2 AS games_behind",
        "home_record",
        "road_record",
    )


def find_streaks(games: DataFrame) -> DataFrame:
    """Find each team's winning and losing streaks per season, using dated games ordered by date and game ID."""
    outcomes = unpivot_team_games(
        filter_dated_rows(filter_decided_games(games))
    ).selectExpr("season", "team_id", DAY, "game_id", "scored > conceded AS won")
    outcomes = materialize(outcomes, "outcomes")
    hot_keys = find_hot_keys(outcomes, "team_id")
    streaks = Sequences.slicing_heavy(
        outcomes, ["team_id", "season"], [DAY, "game_id"], hot_keys
    ).runs("won")
    return streaks.selectExpr(
        "season",
        "team_id",
        "run_no AS streak_no",
        "won",
        "first_date",
        "last_date",
        "row_count AS game_count",
    )


def compute_home_advantage(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the home win rate, mean home margin and the margin's standard error per season and league.

    Only intra-league games are included, since strength differences across leagues would confound home advantage.
    """
    members = get_league_members(teams)
    member_home_games = lookup(
        filter_decided_games(games), members, {"team_id_home": "team_id"}
    )
    return (
        lookup(
            member_home_games,
            members,
            {"team_id_away": "team_id", "league_id": "league_id"},
            "left_semi",
        )
        .withColumn("margin", F.expr("pts_home - pts_away"))
        .groupBy(*_LEAGUE_SEASON_KEY)
        .agg(
            F.expr("count(*) AS game_count"),
            F.expr("count_if(margin > 0) / count(*) AS home_win_rate"),
            F.expr("avg(margin) AS mean_margin"),
            F.expr("stddev_samp(margin) / sqrt(count(*)) AS margin_error"),
        )
    )


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every league's final standings from its game results."""
    league = read_league(spark, data_dir)
    return compute_final_standings(league.games, league.teams)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every team's winning and losing streaks."""
    return find_streaks(read_league(spark, data_dir).games)


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure home advantage per league and season. The predictor's baselines pool all leagues."""
    league = read_league(spark, data_dir)
    return compute_home_advantage(league.games, league.teams)
