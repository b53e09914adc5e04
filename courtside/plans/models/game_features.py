"""Point-in-time features for both teams in each game, using only data from before the game date.

History is aggregated by day first. This prevents same-day data leakage and bounds the size of every window
by the number of calendar days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import RESULT_COLUMNS, League
from courtside.operators.joins import lookup, join_without_broadcast
from courtside.plans.games import (
    filter_dated_rows,
    filter_decided_games,
    unpivot_team_games,
)
from courtside.scratch import materialize

# Means are smoothed with this many pseudo-games of value 0. The fraction of real games in a mean is
# a separate feature ("seen"), so a linear model can learn the baseline to fall back on.
PRIOR_GAMES = 6
RECENT_DAYS = 21

# Windows over a team's earlier game days. Use RANGE rather than ROWS because two seasons can share a day.
_PRECEDING_FRAME_TEMPLATE = (
    f"ORDER BY unix_date({DAY}) RANGE BETWEEN {{}} PRECEDING AND 1 PRECEDING"
)
_UNBOUNDED_PRECEDING_FRAME = _PRECEDING_FRAME_TEMPLATE.format("UNBOUNDED")
_SEASON_WINDOW = f"(PARTITION BY team_id, season {_UNBOUNDED_PRECEDING_FRAME})"
_ALL_SEASONS_WINDOW = f"(PARTITION BY team_id {_UNBOUNDED_PRECEDING_FRAME})"
_RECENT_WINDOW = (
    f"(PARTITION BY team_id {_PRECEDING_FRAME_TEMPLATE.format(RECENT_DAYS)})"
)


def _mean(total_expr: str, window: str) -> str:
    return (
        f"sum({total_expr}) OVER {window} / (sum(games) OVER {window} + {PRIOR_GAMES})"
    )


TEAM_FEATURES = {
    "season_scored": _mean("scored", _SEASON_WINDOW),
    "season_conceded": _mean("conceded", _SEASON_WINDOW),
    "season_seen": _mean("games", _SEASON_WINDOW),
    "overall_scored": _mean("scored", _ALL_SEASONS_WINDOW),
    "overall_conceded": _mean("conceded", _ALL_SEASONS_WINDOW),
    "overall_seen": _mean("games", _ALL_SEASONS_WINDOW),
    "recent_margin": _mean("scored - conceded", _RECENT_WINDOW),
    "rebound_margin": _mean("rebound_margin", _SEASON_WINDOW),
    "turnover_margin": _mean("turnover_margin", _SEASON_WINDOW),
    "injured_last_time": f"lag(injured / games) OVER (PARTITION BY team_id, season ORDER BY {DAY})",
}


def build_game_features(league: League) -> DataFrame:
    """Return each dated, decided game with its result, ``host`` and ``visitor`` structs of ``TEAM_FEATURES``,
    and ``past_meetings``, the home team's smoothed mean margin in earlier head-to-head games.
    """
    games = materialize(_with_box_scores(league), "games")
    daily_features = materialize(_build_daily_team_features(games), "team-days")
    features = games.select(*RESULT_COLUMNS)
    for role, team_column in (("host", "team_id_home"), ("visitor", "team_id_away")):
        team_features = daily_features.select(
            "season",
            DAY,
            F.col("team_id").alias(team_column),
            F.struct(*TEAM_FEATURES).alias(role),
        )
        features = lookup(features, team_features, ["season", DAY, team_column], "left")
    join_keys = {"team_id_home": "team_id", "team_id_away": "opponent_id", DAY: DAY}
    return lookup(features, _build_head_to_head_features(games), join_keys, "left")


def _with_box_scores(league: League) -> DataFrame:
    """Return dated, decided games with injury counts per team and the home team's rebound and turnover margins."""
    games = filter_dated_rows(filter_decided_games(league.games))
    home_filter, away_filter = (
        f"FILTER (WHERE team_id = team_id_{venue})" for venue in ("home", "away")
    )
    box_scores = (
        league.lines_of(games)
        .groupBy("game_id")
        .agg(
            F.expr(f"sum(reb) {home_filter} - sum(reb) {away_filter} AS rebounds"),
            F.expr(f"sum(tov) {home_filter} - sum(tov) {away_filter} AS turnovers"),
            F.expr(f"count_if(injured) {home_filter} AS injured_home"),
            F.expr(f"count_if(injured) {away_filter} AS injured_away"),
        )
    )
    return join_without_broadcast(games, box_scores, ["game_id"], "left").fillna(0)


def _build_daily_team_features(games: DataFrame) -> DataFrame:
    """Compute ``TEAM_FEATURES`` per team and game day, defaulting to 0 where the team has no history."""
    stat_columns = (
        "scored",
        "conceded",
        "rebound_margin",
        "turnover_margin",
        "injured",
    )
    unpivot_expr = f"""stack(2,
        team_id_home, pts_home, pts_away, rebounds, turnovers, injured_home,
        team_id_away, pts_away, pts_home, -rebounds, -turnovers, injured_away
    ) AS (team_id, {', '.join(stat_columns)})"""
    feature_exprs = (
        f"coalesce({expr}, 0) AS {name}" for name, expr in TEAM_FEATURES.items()
    )
    return (
        games.selectExpr("season", DAY, unpivot_expr)
        .groupBy("team_id", "season", DAY)
        .agg(
            F.count("*").alias("games"),
            *(F.sum(name).alias(name) for name in stat_columns),
        )
        .selectExpr("team_id", "season", DAY, *feature_exprs)
    )


def _build_head_to_head_features(games: DataFrame) -> DataFrame:
    matchup_key = ("team_id", "opponent_id")
    margin_expr = _mean(
        "margin",
        f"(PARTITION BY {', '.join(matchup_key)} {_UNBOUNDED_PRECEDING_FRAME})",
    )
    return (
        unpivot_team_games(games)
        .groupBy(*matchup_key, DAY)
        .agg(F.count("*").alias("games"), F.expr("sum(scored - conceded) AS margin"))
        .selectExpr(*matchup_key, DAY, f"coalesce({margin_expr}, 0) AS past_meetings")
    )
