"""Models that forecast games and weekly player productivity, each evaluated on a holdout season.

Every job saves its model and evaluation results under ``model_dir``, which defaults to a temporary directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.weeks import week_start
from courtside.league import League, read_league
from courtside.plans.games import filter_dated_rows
from courtside.plans.models.game_features import TEAM_FEATURES, build_game_features
from courtside.plans.models.training import (
    HOLDOUT_SEASON,
    CLASSIFICATION,
    REGRESSION,
    evaluate_holdout,
)
from courtside.sizing import in_bounded_tasks


def _feature_diff_sql(*feature_names: str) -> str:
    """Build SQL for the home-minus-away difference in one feature, or in the difference of two features."""
    home_expr, away_expr = (
        " - ".join(f"{role}.{name}" for name in feature_names)
        for role in ("host", "visitor")
    )
    return f"({home_expr}) - ({away_expr})"


WIN_FEATURES = {
    "season_lead": _feature_diff_sql("season_scored", "season_conceded"),
    "overall_lead": _feature_diff_sql("overall_scored", "overall_conceded"),
    "recent_lead": _feature_diff_sql("recent_margin"),
    "rebound_lead": _feature_diff_sql("rebound_margin"),
    "turnover_lead": _feature_diff_sql("turnover_margin"),
    "injury_lead": _feature_diff_sql("injured_last_time"),
    "meeting_lead": "past_meetings",
}

SCORE_FEATURES = {
    "at_home": "double(venue = 'home')",
    "meeting_lead": "past_margin",
    **{
        f"{side}_{name}": f"{side}.{name}"
        for side in ("own", "other")
        for name in TEAM_FEATURES
    },
}

# Windows over a player's earlier weeks. Use RANGE rather than ROWS because two seasons can share a week.
_PRECEDING_FRAME_TEMPLATE = (
    "ORDER BY unix_date(week_start) RANGE BETWEEN {} PRECEDING AND 1 PRECEDING"
)
_LOOKBACK_WINDOWS = {
    "career": f"(PARTITION BY player_id {_PRECEDING_FRAME_TEMPLATE.format('UNBOUNDED')})",
    "half_year": f"(PARTITION BY player_id {_PRECEDING_FRAME_TEMPLATE.format(182)})",
    "month": f"(PARTITION BY player_id {_PRECEDING_FRAME_TEMPLATE.format(28)})",
    "last_week": f"(PARTITION BY player_id {_PRECEDING_FRAME_TEMPLATE.format(7)})",
}
WEEK_FEATURES = {
    **{
        f"{period}_mean": f"avg(productivity) OVER {window}"
        for period, window in _LOOKBACK_WINDOWS.items()
    },
    **{
        f"{period}_seen": f"double(count(*) OVER {window} > 0)"
        for period, window in _LOOKBACK_WINDOWS.items()
    },
    "per_appearance": "try_divide(sum(productivity) OVER {career}, sum(appearances) OVER {career})".format(
        **_LOOKBACK_WINDOWS
    ),
    "at_risk": "avg(ended_injured) OVER {last_week} * avg(productivity) OVER {career}".format(
        **_LOOKBACK_WINDOWS
    ),
}


def win_examples(league: League) -> DataFrame:
    """Build one example per dated, decided game, labelled 1 if the home team won."""
    return build_game_features(league).selectExpr(
        "game_id",
        "season",
        "double(pts_home > pts_away) AS label",
        *_build_feature_exprs(WIN_FEATURES),
    )


def score_examples(league: League) -> DataFrame:
    """Build one example per team in each dated, decided game, labelled with the team's points."""
    unpivot_expr = """stack(2,
        'home', pts_home, host, visitor, past_meetings,
        'away', pts_away, visitor, host, -past_meetings
    ) AS (venue, label, own, other, past_margin)"""
    return (
        build_game_features(league)
        .selectExpr("game_id", "season", unpivot_expr)
        .selectExpr(
            "game_id", "season", "venue", "label", *_build_feature_exprs(SCORE_FEATURES)
        )
    )


def week_examples(league: League) -> DataFrame:
    """Build one example per season, week and player from dated box scores, labelled with weekly productivity."""
    player_weeks = (
        filter_dated_rows(league.lines)
        .groupBy("season", week_start(DAY).alias("week_start"), "player_id")
        .agg(
            F.sum("productivity").alias("productivity"),
            F.count_if("played").alias("appearances"),
            F.expr(
                f"double(max({DAY}) FILTER (WHERE injured) <=> max({DAY})) AS ended_injured"
            ),
        )
    )
    return player_weeks.selectExpr(
        "season",
        "week_start",
        "player_id",
        "productivity AS label",
        *_build_feature_exprs(WEEK_FEATURES),
    )


@in_bounded_tasks
def learned_win_probability(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict home win probability with a logistic regression on margins, form, head-to-head results and injuries."""
    examples = win_examples(read_league(spark, data_dir))
    predictions = evaluate_holdout(
        CLASSIFICATION, examples, list(WIN_FEATURES), season, model_dir, untrained=0.5
    )
    return predictions.selectExpr(
        "game_id", "label = 1 AS home_won", "estimate AS home_win_prob"
    )


@in_bounded_tasks
def learned_game_scores(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict both teams' points with a single linear regression on team and opponent features."""
    examples = score_examples(read_league(spark, data_dir))
    is_home = "venue = 'home'"
    is_away = "venue = 'away'"
    predictions = evaluate_holdout(
        REGRESSION,
        examples,
        list(SCORE_FEATURES),
        season,
        model_dir,
        untrained=None,
        baseline_groups=(is_home, is_away),
    )
    return predictions.groupBy("game_id").agg(
        F.expr(f"max(label) FILTER (WHERE {is_home}) AS pts_home"),
        F.expr(f"max(label) FILTER (WHERE {is_away}) AS pts_away"),
        F.expr(f"max(estimate) FILTER (WHERE {is_home}) AS home_points"),
        F.expr(f"max(estimate) FILTER (WHERE {is_away}) AS away_points"),
    )


@in_bounded_tasks
def learned_weekly_productivity(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each player's weekly productivity with a linear regression on earlier weeks and injury status."""
    examples = week_examples(read_league(spark, data_dir))
    predictions = evaluate_holdout(
        REGRESSION, examples, list(WEEK_FEATURES), season, model_dir, untrained=0.0
    )
    return predictions.selectExpr(
        "week_start", "player_id", "label AS productivity", "estimate AS forecast"
    )


def _build_feature_exprs(features: dict[str, str]) -> list[str]:
    return [f"coalesce({expr}, 0D) AS {name}" for name, expr in features.items()]
