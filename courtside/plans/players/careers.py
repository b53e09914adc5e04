"""Per-player time series: rolling form, team stints and injury spells.

Games are ordered by date, then by id; undated games are excluded. ``heavy`` lists the skewed player ids from
:meth:`League.heavy_players`, which have too many box score lines for one task. It affects partitioning, not results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.league import UNKNOWN_ID, read_league
from courtside.operators.sequences import Sequences
from courtside.plans.games import filter_dated_rows
from courtside.sizing import in_bounded_tasks

FORM_GAMES = 5
FORM_DAYS = 28

_ORDER_COLUMNS = (DAY, "game_id")


def rolling_form(lines: DataFrame, heavy: Sequence[int] = ()) -> DataFrame:
    """Return rest days and rolling productivity (mean of the previous five games, 28-day total) per appearance."""
    appearances = (
        filter_dated_rows(lines)
        .where("played")
        .select("player_id", "game_id", DAY, "productivity")
    )

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last5_mean": F.avg("productivity").over(
                window.rowsBetween(-FORM_GAMES, -1)
            ),
            "rest_days": F.datediff(DAY, F.lag(DAY).over(window)),
        }

    return (
        Sequences.slicing_heavy(appearances, ["player_id"], _ORDER_COLUMNS, heavy)
        .with_neighbours(build_lookback_columns, reach=FORM_GAMES)
        .with_trailing_total("days28_total", "productivity", FORM_DAYS)
        .rows()
    )


def team_stints(lines: DataFrame, heavy: Sequence[int] = ()) -> DataFrame:
    """Group each player's consecutive lines for one team into stints, across seasons. Rejoining starts a new stint."""
    stints = _build_career_sequences(lines, ["player_id"], "team_id", heavy).runs(
        "team_id"
    )
    return stints.withColumnsRenamed(
        {"run_no": "stint_no", "row_count": "line_count", "next_date": "next_start"}
    )


def injuries(lines: DataFrame, heavy: Sequence[int] = ()) -> DataFrame:
    """Group consecutive lines flagged as injured into spells per player and season, with the return date."""
    spells = _build_career_sequences(
        lines, ["player_id", "season"], "injured", heavy
    ).runs("injured", F.col("injured"))
    return spells.selectExpr(
        "season",
        "player_id",
        "run_no AS spell_no",
        "first_date",
        "last_date",
        "row_count AS games_missed",
        "next_date AS return_date",
    )


@in_bounded_tasks
def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every player's rolling form and rest days."""
    league = read_league(spark, data_dir)
    return rolling_form(league.lines, league.heavy_players())


@in_bounded_tasks
def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every player's team history from the box scores."""
    league = read_league(spark, data_dir)
    return team_stints(league.lines, league.heavy_players())


@in_bounded_tasks
def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive injury spells from the free-text absence comments."""
    league = read_league(spark, data_dir)
    return injuries(league.lines, league.heavy_players())


def _build_career_sequences(
    lines: DataFrame, partition_cols: list[str], state_col: str, heavy: Sequence[int]
) -> Sequences:
    """Build ordered sequences of ``state_col``, excluding unknown players and undated games."""
    lines = (
        filter_dated_rows(lines)
        .where(F.col("player_id") != UNKNOWN_ID)
        .select(*partition_cols, *_ORDER_COLUMNS, state_col)
    )
    return Sequences.slicing_heavy(
        lines,
        partition_cols,
        _ORDER_COLUMNS,
        [player for player in heavy if player != UNKNOWN_ID],
    )
