"""Fixed-width text report of one season's weekly leaders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.text import format_one_decimal, pad_right
from courtside.league import read_league
from courtside.plans.leaders.weekly import get_leaders_with_names
from courtside.scratch import materialize, new_scratch_path
from courtside.sizing import in_bounded_tasks

DEFAULT_SEASON = 2020

# Report column headers and their minimum widths.
COLUMN_WIDTHS = {"WEEK": 10, "PLAYER": 30, "PROD": 5}
REPORT_HEADER = " ".join(title.ljust(width) for title, width in COLUMN_WIDTHS.items())


def report_lines(leaders: DataFrame) -> DataFrame:
    """Format a ``report_line`` for each leader. Long player names shift the last column and are not truncated."""
    week = F.coalesce(F.col("season_week").cast("string"), F.lit(""))
    cells: tuple[Column, ...] = (
        week,
        F.col("player_name"),
        format_one_decimal("productivity"),
    )
    line = F.concat_ws(" ", *map(pad_right, cells, COLUMN_WIDTHS.values()))
    return leaders.select("season_week", "player_id", line.alias("report_line"))


def format_report(lines: DataFrame) -> DataFrame:
    """Return the header followed by the :func:`report_lines` in week order, as a single text column."""
    header_df = lines.sparkSession.range(1).select(
        F.lit(REPORT_HEADER).alias("report_line")
    )
    return (
        lines.unionByName(header_df, allowMissingColumns=True)
        .orderBy(F.isnotnull("player_id"), "season_week", "player_id")
        .select("report_line")
    )


@in_bounded_tasks
def weekly_leaders_report(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULT_SEASON,
    report_dir: str | None = None,
) -> DataFrame:
    """Write a season's text report to ``report_dir`` (a temporary directory by default) and return its lines."""
    lines = materialize(
        report_lines(get_leaders_with_names(read_league(spark, data_dir, season))),
        "report-lines",
    )
    format_report(lines).write.text(report_dir or new_scratch_path(spark, "report"))
    return lines
