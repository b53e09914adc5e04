"""Validation rules for raw box-score lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import box_score
from courtside.functions.columns import ROW_NO
from courtside.sources.raw import read_source
from courtside.sources.schemas import BOX_SCORE_STATISTICS


def box_score_rules() -> dict[str, Column]:
    """Return the violation condition for each rule. Comparisons with null do not count as violations."""
    return {
        "missing_id": F.expr("game_id IS NULL OR team_id IS NULL OR player_id IS NULL"),
        "missing_stat": box_score.played()
        & F.expr("pts IS NULL OR reb IS NULL OR ast IS NULL"),
        "made_over_attempted": F.expr("fgm > fga OR fg3m > fg3a OR ftm > fta"),
        "points_mismatch": F.expr("pts <> 2 * fgm + fg3m + ftm"),
        "bad_play_time": box_score.played() & ~box_score.is_valid_play_time(),
    }


def find_rule_violations(box_scores: DataFrame) -> DataFrame:
    """Return one row per raw line and violated rule, using a single scan and no shuffle."""
    # Spark orders NaN above every number, so convert it to null to treat it as missing.
    lines = box_scores.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in BOX_SCORE_STATISTICS}
    )
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in box_score_rules().items())
    )
    return lines.select(
        ROW_NO, F.explode(violations).alias("rule_name"), "game_id", "player_id"
    ).where(F.isnotnull("rule_name"))


def box_score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw lines with invalid values, or with missing values that the load would silently fill with zeros."""
    return find_rule_violations(read_source(spark, data_dir, "games_details"))
